"""Byte-pair encoding of a corpus into token ids, and decoding them back to text."""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panenlake.llm.word_ids import encoded, tokenizer

BYTE_TOKENIZER = "byte_bpe_50k.json"
RESULT = "doc_id long, n_tokens long, ids array<int>, decoded string"
DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


@lru_cache(maxsize=2)
def id_pieces(path: str) -> list[bytes]:
    """The id-to-piece table of a byte-level tokenizer: the bytes that each id stands for.

    Such vocabularies write a byte as the character of the same number where
    that prints, and the others, in order, as the characters from 256 on.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    vocabulary = tokenizer(path).get_vocab(with_added_tokens=True)
    added = {i for i in tokenizer(path).get_added_tokens_decoder()}
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        pieces[i] = piece.encode() if i in added else bytes(byte_of[c] for c in piece)
    return pieces


@lru_cache(maxsize=1)
def _digits(n: int) -> list[bytes]:
    return [b",%d" % i for i in range(n)]


def _texts(ids: np.ndarray, counts: np.ndarray, path: str):
    """Each text's ids, and the bytes that they decode to."""
    piece, ends = id_pieces(path).__getitem__, np.cumsum(counts)
    for a, b in zip((ends - counts).tolist(), ends.tolist()):
        own = ids[a:b].tolist()
        yield own, b"".join(map(piece, own)).decode(errors="replace")


def encode_and_decode(docs: DataFrame, path: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Token ids of every text and the text that they decode to: doc_id, n_tokens, ids, decoded.

    ``path`` is a byte-level tokenizer file. Every distinct word is encoded
    once and its ids are joined back by position; decoding looks each id up in
    the id-to-piece table. A null text counts as an empty one; repeated rows
    and null ids are kept as they are; other columns are ignored.
    """

    def use(part: int, rows: pa.Table, counts: np.ndarray, ids: np.ndarray) -> pa.Table:
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
        # Only texts are kept: a list of Python's numbers for each would take ten times the room of the ids.
        decoded = pa.array((t for _, t in _texts(ids, counts, path)), pa.string())
        return pa.table({"doc_id": rows["doc_id"], "n_tokens": pa.array(counts), "ids": pa.ListArray.from_arrays(offsets, pa.array(ids.view(np.int32))), "decoded": decoded})

    return encoded(_columns(docs, text, doc_id), path, True, use, RESULT)


def code_digests(docs: DataFrame, path: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``encode_and_decode`` with ids and text as SHA-256 digests, to compare large corpora by."""

    def use(part: int, rows: pa.Table, counts: np.ndarray, ids: np.ndarray) -> pa.Table:
        digits = _digits(len(id_pieces(path))).__getitem__
        sums = [(hashlib.sha256(b"".join(map(digits, own))[1:]).hexdigest(), hashlib.sha256(t.encode()).hexdigest())
                for own, t in _texts(ids, counts, path)]
        return pa.table({"doc_id": rows["doc_id"], "n_tokens": pa.array(counts), "ids_sha256": pa.array([a for a, _ in sums], pa.string()),
                         "decoded_sha256": pa.array([b for _, b in sums], pa.string())})

    return encoded(_columns(docs, text, doc_id), path, True, use, DIGESTS)


def _columns(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    return docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))


def code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the public byte-level tokenizer in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    return code_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
