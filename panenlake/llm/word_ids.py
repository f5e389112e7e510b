"""Token ids of whole texts, with each distinct word of the corpus encoded once.

Byte-pair encoding costs microseconds a word, and a corpus repeats most of its
words. Tasks therefore list the distinct words of a block of documents, the
words of all blocks meet in buckets where each is encoded once, and the ids
come back to the blocks, where they are joined to the words by position.

Words may be cut at white space because the tokenizers' own patterns never
match across the end of a word: either they drop white space (``spaces=False``),
or they join it to the word after it (``spaces=True``), so that it stays there.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panenlake.llm.blocks import expand, fold, folded, squeeze, stored, unfold
from panenlake.llm.words import Words, byte_hashes, gather, grouped, split_words, text_bytes

#: Text of one block. Larger blocks share more of their words, and take more memory to split.
BLOCK_BYTES = 8 << 20
ENCODED_AT_ONCE = 10_000
_ASKED = "part long, piece long, mark long, bucket int, sizes binary, words binary"
_TOLD = "part long, piece long, mark long, bucket int, counts binary, ids binary"
_HELD = "part long, piece long, rows binary"
#: A word found so often in a block is encoded there, so that no bucket gets a long list of texts for it.
FREQUENT = 256
_LISTED = "block long, bucket int, sizes binary, words binary, uses binary, texts binary, rows binary, known binary"
_SUMMED = "block long, rows binary, known binary"


@lru_cache(maxsize=4)
def tokenizer(path: str):
    """The tokenizer in a file, without truncation or padding, loaded once for each worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_file(path)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def _wide_space_before(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the character before each end is white space that parts no words: outside ASCII, or an ASCII separator."""
    found = data[ends - 1] - np.uint8(0x1C) < 4
    rows = np.flatnonzero((data[ends - 1] >= 0x80) & (ends >= 2))
    last, second, third = data[ends[rows] - 1], data[ends[rows] - 2], data[np.maximum(ends[rows] - 3, 0)]
    general = (third == 0xE2) & (((second == 0x80) & ((last <= 0x8A) | np.isin(last, [0xA8, 0xA9, 0xAF]))) | ((second == 0x81) & (last == 0x9F)))
    other = ((third == 0xE1) & (second == 0x9A) & (last == 0x80)) | ((third == 0xE3) & (second == 0x80) & (last == 0x80))
    found[rows] = general | other | ((second == 0xC2) & np.isin(last, [0x85, 0xA0]))
    return found


def pieces(texts: pa.Array, spaces: bool) -> Words:
    """The stretches of text to encode by themselves; with ``spaces`` they cover every byte."""
    words = split_words(texts)
    if not spaces:
        return words
    _, at = text_bytes(texts)
    cuts = np.sort(np.concatenate([words.ends[~_wide_space_before(words.data, words.ends)], at]))
    cuts = cuts[np.diff(cuts, prepend=-1) > 0]  # np.unique hashes numbers, which takes longer than sorting them
    starts, ends = cuts[:-1], cuts[1:]
    return Words(words.data, starts, ends, np.searchsorted(starts, at), byte_hashes(words.data, starts, ends))


def _encode(path: str, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """How many ids each word has, and the ids end to end. The tokenizer keeps much besides the ids, so it gets some words at a time."""
    counts, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
    for at in range(0, len(words), ENCODED_AT_ONCE):
        coded = tokenizer(path).encode_batch_fast([w.decode() for w in words[at : at + ENCODED_AT_ONCE]], add_special_tokens=False)
        own = [c.ids for c in coded]
        counts.append(np.fromiter(map(len, own), np.int64, len(own)))
        ids.append(np.fromiter(chain.from_iterable(own), np.uint32, int(counts[-1].sum())))
    return np.concatenate(counts), np.concatenate(ids)


def _cut(data: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    raw, ends = data.tobytes(), np.cumsum(sizes)
    return [raw[a:b] for a, b in zip((ends - sizes).tolist(), ends.tolist())]


def encoded(docs: DataFrame, path: str, spaces: bool, use: Callable[[int, pa.Table, np.ndarray, np.ndarray], pa.Table],
            schema: str, text: str = "text", part_of: Callable[[pa.Table], np.ndarray] | None = None) -> DataFrame:
    """Encode every text with the tokenizer file ``path`` and hand ids over part by part.

    ``use(part, rows, counts, ids)`` gets the rows of a part, how many ids each
    text has, and the ids end to end; what it returns makes up the result.
    ``part_of`` gives each row's part; otherwise a part is a block of rows as
    they are read. A null text has no ids. Should rows be read in another order
    when a task runs again, words without an answer are encoded where they are.
    """
    bits = max(6, (4 * docs.rdd.getNumPartitions() - 1).bit_length())  # the words of a bucket fit a task at any size

    def split(batches):
        for block, held in folded(batches, text, BLOCK_BYTES):
            rows = pa.Table.from_batches(held).combine_chunks()
            parts = part_of(rows) if part_of else np.full(rows.num_rows, block)
            for part in np.unique(parts).tolist():
                yield part, block, rows.filter(pa.array(parts == part)).combine_chunks()

    def ask(batches):
        for part, block, rows in split(batches):
            words, keys, first = _distinct(rows, text, spaces)
            ends = np.searchsorted((keys >> np.uint64(64 - bits)).astype(np.int64), np.arange((1 << bits) + 1))
            sizes = words.ends[first] - words.starts[first]
            mark, out = _mark(keys), []
            for b in np.flatnonzero(np.diff(ends)).tolist():
                own = slice(ends[b], ends[b + 1])
                found = gather(words.data, words.starts[first[own]], sizes[own])
                out.append({"part": part, "piece": block, "mark": mark, "bucket": b, "sizes": squeeze(sizes[own].astype(np.uint32)), "words": squeeze(found)})
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=_schema(_ASKED))

    def answer(asked: pa.Table) -> pa.Table:
        sizes = [expand(s.as_py(), np.uint32).astype(np.int64) for s in asked["sizes"]]
        words = [w for s, data in zip(sizes, asked["words"]) for w in _cut(expand(data.as_py()), s)]
        once = pa.array(words, pa.binary()).dictionary_encode()
        counts, ids = _encode(path, once.dictionary.to_pylist())
        starts, place = np.cumsum(counts) - counts, once.indices.to_numpy()
        out, at = [], 0
        for row, size in zip(asked.select(["part", "piece", "mark", "bucket"]).to_pylist(), sizes):
            own, at = place[at : at + len(size)], at + len(size)
            out.append(row | {"counts": squeeze(counts[own].astype(np.uint32)), "ids": squeeze(gather(ids, starts[own], counts[own]))})
        return pa.Table.from_pylist(out, schema=_schema(_TOLD))

    def hold(batches):
        for part, block, rows in split(batches):
            yield pa.RecordBatch.from_pylist([{"part": part, "piece": block, "rows": fold(rows.to_batches())}], schema=_schema(_HELD))

    def finish(held: pa.Table, told: pa.Table) -> pa.Table:
        told = told.sort_by([("piece", "ascending"), ("bucket", "ascending")])
        owner, tables, counts, ids = told["piece"].to_numpy(), [], [], []
        for piece, packed in sorted(zip(held["piece"].to_pylist(), held["rows"].to_pylist()), key=lambda x: x[0]):
            rows = unfold(packed)
            own = told.filter(pa.array(owner == piece))
            n = np.concatenate([np.zeros(0, np.uint32), *(expand(c, np.uint32) for c in own["counts"].to_pylist())]).astype(np.int64)
            known = np.concatenate([np.zeros(0, np.uint32), *(expand(i, np.uint32) for i in own["ids"].to_pylist())])
            each, flat = _joined(rows, text, spaces, own["mark"].to_pylist()[:1], n, known, path)
            tables.append(rows)
            counts.append(each)
            ids.append(flat)
        return use(held["part"][0].as_py(), pa.concat_tables(tables), np.concatenate(counts), np.concatenate(ids))

    told = stored(docs.mapInArrow(ask, _ASKED).groupBy("bucket").applyInArrow(answer, _TOLD), "word-ids")
    return docs.mapInArrow(hold, _HELD).groupBy("part").cogroup(told.groupBy("part")).applyInArrow(finish, schema)


def counted(docs: DataFrame, path: str, spaces: bool, schema: str, text: str = "text", count: str = "tokens") -> DataFrame:
    """How many ids each text has, beside the other columns of ``docs``; ``schema`` names those and then ``count``.

    Texts stay where they are read. A block sends each distinct word with the
    places of the texts that use it, and gets back one sum for each text.
    """
    bits = max(6, (4 * docs.rdd.getNumPartitions() - 1).bit_length())

    def ask(batches):
        for block, held in folded(batches, text, BLOCK_BYTES):
            rows = pa.Table.from_batches(held).combine_chunks()
            words = pieces(rows[text].combine_chunks(), spaces)
            keys, first, place = grouped(words.hashes)
            uses = np.bincount(place, minlength=len(keys))
            texts = words.owner()[np.argsort(place, kind="stable")]
            sizes, starts = words.ends[first] - words.starts[first], np.cumsum(uses) - uses
            often = np.flatnonzero(uses >= FREQUENT)
            n, _ = _encode(path, _cut(gather(words.data, words.starts[first[often]], sizes[often]), sizes[often]))
            known = _sums(gather(texts, starts[often], uses[often]), np.repeat(n, uses[often]), rows.num_rows)
            nothing = squeeze(b"")
            out = [{"block": block, "bucket": block % (1 << bits), "sizes": nothing, "words": nothing, "uses": nothing, "texts": nothing,
                    "rows": fold(rows.drop_columns([text]).to_batches()), "known": squeeze(known)}]
            rare = np.flatnonzero(uses < FREQUENT)
            ends = np.searchsorted((keys[rare] >> np.uint64(64 - bits)).astype(np.int64), np.arange((1 << bits) + 1))
            for b in np.flatnonzero(np.diff(ends)).tolist():
                own = rare[ends[b] : ends[b + 1]]
                found = gather(words.data, words.starts[first[own]], sizes[own])
                out.append({"block": block, "bucket": b, "sizes": squeeze(sizes[own].astype(np.uint32)), "words": squeeze(found),
                            "uses": squeeze(uses[own].astype(np.uint16)), "texts": squeeze(_steps(gather(texts, starts[own], uses[own]), uses[own]))})
            yield pa.RecordBatch.from_pylist(out, schema=_schema(_LISTED))

    def answer(asked: pa.Table) -> pa.Table:
        sizes = [expand(s.as_py(), np.uint32).astype(np.int64) for s in asked["sizes"]]
        words = [w for s, data in zip(sizes, asked["words"]) for w in _cut(expand(data.as_py()), s)]
        once = pa.array(words, pa.binary()).dictionary_encode()
        counts, _ = _encode(path, once.dictionary.to_pylist())
        n, out, at = counts[once.indices.to_numpy()], [], 0
        for i, size in enumerate(sizes):
            own, at = n[at : at + len(size)], at + len(size)
            row = asked.slice(i, 1).select(["block", "uses", "texts", "rows", "known"]).to_pylist()[0]
            uses = expand(row["uses"], np.uint16).astype(np.int64)
            known = row["known"] or squeeze(_sums(_places(expand(row["texts"]), uses), np.repeat(own, uses)))
            out.append({"block": row["block"], "rows": row["rows"], "known": known})
        return pa.Table.from_pylist(out, schema=_schema(_SUMMED))

    def add(told: pa.Table) -> pa.Table:
        rows = unfold(next(r for r in told["rows"].to_pylist() if r is not None))
        total = np.zeros(rows.num_rows, np.int64)
        for known in told["known"].to_pylist():
            part = expand(known, np.int64)
            total[: len(part)] += part
        return rows.append_column(count, pa.array(total))

    return docs.mapInArrow(ask, _LISTED).groupBy("bucket").applyInArrow(answer, _SUMMED).groupBy("block").applyInArrow(add, schema)


def _sums(texts: np.ndarray, counts: np.ndarray, size: int = 0) -> np.ndarray:
    """The counts of each text added up."""
    return np.bincount(texts, weights=counts, minlength=size).astype(np.int64)


def _steps(texts: np.ndarray, uses: np.ndarray) -> np.ndarray:
    """Ascending places of texts, word after word, as steps from one to the next; bytes of the same weight lie together, which packs well."""
    steps, first = np.diff(texts, prepend=0), np.cumsum(uses) - uses
    steps[first] = texts[first]
    return steps.astype("<u4").view(np.uint8).reshape(-1, 4).T.copy()


def _places(packed: np.ndarray, uses: np.ndarray) -> np.ndarray:
    """The places that ``_steps`` packed."""
    steps = packed.reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)
    sums, first = np.cumsum(steps), np.cumsum(uses) - uses
    return sums - np.repeat(sums[first] - steps[first], uses)


def _mark(keys: np.ndarray) -> int:
    """Tells one set of distinct words from another."""
    return int(np.bitwise_xor.reduce(keys, initial=np.uint64(len(keys))).view(np.int64))


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def _distinct(rows: pa.Table, text: str, spaces: bool) -> tuple[Words, np.ndarray, np.ndarray]:
    words = pieces(rows[text].combine_chunks(), spaces)
    keys, first, _ = grouped(words.hashes)
    return words, keys, first


def _joined(rows: pa.Table, text: str, spaces: bool, mark: list[int], counts: np.ndarray, ids: np.ndarray,
            path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each text of a piece, from the ids of its distinct words in ascending order of their hashes."""
    words = pieces(rows[text].combine_chunks(), spaces)
    keys, first, place = grouped(words.hashes)
    if len(keys) and mark != [_mark(keys)]:
        counts, ids = _encode(path, [bytes(words.data[words.starts[i] : words.ends[i]]) for i in first])
    n = counts[place]
    total = np.concatenate([[0], np.cumsum(n)])
    return np.diff(total[words.first]), gather(ids, (np.cumsum(counts) - counts)[place], n)
