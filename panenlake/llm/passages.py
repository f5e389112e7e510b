"""Remove passages that repeat anywhere in a corpus, found by level-wise doubling of word windows."""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panenlake.llm.blocks import REQUEST, answered, bucket_bits, each_block, requests, to_blocks, with_answers
from panenlake.llm.words import Words, split_words

WINDOW_WORDS = 35
FIRST_WORDS = 18
RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


def level_lengths(first: int, window: int) -> list[int]:
    """Window lengths from ``first``, each twice the one before, up to ``window``."""
    lengths = [min(first, window)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))
    return lengths


def leftmost_least(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values, the index of its least one (the first of several)."""
    best, have = np.arange(len(values)), 1
    while have < width:
        step = min(have, width - have)
        a, b = best[:-step], best[step:]
        best, have = np.where(values[b] < values[a], b, a), have + step
    return best


class _Level:
    """The windows of one length that stand for the candidates of a block.

    A candidate is the start of a full-length window that may still repeat.
    Equal candidates choose equal windows at equal places, the one with the
    least hash, so a candidate whose choice occurs once can't repeat. Few
    neighbouring candidates differ in their choice, which keeps levels small.
    """

    def __init__(self, words: Words, candidates: np.ndarray, length: int, window: int):
        begin, hashes = words.windows(length)
        at = np.full(len(words.starts) + 1, np.iinfo(np.uint64).max, dtype=np.uint64)
        at[begin] = hashes
        chosen = leftmost_least(at, window - length + 1)[candidates]
        places = np.unique(chosen)
        self.keys, counts = np.unique(at[places], return_counts=True)
        self.repeats = (counts > 1).astype(np.uint8)
        self._of = at[chosen]

    def survivors(self, candidates: np.ndarray, repeated: np.ndarray) -> np.ndarray:
        """Candidates whose window was found repeated."""
        kept = self.keys[repeated.astype(bool)]
        if not len(kept):
            return candidates[:0]
        place = np.minimum(np.searchsorted(kept, self._of), len(kept) - 1)
        return candidates[kept[place] == self._of]


def _repeated(keys: np.ndarray, notes: np.ndarray) -> np.ndarray:
    """1 for each key that another block also has, or that its own block has twice."""
    ordered = np.sort(keys)
    more = np.unique(np.concatenate([ordered[1:][ordered[1:] == ordered[:-1]], keys[notes > 0]]))
    if not len(more):
        return notes
    return more[np.minimum(np.searchsorted(more, keys), len(more) - 1)] == keys


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, first: int = FIRST_WORDS,
                             text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Drop every word inside a window of ``window`` words that also starts anywhere else.

    Windows of ``first`` words are compared over the whole corpus; only those
    that repeat are extended to twice the length, and so on up to ``window``
    words or until none is left. Words are runs of characters other than ASCII
    white space, compared unchanged. All windows are judged on the input, so
    every copy of a passage goes, the first included.

    Returns one row for each input row: doc_id, n_words, n_removed,
    kept_sha256 and kept_text (the other words joined by single spaces). A null
    text has no words; a repeated row counts as another document; a null id
    stays null. Other columns are ignored.
    """
    blocks = to_blocks(docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text")))
    lengths, bits = level_lengths(first, window), bucket_bits(blocks, 32)

    def levels(rows: pa.Table, known: np.ndarray, upto: int) -> tuple[Words, np.ndarray, _Level | None]:
        """Candidates after the levels that ``known`` answers, and the next level."""
        words = split_words(rows["text"].combine_chunks())
        candidates, _ = words.windows(window)
        for length in lengths[:upto]:
            level = _Level(words, candidates, length, window)
            answer, known = known[: len(level.keys)], known[len(level.keys) :]
            candidates = level.survivors(candidates, answer)
        return words, candidates, _Level(words, candidates, lengths[upto], window) if upto < len(lengths) else None

    def ask(upto: int):
        def work(block: int, rows: pa.Table, known: np.ndarray) -> pa.Table:
            level = levels(rows, known, upto)[2]
            return requests(block, level.keys, level.repeats, bits)
        return work

    def finish(block: int, rows: pa.Table, known: np.ndarray) -> pa.Table:
        words, repeated, _ = levels(rows, known, len(lengths))
        change = np.zeros(len(words.starts) + 1, dtype=np.int32)
        np.add.at(change, repeated, 1)
        np.add.at(change, repeated + window, -1)
        return _without(rows, words, np.cumsum(change[:-1]) == 0)

    answers = None
    for upto in range(len(lengths)):
        asked = with_answers(blocks, answers, ask(upto), REQUEST) if upto else each_block(blocks, ask(0), REQUEST)
        found = answered(asked, _repeated)
        if found.isEmpty():
            break
        offset = upto << 24
        found = found.withColumn("bucket", found["bucket"] + offset)
        answers = found if answers is None else answers.unionByName(found)
    return with_answers(blocks, answers, finish, RESULT) if answers is not None else each_block(blocks, finish, RESULT)


def _without(rows: pa.Table, words: Words, kept: np.ndarray) -> pa.Table:
    texts, n_words = [], words.counts
    removed = np.add.reduceat(np.append(~kept, False).astype(np.int64), words.first[:-1]) * (n_words > 0)
    for text, first, dropped in zip(rows["text"], words.first, removed):
        have = (text.as_py() or "").encode().split()
        texts.append(b" ".join(compress(have, kept[first : first + len(have)].tolist()) if dropped else have))
    return pa.table({
        "doc_id": rows["doc_id"], "n_words": pa.array(n_words.astype(np.int64)), "n_removed": pa.array(removed.astype(np.int64)),
        "kept_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in texts]), "kept_text": pa.array(texts, pa.binary()).cast(pa.string()),
    })


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document once repeated 35-word passages are gone, as counts and a digest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(docs).drop("kept_text")
