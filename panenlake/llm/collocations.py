"""Collocations: phrases of two or three words that stand together far more often than chance would have it.

Tasks count phrases in a HAT-trie: hash containers below a shallow trie of word
ids. A container that fills up bursts between two words, and when a task's trie
holds too much, its fullest subtrees leave as sorted runs. The runs of all tasks
meet by the beginning of their phrases, where Spark adds them up.

Three words can only be frequent together if both their pairs are, so pairs are
counted first, and a filter of bounded size spares the tries most other triples.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panenlake.llm.blocks import stored
from panenlake.llm.sketch import counted, may_hold
from panenlake.llm.words import byte_hashes, in_chunks, mix, text_bytes

#: Phrases end at these; the byte that replaces them occurs in no UTF-8 text.
_STOPS, _END = b".,;:!?\n\x0b\x0c\r", b"\xff"
_TO_END = bytes.maketrans(_STOPS, _END * len(_STOPS))
#: Phrases that a container and a task hold at most.
CONTAINER, TASK = 1 << 14, 1 << 19
#: Words that a trie takes in at once, even of a longer text.
SLICE = 1 << 18
#: Three word ids make one 63-bit number.
_BITS = 21
_MASK = (1 << _BITS) - 1
RUN = "lang string, head string, last string, n long"
#: Parts in which the phrases with one beginning meet, so that a very common word doesn't fill a task.
_PARTS = 16


def _hashes(words: pa.Array) -> np.ndarray:
    data, at = text_bytes(words)
    return byte_hashes(data, at[:-1], at[1:])


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Keys of pairs of words, from the words' hashes."""
    return mix(mix(first) + second)


class WordIds(dict):
    """Numbers words as they come; 0 is the end of a stretch."""

    def __init__(self):
        super().__init__({_END: 0})
        self.names = [b""]
        self._hashes = np.zeros(0, np.uint64)

    def hashes(self) -> np.ndarray:
        """A hash of each word, by its number."""
        if len(self._hashes) < len(self.names):
            self._hashes = np.concatenate([self._hashes, _hashes(pa.array(self.names[len(self._hashes) :], pa.binary()))])
        return self._hashes

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.names)
        self.names.append(word)
        return number


class PhraseTrie:
    """How often each run of words occurs: of up to two, or of three whose pairs are in the filter ``pairs``.

    A run is one number made of its word ids, so runs in ascending order are the
    leaves of the trie in order, and a container holds those from its border on.
    Borders lie between two first words where possible, else between two second
    or third ones. What a shorter phrase counts is the sum of its subtree.
    """

    def __init__(self, pairs: np.ndarray | None = None):
        self._pairs = pairs
        self.words, self._borders, self._containers = WordIds(), [0], [Counter()]

    def __len__(self) -> int:
        return sum(map(len, self._containers))

    def add(self, words: list[bytes], n: int) -> None:
        """Count the runs that begin at the first ``n`` words."""
        ids = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        second = np.append(ids[1:], 0)
        runs = (ids << 2 * _BITS) | (second << _BITS)
        counts = ids != 0
        if self._pairs is not None:
            hashes = self.words.hashes()[ids]
            frequent = may_hold(self._pairs, _pair_keys(hashes, np.roll(hashes, -1)))
            third = np.append(second[1:], 0)
            runs, counts = runs | third, counts & (second != 0) & (third != 0) & frequent & np.append(frequent[1:], False)
        runs = np.sort(runs[:n][counts[:n]])
        cuts = [0, *np.searchsorted(runs, self._borders[1:]).tolist(), len(runs)]
        for i in reversed(range(len(self._containers))):
            self._containers[i].update(runs[cuts[i] : cuts[i + 1]].tolist())
            if len(self._containers[i]) > CONTAINER:
                self._burst(i)

    def _burst(self, i: int) -> None:
        held = self._containers[i]
        runs = sorted(held)
        middle = runs[len(runs) // 2]
        border = next(b for b in (middle >> bits << bits for bits in (2 * _BITS, _BITS, 0)) if b > runs[0])
        self._containers[i : i + 1] = [Counter({r: held[r] for r in runs if r < border}), Counter({r: held[r] for r in runs if r >= border})]
        self._borders.insert(i + 1, border)

    def spill(self, left: int) -> tuple[np.ndarray, np.ndarray]:
        """Take the fullest containers out until ``left`` runs remain: the runs in ascending order, and their counts."""
        size, taken = len(self), []
        for i in sorted(range(len(self._containers)), key=lambda i: -len(self._containers[i])):
            if size <= left:
                break
            size -= len(self._containers[i])
            taken.append(i)
        held = [self._containers[i] for i in sorted(taken)]
        for i in taken:
            self._containers[i] = Counter()
        runs = np.fromiter((r for c in held for r in c), np.int64)
        counts = np.fromiter((n for c in held for n in c.values()), np.int64)
        order = np.argsort(runs)
        return runs[order], counts[order]


def _rows(trie: PhraseTrie, lang: str, left: int, lengths: tuple[int, ...]):
    """A sorted run of a trie as rows: each phrase without its last word, that word, and a count. Single words have no last one."""
    runs, counts = trie.spill(left)
    if not len(runs):
        return
    names = pa.array(trie.words.names, pa.binary()).cast(pa.string())

    def name(ids: np.ndarray) -> pa.Array:
        return names.take(pa.array(ids & _MASK))

    for words in lengths:
        phrases = runs >> (3 - words) * _BITS
        first = np.flatnonzero(np.diff(phrases, prepend=-1))
        n, phrases = np.add.reduceat(counts, first), phrases[first]
        n, phrases = n[(phrases & _MASK) != 0], phrases[(phrases & _MASK) != 0]
        if words == 1:
            head, last = name(phrases), pa.nulls(len(n), pa.string())
        elif words == 2:
            head, last = name(phrases >> _BITS), name(phrases)
        else:
            head, last = pc.binary_join_element_wise(name(phrases >> 2 * _BITS), name(phrases >> _BITS), " "), name(phrases)
        yield from pa.table({"lang": pa.array([lang] * len(n), pa.string()), "head": head, "last": last, "n": n}).to_batches(1 << 16)


def _count(batches, pairs: np.ndarray | None = None):
    tries: dict[str, PhraseTrie] = {}
    lengths = (1, 2) if pairs is None else (3,)
    for batch in in_chunks(batches, "text"):
        texts: dict[str, list[str]] = {}
        for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
            texts.setdefault(lang, []).append(text)
        for lang, own in texts.items():
            data = "\n".join(own).encode().lower().translate(_TO_END)  # bytes.lower changes A-Z only
            words = data.replace(_END, b" " + _END + b" ").split()
            for at in range(0, len(words), SLICE):
                trie = tries.setdefault(lang, PhraseTrie(pairs))
                trie.add(words[at : at + SLICE + 2], SLICE)
                if len(trie.words.names) > _MASK - 2 * SLICE:  # the next slice might run out of ids
                    yield from _rows(tries.pop(lang), lang, 0, lengths)
                while sum(map(len, tries.values())) > TASK:
                    fullest = max(tries, key=lambda name: len(tries[name]))
                    yield from _rows(tries[fullest], fullest, len(tries[fullest]) // 2, lengths)
    for lang, trie in tries.items():
        yield from _rows(trie, lang, 0, lengths)


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 10) -> DataFrame:
    """How often each phrase of two or three words occurs, if ``least`` times or more, and each single word: lang, head, last, n."""
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text")).where("text is not null")

    def totals(count, name: str) -> DataFrame:
        runs = texts.mapInArrow(count, RUN).withColumn("part", F.pmod(F.hash("last"), F.lit(_PARTS)))
        counts = runs.repartition("lang", "head", "part").groupBy("lang", "head", "part", "last").agg(F.sum("n").alias("n"))
        return stored(counts.where((F.col("n") >= least) | F.col("last").isNull()).select("lang", "head", "last", "n"), name)

    def keys(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"key": _pair_keys(_hashes(batch.column(0)), _hashes(batch.column(1))).view(np.int64)})

    short = totals(_count, "pair-counts")
    pairs = short.where("last is not null")
    frequent = texts.sparkSession.sparkContext.broadcast(counted(pairs.select("head", "last").mapInArrow(keys, "key long"), pairs.count(), 1))
    return short.union(totals(lambda batches: _count(batches, frequent.value), "triple-counts"))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase that occurs ``a`` times is cut where its parts, which occur ``l`` and
    ``r`` times, explain it best; ``score`` is a million times a * a / (l * r),
    rounded down. Phrases are left out if a longer one that holds them occurs at
    least ``covered`` per cent as often. ``n`` counts all words of the language.

    Words are split at spaces and tabs, A-Z count as a-z, and no phrase crosses a
    line break or one of ``.,;:!?``. A null language is ``und``; null and empty
    texts have no words; repeated rows count each time; other columns are ignored.
    """
    counts = phrase_counts(docs, text, lang, least)
    phrase = F.concat_ws(" ", "head", "last")
    known = counts.where(F.col("n") >= least).select("lang", phrase.alias("part"), "n")
    found = counts.where("last is not null").select("lang", phrase.alias("phrase"), "head", "last", F.col("n").alias("a"))

    first = F.substring_index("head", " ", 1)
    rest = F.expr("substring(phrase, length(substring_index(head, ' ', 1)) + 2)")
    longer = F.col("head").contains(" ")
    # The two words at either end of a phrase of three.
    inner = found.where(longer).select("lang", F.explode(F.array("head", rest)).alias("phrase"), F.col("a").alias("outer_a"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("outer_a").alias("outer_a"))
    kept = found.join(inner, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("outer_a") < covered * F.col("a"), F.lit(True)))

    cuts = F.array(F.struct(F.lit(1).alias("k"), first.alias("left"), rest.alias("right")), F.struct(F.lit(2).alias("k"), F.col("head").alias("left"), F.col("last").alias("right")))
    cut = kept.select("lang", "phrase", "a", F.explode(F.when(longer, cuts).otherwise(F.slice(cuts, 1, 1))).alias("cut")).select("lang", "phrase", "a", "cut.*")
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(known.select("lang", F.col("part").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = {name: F.col(name).cast("decimal(15,0)") for name in "alr"}
    cut = cut.withColumns({"over": exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"), "under": exact["l"] * exact["r"]})
    scored = cut.withColumn("score", F.expr("over div under"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("best")).select("lang", "phrase", "a", "best.*")

    def ranked(rows: DataFrame, *by: str) -> DataFrame:
        order = Window.partitionBy("lang", *by).orderBy(F.desc("score"), F.desc("a"), "phrase")
        return rows.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)

    # First within parts of a language, so that no task sorts all phrases of a common one.
    leading = ranked(ranked(best.withColumn("part", F.pmod(F.hash("phrase"), F.lit(256))), "part").drop("rank", "part"))
    total = counts.where("last is null").groupBy("lang").agg(F.sum("n").alias("n"))
    return leading.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language of the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
