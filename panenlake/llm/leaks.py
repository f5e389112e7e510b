"""Find benchmark passages in documents, word for word or with small edits.

An item may differ from a document in a few words. Cut into one run of words
more than that, at least one run of it is left as it was wherever the item
stands, for each edit harms one run at most. So every place that shares no run
with an item is ruled out for certain, and no passage is missed. The places
left are checked by their exact edit distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panenlake.llm.words import Words, in_chunks, run_hashes, split_words

PERCENT = 80
#: Items of fewer words are everyday phrases, which say nothing of a leak.
LEAST_WORDS = 5
#: Items of fewer words must be there word for word; with an edit, they can't be told from chance.
LEAST_EDITED = 9
ITEMS_AT_ONCE = 5_000
_FILTER_BITS = 20
RESULT = "doc_id long, item_id long, first_word long, edits int"


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


def _filter(keys: np.ndarray) -> np.ndarray:
    found = np.zeros(1 << _FILTER_BITS, dtype=bool)
    found[_slot(keys)] = True
    return found


class Index:
    """Runs of words of a bounded set of items, by their length; ``slack`` is how many edits each item may have."""

    def __init__(self, items: list[tuple[int, str]], percent: int):
        words = split_words(pa.array([text for _, text in items], pa.string()), lower=True)
        self.ids = [item for item, _ in items]
        self.words = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
        self.slack = [len(own) * (100 - percent) // 100 if len(own) >= LEAST_EDITED else 0 for own in self.words]
        runs: dict[int, list[tuple[int, int]]] = {}
        for i, (own, slack) in enumerate(zip(self.words, self.slack)):
            if len(own) >= LEAST_WORDS:
                cuts = [len(own) * k // (slack + 1) for k in range(slack + 2)]
                for begin, end in zip(cuts, cuts[1:]):
                    runs.setdefault(end - begin, []).append((i, begin))
        self.runs = []
        for length, places in runs.items():
            item, offset = np.array(places, dtype=np.int64).T
            keys = run_hashes(words.hashes, words.first[item] + offset, length)
            order = np.argsort(keys)
            self.runs.append((length, _filter(keys), keys[order], item[order], offset[order]))

    def candidates(self, words: Words):
        """(item, place of the run, place of the item's first word) for each run that a text shares with an item."""
        for length, known, keys, item, offset in self.runs:
            places, found = words.windows(length)
            passed = known[_slot(found)]
            places, found = places[passed], found[passed]
            low, high = np.searchsorted(keys, found), np.searchsorted(keys, found, side="right")
            for n in range(int((high - low).max(initial=0))):
                own = np.flatnonzero(low + n < high)
                yield item[low[own] + n], places[own], places[own] - offset[low[own] + n]


def edits_within(item: np.ndarray, text: np.ndarray) -> int:
    """The least edits that turn ``item`` into some stretch of ``text`` (Myers' bit-parallel search)."""
    n = len(item)
    where: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        where[word] = where.get(word, 0) | 1 << i
    every, top = (1 << n) - 1, 1 << (n - 1)
    up, down, now, best = every, 0, n, n
    for word in text.tolist():
        match = where.get(word, 0)
        cross = (((match & up) + up) ^ up) | match | down
        rise, fall = down | ~(cross | up) & every, up & cross
        now += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & every, fall << 1 & every
        up, down = fall | ~((match | down) | rise) & every, rise & (match | down)
        best = min(best, now)
    return best


def find_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = PERCENT, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Pairs of documents and benchmark items: doc_id, item_id, first_word and edits.

    A document holds an item (item_id, text) if some stretch of its words is at
    most ``100 - percent`` % of the item's words away from it, in inserted,
    dropped or changed words, A-Z in lower case. ``first_word`` is about where it
    starts. Every such pair is found. Documents are searched for 5,000 items at a
    time, so no more items than that are ever sent to a task. Items of five to
    eight words match word for word only. Shorter ones match nothing, like null
    or empty texts. Repeated rows give repeated pairs. Other columns are ignored.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must lie above 0 and at most at 100")
    own = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    items = benchmark.where("text is not null and item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    parts = -(-items.count() // ITEMS_AT_ONCE)
    numbered = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, parts))))
    found = docs.sparkSession.createDataFrame([], RESULT)
    for part in range(parts):
        index = Index([(r.item_id, r.text) for r in numbered.where(F.col("part") == part).collect()], percent)
        found = found.unionByName(own.mapInArrow(_search(index), RESULT))
    return found


def _search(index: Index):
    def search(batches):
        for batch in in_chunks(batches, "text"):
            words, out = split_words(batch["text"], lower=True), {}
            for item, run, place in index.candidates(words):
                # The run lies inside the document, while the item's first words may be missing before its start.
                doc = np.searchsorted(words.first, run, side="right") - 1
                for i, d, p in set(zip(item.tolist(), doc.tolist(), ((place - words.first[doc]) // 8 * 8).tolist())):
                    if (d, i, p) in out:
                        continue
                    one, slack = index.words[i], index.slack[i]
                    first, end = int(words.first[d]), int(words.first[d + 1])
                    near = words.hashes[first + max(0, p - slack) : min(end, first + p + 8 + len(one) + slack)]
                    # Each word of the item that isn't near costs an edit, which settles most candidates.
                    missing = len(one) - sum(map(set(near.tolist()).__contains__, one.tolist()))
                    edits = edits_within(one, near) if missing <= slack else missing
                    out[d, i, p] = (edits, max(0, p)) if edits <= slack else None
            best: dict = {}
            for (d, i, _), hit in out.items():
                if hit:
                    best[d, i] = min(hit, best.get((d, i), hit))
            if best:
                ids = batch["doc_id"].to_pylist()
                rows = [{"doc_id": ids[d], "item_id": index.ids[i], "first_word": at, "edits": edits} for (d, i), (edits, at) in best.items()]
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int64()), ("edits", pa.int32())]))

    return search


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
