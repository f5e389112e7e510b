"""Documents that share most of their word shingles: an exact n-gram Jaccard join."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panenlake.llm.blocks import (
    REQUEST,
    answered,
    bucket_bits,
    each_block,
    requests,
    stored,
    to_blocks,
    with_answers,
)
from panenlake.llm.components import components
from panenlake.llm.words import Words, run_hashes, split_words

SHINGLE_WORDS = 5
PERCENT = 80
_SETS = "doc_id long, size long, digest binary, tokens binary, marks array<struct<mark: long, at: int>>"


def shingle_sets(words: Words, length: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, ascending; a shorter text's whole word sequence is its one shingle."""
    begin, hashes = words.windows(length)
    ends = np.searchsorted(begin, words.first)
    sets = [np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:])]
    for i in np.flatnonzero((words.counts > 0) & (words.counts < length)):
        sets[i] = run_hashes(words.hashes, words.first[i : i + 1], int(words.counts[i]))
    return sets


def _code(counts: np.ndarray) -> np.ndarray:
    """Counts as one byte: exact up to 128, then in steps of a twelfth."""
    return np.where(counts <= 128, counts, 128 + np.minimum(127, 8 * np.log2(np.maximum(counts, 1) / 128))).astype(np.uint8)


def _value(codes: np.ndarray) -> np.ndarray:
    return np.where(codes <= 128, codes, np.round(128 * 2 ** ((codes.astype(float) - 128) / 8)))


def _documents_with(keys: np.ndarray, notes: np.ndarray) -> np.ndarray:
    place, distinct = pd.factorize(keys)
    return _code(np.bincount(place, weights=_value(notes), minlength=len(distinct)))[place]


def _needed(percent: int, both):
    """Shared shingles that two sets need, from the sum of their sizes: ceil(percent * sum / (100 + percent))."""
    return F.ceil(percent * both / F.lit(100 + percent))


def _can_link(percent: int):
    """Whether two list entries can be the first shingle that a linked pair has in common."""
    rest = F.least(F.col("x.size") - F.col("x.at"), F.col("y.size") - F.col("y.at"))
    return rest >= _needed(percent, F.col("x.size") + F.col("y.size"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets really are similar enough."""
    tokens = sets.select(F.col("doc_id"), F.col("tokens"))
    both = (pairs.join(tokens.toDF("a", "of_a"), "a").join(tokens.toDF("b", "of_b"), "b"))

    def check(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch["of_a"], batch["of_b"]):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                merged = np.sort(np.concatenate([x, y]))
                shared = int(np.count_nonzero(merged[1:] == merged[:-1]))
                keep.append(100 * shared >= percent * (len(merged) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(check, "a long, b long")


def similar_documents(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE_WORDS,
                      text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Texts are lower-cased (A-Z) and split at ASCII white space. Every set is
    ordered by how few documents have a shingle, so that two similar sets must
    meet within the first fifth of their orders. Index lists hold only those
    places, and only of shingles that two documents have. They are searched in
    two steps that use how sets relate:

    - Equal sets are one entry. In each list, the set with the fewest rare
      shingles before the entry is compared with all others; those found
      similar to it take over its component and need no answers of their own.
    - Lists in which several components remain are compared entry by entry,
      between components alone. Lists are cut into blocks by set size, and
      blocks or entries are skipped whose sizes and places leave too few
      shingles to share.

    Returns one row for each input row: doc_id, n_shingles, component_id (the
    smallest doc_id reachable through links, itself included). Texts that are
    null or without words have no shingles and link with nothing. Rows that
    repeat an id count as one document; null ids stay null. Other columns are
    ignored.
    """
    blocks = to_blocks(docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text")))
    bits = bucket_bits(blocks, 8)

    def ask(block: int, rows: pa.Table, _) -> pa.Table:
        sets = shingle_sets(split_words(rows["text"].combine_chunks(), lower=True), shingle)
        keys, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
        return requests(block, keys, _code(counts), bits, short=True)

    def order(block: int, rows: pa.Table, known: np.ndarray) -> pa.Table:
        sets = shingle_sets(split_words(rows["text"].combine_chunks(), lower=True), shingle)
        keys = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]))
        marks, places, tokens, digests = [], [], [], []
        for one in sets:
            common = known[np.searchsorted(keys, one)].astype(np.uint64)
            ranked = np.sort(common << np.uint64(56) | one >> np.uint64(8))
            front = ranked[: len(ranked) - (percent * len(ranked) + 99) // 100 + 1]
            at = np.flatnonzero(front >> np.uint64(56) > 1)
            marks.append(front[at].view(np.int64))
            places.append(at.astype(np.int32))
            tokens.append(ranked.tobytes() if len(at) else None)
            digests.append(hashlib.blake2b(ranked, digest_size=16).digest() if len(at) else None)
        entries = pa.StructArray.from_arrays([pa.array(np.concatenate(marks)), pa.array(np.concatenate(places))], ["mark", "at"])
        ends = np.cumsum([0, *map(len, marks)]).astype(np.int32)
        return pa.table({"doc_id": rows["doc_id"], "size": pa.array([len(one) for one in sets], pa.int64()), "digest": pa.array(digests, pa.binary()),
                         "tokens": pa.array(tokens, pa.binary()), "marks": pa.ListArray.from_arrays(pa.array(ends), entries)})

    known = answered(each_block(blocks, ask, REQUEST), _documents_with, short=True)
    sets = stored(with_answers(blocks, known, order, _SETS), "shingle-sets")
    # Stored first, so that the joins below read plain tables, and Spark can split a large class of equal sets among tasks.
    classes = stored(sets.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("class_id")), "set-classes")
    # Documents that share nothing have no digest; kept out of the join, they don't pile up in one task.
    alone = sets.where("digest is null").select("doc_id", "size", F.lit(None).cast("long").alias("class_id"))
    same = sets.join(classes, "digest").select("doc_id", "size", "class_id")
    one_each = stored(sets.join(classes, "digest").where("doc_id = class_id").drop("class_id", "digest"), "distinct-sets")
    links = _links(one_each, percent)
    found = components(links).toDF("class_id", "component")
    linked = same.join(found, "class_id", "left").withColumn("class_id", F.coalesce("component", "class_id"))
    everyone = linked.select("doc_id", "size", "class_id").unionByName(alone)
    return everyone.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("class_id", "doc_id").alias("component_id"))


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links enough to connect every two similar sets."""
    entries = sets.select("doc_id", "size", F.explode("marks").alias("m")).select("doc_id", "size", "m.mark", "m.at")
    pivot = F.min(F.struct((F.col("at") / F.col("size")).alias("rare"), "doc_id", "size", "at"))
    pivots = entries.groupBy("mark").agg(pivot.alias("x"), F.count("*").alias("n")).where("n > 1")
    near = entries.alias("y").join(pivots, "mark").where((F.col("x.doc_id") != F.col("y.doc_id")) & _can_link(percent))
    near = near.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()
    to_pivots = stored(_linked(near, sets, percent), "links-to-pivots")

    known = components(to_pivots).toDF("doc_id", "component")
    entries = entries.join(known, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = entries.groupBy("mark").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    # Similar sizes differ by one block at most: sizes within a block differ by less than the factor that links allow.
    block = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(100.0 / percent)) + 1e-9)
    lists = stored(entries.join(mixed.select("mark"), "mark").withColumn("block", block), "mixed-lists")
    x = lists.withColumn("block", F.explode(F.array(F.col("block") - 1, F.col("block"), F.col("block") + 1))).alias("x")
    across = x.join(lists.alias("y"), ["mark", "block"]).where(
        (F.col("x.doc_id") < F.col("y.doc_id")) & (F.col("x.component") != F.col("y.component")) & _can_link(percent))
    across = across.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()
    return to_pivots.unionByName(_linked(across, sets, percent))


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shingle count and the group of similar documents that it belongs to."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
