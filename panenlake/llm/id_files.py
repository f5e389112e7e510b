"""Token ids of a corpus as binary files: Simple-8b words in document order, written and read back with Spark.

A file set is a Parquet folder, so any store that Spark reaches can hold it.
Each row is a run of documents: ``part`` (rows sort by it), ``doc_ids``,
``lengths`` (ids of each document) and ``ids`` (all of them, end to end), the
last two in the coded form of ``simple8b``.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panenlake.llm import simple8b
from panenlake.llm.word_ids import BLOCK_BYTES, encoded
from panenlake.session import workspace

WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
_RANGES = 1024
FILE = "part long, doc_ids array<long>, n_ids long, lengths binary, ids binary"


def _range_parts(docs: DataFrame):
    """A function that gives each document a part, so that parts and ids ascend together.

    Up to 1,024 quantiles of the ids are found first; each range between two is
    cut evenly into as many parts as its share of the text needs.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = max(1, round(n_bytes / BLOCK_BYTES))
    n_ranges = min(n_parts, _RANGES)
    cuts = docs.approxQuantile("doc_id", [i / n_ranges for i in range(n_ranges + 1)], 0.1 / n_ranges)
    edges, each = np.array(cuts or [0.0, 0.0]), -(-n_parts // n_ranges)

    def part_of(rows: pa.Table) -> np.ndarray:
        ids = rows["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy().astype(float)
        place = np.clip(np.searchsorted(edges, ids, side="right") - 1, 0, max(0, len(edges) - 2))
        low, high = edges[place], edges[np.minimum(place + 1, len(edges) - 1)]
        within = np.clip((ids - low) / np.maximum(high - low, 1) * each, 0, each - 1)
        return place.astype(np.int64) * each + within.astype(np.int64)

    return part_of


def write_ids(docs: DataFrame, path: str, folder: str, end_id: int = END_ID, text: str = "text", doc_id: str = "doc_id") -> None:
    """Encode every text with the tokenizer file ``path`` and write the ids, in ascending order of documents, to ``folder``.

    ``end_id`` closes each document; a null text has no other id. Repeated
    rows are written as often as they occur, null ids first. The tokenizer must
    be one that drops white space.
    """
    docs = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))

    def use(part: int, rows: pa.Table, counts: np.ndarray, ids: np.ndarray) -> pa.Table:
        ends = np.cumsum(counts)
        closed = np.insert(ids, ends, end_id)
        order = pc.sort_indices(rows["doc_id"], null_placement="at_start").to_numpy().astype(np.int64)
        if (np.diff(order) < 0).any():
            starts, sizes = ends - counts + np.arange(len(counts)), counts + 1
            closed = np.concatenate([closed[starts[i] : starts[i] + sizes[i]] for i in order])
        return pa.table({
            "part": [part], "doc_ids": pa.array([rows["doc_id"].take(pa.array(order)).to_pylist()], pa.list_(pa.int64())), "n_ids": [len(closed)],
            "lengths": pa.array([simple8b.encode((counts[order] + 1).astype(np.uint32))], pa.binary()),
            "ids": pa.array([simple8b.encode(closed.astype(np.uint32))], pa.binary()),
        })

    encoded(docs, path, False, use, FILE, part_of=_range_parts(docs)).write.option("compression", "zstd").parquet(folder)


def read_ids(spark: SparkSession, folder: str, digests: bool = False) -> DataFrame:
    """Documents of a file set: doc_id, start (ids of all documents before it), n_tokens, and ids.

    ``digests`` gives ids_crc32 in place of ids: the CRC-32 of the ids as
    little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(FILE).parquet(folder)
    sizes = files.select("part", "n_ids", F.floor(F.col("part") / 4096).alias("run"))
    runs = sizes.groupBy("run").agg(F.sum("n_ids").alias("n")).withColumn("run_start", F.sum("n").over(Window.orderBy("run")) - F.col("n"))
    own = F.sum("n_ids").over(Window.partitionBy("run").orderBy("part")) - F.col("n_ids")
    starts = sizes.withColumn("own", own).join(runs, "run").select("part", (F.col("own") + F.col("run_start")).alias("first"))
    kind = "ids_crc32 long" if digests else "ids array<long>"

    def expand(batches):
        for batch in batches:
            for row in batch.to_pylist():
                lengths, ids = simple8b.decode(row["lengths"]).astype(np.int64), simple8b.decode(row["ids"])
                ends = np.cumsum(lengths)
                if digests:
                    raw = memoryview(ids.astype("<u4")).cast("B")
                    last = pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())], pa.int64())
                else:
                    last = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids.astype(np.int64)))
                yield from pa.table({"part": pa.array(np.full(len(ends), row["part"])), "doc_id": pa.array(row["doc_ids"], pa.int64()),
                                     "before": pa.array(ends - lengths), "n_tokens": pa.array(lengths), kind.split()[0]: last}).to_batches()

    found = files.select("part", "doc_ids", "lengths", "ids").mapInArrow(expand, f"part long, doc_id long, before long, n_tokens long, {kind}")
    return found.join(starts, "part").select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", kind.split()[0])


def id_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids with the public word tokenizer in TOKENIZER_DIR, and report what the files hold."""
    folder = workspace(spark, "token-ids", fresh=True)
    path = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    write_ids(spark.read.parquet(f"{data_dir}/documents.parquet"), path, folder)
    return read_ids(spark, folder, digests=True)
