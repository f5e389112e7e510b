"""Blocks of documents, and questions that blocks ask each other by key.

Several operators need to know, for millions of keys in a text, something
that only the whole corpus can tell: whether a passage repeats, how many
documents hold a shingle, which ids a word has. Sending one row for each key
would cost more than the text itself. Instead, documents are folded into
blocks of some megabytes, a block sends each of its distinct keys once,
packed into one row for each key range (*bucket*), and the task of a bucket
sends back one packed answer for each row. A very frequent key thus counts at
most once for each block, whatever its share of the corpus.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panenlake.llm.words import in_chunks
from panenlake.session import workspace

BLOCK_BYTES = 8 << 20
#: Keys that one bucket's task holds at a time, about.
BUCKET_KEYS = 1 << 20
REQUEST = "block long, bucket int, n_keys long, keys binary, notes binary"
ANSWER = "block long, bucket int, answer binary"


def squeeze(values: np.ndarray | bytes) -> bytes:
    """Compressed bytes, with their length in front."""
    raw = values.tobytes() if isinstance(values, np.ndarray) else values
    return struct.pack("<q", len(raw)) + (pa.Codec("zstd", 1).compress(raw, asbytes=True) if raw else b"")


def expand(packed: bytes, dtype=np.uint8) -> np.ndarray:
    """The array that ``squeeze`` packed."""
    (size,) = struct.unpack("<q", packed[:8])
    return np.frombuffer(pa.Codec("zstd").decompress(packed[8:], size, asbytes=True) if size else b"", dtype=dtype)


def fold(batches: list[pa.RecordBatch]) -> bytes:
    """Rows as one compressed value."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batches[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        for batch in batches:
            out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unfold(packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(packed).read_all().combine_chunks()


def folded(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[tuple[int, list[pa.RecordBatch]]]:
    """Runs of a task's rows that hold about ``limit`` bytes of ``column``, each with an id of its own."""
    task, held, size, made = TaskContext.get().partitionId(), [], 0, 0
    for batch in in_chunks(batches, column, limit):
        size += batch.column(batch.schema.get_field_index(column)).nbytes
        held.append(batch)
        if size >= limit:
            yield (task << 32) + made, held
            held, size, made = [], 0, made + 1
    if held:
        yield (task << 32) + made, held


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back, so that lost executors cost no rework."""
    spark = df.sparkSession
    path = workspace(spark, name, fresh=True)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def to_blocks(docs: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` as stored rows (block, n_bytes, rows), each holding about ``block_bytes`` of text."""

    def pack(batches):
        for block, held in folded(batches, text, block_bytes):
            size = sum(b.column(b.schema.get_field_index(text)).nbytes for b in held)
            yield pa.RecordBatch.from_pydict({"block": [block], "n_bytes": [size], "rows": [fold(held)]})

    return stored(docs.mapInArrow(pack, "block long, n_bytes long, rows binary"), "blocks")


def bucket_bits(blocks: DataFrame, bytes_per_key: float) -> int:
    """How many leading bits of a key choose its bucket, so that a bucket's keys fit a task at any size of the corpus."""
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    return max(4, int(np.ceil(np.log2(max(1.0, total / bytes_per_key / BUCKET_KEYS)))))


def requests(block: int, keys: np.ndarray, notes: np.ndarray, bits: int, short: bool = False) -> pa.Table:
    """Rows that ask for each of a block's ``keys`` (ascending, distinct), with a note of one byte on each.

    ``short`` sends 32 bits of each key besides those that its bucket implies:
    half the volume, for answers that may rarely mix up two keys.
    """
    cuts = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    ends = np.concatenate([[0], cuts, [len(keys)]])
    full = np.flatnonzero(np.diff(ends))
    sent = ((keys << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32) if short else keys
    return pa.table({
        "block": pa.array(np.full(len(full), block)), "bucket": pa.array(full.astype(np.int32)),
        "n_keys": pa.array(np.diff(ends)[full]),
        "keys": pa.array([sent[ends[b] : ends[b + 1]].tobytes() for b in full], pa.binary()),
        "notes": pa.array([squeeze(notes[ends[b] : ends[b + 1]]) for b in full], pa.binary()),
    })


def answered(asked: DataFrame, answer: Callable[[np.ndarray, np.ndarray], np.ndarray], short: bool = False) -> DataFrame:
    """Answer each bucket's requests together.

    ``answer`` gets the keys of all blocks end to end and their notes, and
    returns one byte for each.
    """

    def reply(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(k.as_py(), dtype=np.uint32 if short else np.uint64) for k in table["keys"]])
        notes = np.concatenate([expand(n.as_py()) for n in table["notes"]])
        ends = np.cumsum(table["n_keys"].to_numpy())[:-1]
        packed = [squeeze(part) for part in np.split(answer(keys, notes).astype(np.uint8), ends)]
        return pa.table({"block": table["block"], "bucket": table["bucket"], "answer": pa.array(packed, pa.binary())})

    return stored(asked.groupBy("bucket").applyInArrow(reply, ANSWER), "answers")


def each_block(blocks: DataFrame, work: Callable[[int, pa.Table, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Run ``work(block, rows, no answers)`` on each block where it lies."""

    def run(batches):
        for batch in batches:
            for block, rows in zip(batch["block"], batch["rows"]):
                yield from work(block.as_py(), unfold(rows.as_py()), np.zeros(0, np.uint8)).to_batches()

    return blocks.mapInArrow(run, schema)


def with_answers(blocks: DataFrame, answers: DataFrame, work: Callable[[int, pa.Table, np.ndarray], pa.Table],
                 schema: str) -> DataFrame:
    """Run ``work(block, rows, answers)`` on each block, its answers in the order in which it sent its keys."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = right.sort_by("bucket")["answer"]
        known = np.concatenate([np.zeros(0, np.uint8), *(expand(a.as_py()) for a in parts)])
        return work(left["block"][0].as_py(), unfold(left["rows"][0].as_py()), known)

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)
