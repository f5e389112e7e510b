"""A count-min sketch of bounded size, which tells tasks what a whole corpus holds once, or not at all.

Every key falls into one cell in each row. A cell counts all keys that fall into
it, so it never counts too few: an estimate of one or none is a proof. With too
many keys for its size the sketch proves less, but nothing false.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panenlake.llm.blocks import expand, squeeze
from panenlake.llm.words import mix

#: Rows of a sketch, and the most cells of each as a power of two: 16 MB in all, a bit for each cell.
ROWS, MOST_BITS = 2, 26
_SEGMENT = 1 << 16
_PIECE = "tasks int, segment int, cells binary"


def _cells(keys: np.ndarray, row: int, width: int) -> np.ndarray:
    return (mix(keys.view(np.uint64) + np.uint64(row)) % np.uint64(width)).astype(np.int64)


def counted(keys: DataFrame, n: int, least: int) -> np.ndarray:
    """Which cells hold ``least`` (1 or 2) of the keys or more, as packed bits for each row.

    ``keys`` has one long column without nulls; ``n`` is about how many there are.
    """
    width = 1 << min(MOST_BITS, max(16, (8 * n).bit_length()))

    def count(batches):
        seen = np.zeros((ROWS, width), np.uint8)
        for batch in batches:
            for row in range(ROWS):
                cells, times = np.unique(_cells(batch.column(0).to_numpy(), row, width), return_counts=True)
                seen[row, cells] = np.minimum(seen[row, cells] + np.minimum(times, 2), 2)
        for i, piece in enumerate(seen.reshape(-1, _SEGMENT)):
            if piece.any():
                yield pa.RecordBatch.from_pydict({"tasks": pa.array([TaskContext.get().partitionId() // 64], pa.int32()), "segment": pa.array([i], pa.int32()), "cells": [squeeze(piece)]})

    def merge(pieces: pa.Table) -> pa.Table:
        total = reduce(lambda a, b: np.minimum(a + b, 2), (expand(p.as_py()) for p in pieces["cells"]))
        return pa.table({"tasks": pieces["tasks"][:1], "segment": pieces["segment"][:1], "cells": pa.array([squeeze(total)])})

    merged = keys.mapInArrow(count, _PIECE).groupBy("tasks", "segment").applyInArrow(merge, _PIECE)
    merged = merged.withColumn("tasks", F.lit(0)).groupBy("segment").applyInArrow(merge, _PIECE)
    bits = np.zeros((ROWS * width // _SEGMENT, _SEGMENT // 8), np.uint8)
    for row in merged.toLocalIterator():
        bits[row.segment] = np.packbits(expand(row.cells) >= least)
    return bits.reshape(ROWS, -1)


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may have been counted as often as ``counted`` asked for; False is certain."""
    held = np.ones(len(keys), dtype=bool)
    for row, own in enumerate(bits):
        cells = _cells(keys, row, 8 * len(own))
        held &= (own[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
    return held
