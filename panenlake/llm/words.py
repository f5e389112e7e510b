"""Words of whole Arrow text columns, found and hashed without a Python loop per word.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).
Every function here works on a column's UTF-8 buffer at once with numpy, so a
task's cost is a few array passes per batch. Hashes are 64-bit and the same in
every process. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

#: Text that one numpy pass works on; a longer single text is a pass of its own.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd and 1 modulo 4, so its powers can be undone modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LANE_MASK = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of a base modulo 2**64, grown on demand and kept for the worker's life."""

    def __init__(self, base: int):
        self._base, self._values = np.uint64(base), np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self._values) < n:
            steps = np.full(max(n, 1 << 16), self._base, dtype=np.uint64)
            steps[0] = 1
            self._values = np.cumprod(steps, dtype=np.uint64)
        return self._values[:n]


_POWERS, _INVERSES = _Powers(_BASE), _Powers(_BASE_INVERSE)


def run_hashes(values: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run ``values[start:start + length]``, equal for equal runs wherever they lie."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _POWERS.upto(len(values)), out=sums[1:])
    return mix((sums[starts + length] - sums[starts]) * _INVERSES.upto(len(values) + 1)[starts])


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each byte run ``data[start:end]``, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    left = ends - starts
    hashes = mix(left.astype(np.uint64) * np.uint64(_BASE))
    hashes = mix(hashes ^ (eight[starts] & _LANE_MASK[np.minimum(left, 8)]))
    rows = np.flatnonzero(left > 8)
    at, left = starts[rows] + 8, left[rows] - 8
    while len(rows):
        hashes[rows] = mix(hashes[rows] ^ (eight[at] & _LANE_MASK[np.minimum(left, 8)]))
        more = left > 8
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return hashes


@dataclass
class Words:
    """The words of some texts, in order; ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray  # the texts' bytes, end to end
    starts: np.ndarray  # of each word in data
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word and hash of every run of ``length`` words inside one text."""
        begin = np.arange(len(self.starts))
        begin = begin[begin + length <= np.repeat(self.first[1:], self.counts)]
        return begin, run_hashes(self.hashes, begin, length)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes, end to end, and the offset at which each text starts (and the last ends)."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash every word; ``lower`` folds A-Z first."""
    data, at = text_bytes(texts)
    if lower:
        data = data + (data - np.uint8(65) < 26).view(np.uint8) * np.uint8(32)
    inside = (data != 0x20) & (data - np.uint8(0x09) > 4)
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    if len(data):
        edge[0], edge[-1] = inside[0], inside[-1]
    # Where one text's last word meets the next text's first, no byte changes kind: both end there.
    inner = np.unique(at[(at > 0) & (at < len(data))])
    joined = inner[inside[inner] & inside[inner - 1]] if len(inner) else inner
    bounds = np.flatnonzero(edge)
    if len(joined):
        bounds = np.sort(np.concatenate([bounds, joined, joined]))
    starts, ends = bounds[0::2], bounds[1::2]
    return Words(data, starts, ends, np.searchsorted(starts, at), byte_hashes(data, starts, ends))


def in_chunks(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes in each; rows stay whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = text_bytes(batch.column(batch.schema.get_field_index(column)))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(at, at[row] + limit, side="right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, where each first stands, and each key's place among them."""
    codes, distinct = pd.factorize(keys)
    first = np.empty(len(distinct), dtype=np.int64)
    first[codes[::-1]] = np.arange(len(keys))[::-1]
    order = np.argsort(distinct)
    rank = np.empty(len(distinct), dtype=np.int64)
    rank[order] = np.arange(len(distinct))
    return distinct[order], first[order], rank[codes]


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray, step: int = 1 << 17) -> np.ndarray:
    """The runs ``values[start:start + count]``, end to end; places are made for ``step`` runs at a time to save memory."""
    ends = np.cumsum(counts)
    out = np.empty(int(ends[-1]) if len(ends) else 0, dtype=values.dtype)
    for i in range(0, len(starts), step):
        own = slice(i, i + step)
        first = int(ends[i] - counts[i])
        shift = np.repeat(starts[own] - (ends[own] - counts[own]), counts[own])
        out[first : first + len(shift)] = values[shift + np.arange(first, first + len(shift))]
    return out
