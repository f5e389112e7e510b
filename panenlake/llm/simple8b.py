"""Simple-8b: unsigned integers packed into 64-bit words.

A word's top four bits, its *selector*, say how many integers share the other
60 bits. Integers too large for that follow an escape word as a word of their
own. The integers are cut into blocks that start on a word of their own, and
the offsets of those words are kept, so all blocks are coded or decoded side by
side, one array operation for each step.

Coded form, little-endian: "S8B1", block length (uint32), number of integers
(uint64), first word of each block (uint64 each), words (uint64 each).
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 1024
#: (integers, bits of each) by selector, from 0; selector 15 escapes one integer to the next word.
SELECTORS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
ESCAPE = 15
_COUNTS = np.array([count for count, _ in SELECTORS] + [0, 1])
_MOST = 60  # integers in one word
_SLAB = 128  # blocks that are worked on together, so that they stay in the processor's cache
_HEAD = struct.Struct("<4sIQ")


def _widths(values: np.ndarray) -> np.ndarray:
    """The first selector wide enough for each value; the number of selectors if none is."""
    need = np.zeros(values.shape, dtype=np.uint8)
    for _, bits in SELECTORS:
        if not (more := values > values.dtype.type(min((1 << bits) - 1, np.iinfo(values.dtype).max))).any():
            break
        need += more
    return need


def _choices(need: np.ndarray) -> np.ndarray:
    """The densest selector for a word that starts at each place of each block."""
    n = need.shape[1] - _MOST
    choice = np.where(need[:, :n] == len(SELECTORS), ESCAPE, len(SELECTORS) - 1).astype(np.uint8)
    widest, have = need, 1
    for selector in range(len(SELECTORS) - 2, -1, -1):
        count = SELECTORS[selector][0]
        while have < count:
            step = min(have, count - have)
            widest, have = np.maximum(widest[:, :-step], widest[:, step:]), have + step
        np.copyto(choice, selector, where=widest[:, :n] <= selector)
    return choice


def _pack(values: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of each block, and all words, of some whole blocks (the last may be short)."""
    n, n_blocks = len(values), -(-len(values) // block)
    grid = np.zeros((n_blocks, block + _MOST), dtype=values.dtype)
    full = n // block
    grid[:full, :block] = values[: full * block].reshape(full, block)
    grid[full:, : n - full * block] = values[full * block :]
    choice = _choices(_widths(grid))
    ends = np.minimum(block, n - np.arange(n_blocks) * block)
    at, used, rows, steps = np.zeros(n_blocks, np.int64), np.zeros(n_blocks, np.int64), np.arange(n_blocks), []
    while len(rows):
        start = at[rows]
        selector = choice[rows, start]
        steps.append((rows, start, used[rows], selector))
        at[rows] = start + _COUNTS[selector]
        used[rows] += 1 + (selector == ESCAPE)
        rows = rows[at[rows] < ends[rows]]
    row, start, nth, selector = (np.concatenate(x) for x in zip(*steps))
    first = np.cumsum(used) - used
    place, source, flat = first[row] + nth, row * (block + _MOST) + start, grid.reshape(-1)
    words = np.zeros(int(used.sum()), dtype=np.uint64)
    for s in np.unique(selector).tolist():
        own = np.flatnonzero(selector == s)
        if s == ESCAPE:
            words[place[own]], words[place[own] + 1] = np.uint64(ESCAPE << 60), flat[source[own]]
            continue
        word, (count, bits) = np.full(len(own), s << 60, dtype=np.uint64), SELECTORS[s]
        for k in range(count):
            word |= flat[source[own] + k].astype(np.uint64) << np.uint64(bits * k)
        words[place[own]] = word
    return first, words


def encode(values: np.ndarray, block: int = BLOCK) -> bytes:
    """Pack unsigned integers."""
    firsts, words, before, slab = [], [], 0, _SLAB * block
    for at in range(0, len(values), slab):
        first, packed = _pack(np.ascontiguousarray(values[at : at + slab]), block)
        firsts.append((first + before).astype(np.uint64).tobytes())
        words.append(packed.tobytes())
        before += len(packed)
    return b"".join([_HEAD.pack(b"S8B1", block, len(values)), *firsts, *words])


def decode(coded: bytes) -> np.ndarray:
    """The integers that ``encode`` packed."""
    magic, block, n = _HEAD.unpack_from(coded)
    if magic != b"S8B1":
        raise ValueError("not Simple-8b data")
    n_blocks = -(-n // block)
    first = np.frombuffer(coded, np.uint64, n_blocks, _HEAD.size).astype(np.int64)
    words = np.frombuffer(coded, np.uint64, offset=_HEAD.size + 8 * n_blocks)
    first, out = np.append(first, len(words)), np.empty(n_blocks * block, dtype=np.uint64)
    for at in range(0, n_blocks, _SLAB):
        own = first[at : at + _SLAB + 1]
        out[at * block : (at + len(own) - 1) * block] = _unpack(words[own[0] : own[-1]], own - own[0], block)
    return out[:n]


def _unpack(words: np.ndarray, first: np.ndarray, block: int) -> np.ndarray:
    selector = (words >> np.uint64(60)).astype(np.uint8)
    counts = _COUNTS[selector]
    if (selector == ESCAPE).any():
        for at in np.flatnonzero(selector == ESCAPE).tolist():
            if selector[at] == ESCAPE:  # else it is itself the integer of the escape before it
                selector[at + 1], counts[at + 1] = ESCAPE + 1, 0
    before = np.cumsum(counts) - counts
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    target = row * (block + _MOST) + before - before[first[:-1]][row]
    out = np.zeros((len(first) - 1) * (block + _MOST), dtype=np.uint64)
    for s in np.unique(selector).tolist():
        own = np.flatnonzero(selector == s)
        if s == ESCAPE:
            out[target[own]] = words[own + 1]
        elif s < ESCAPE:
            (count, bits), word, place = SELECTORS[s], words[own], target[own]
            for k in range(count):
                out[place + k] = word >> np.uint64(bits * k) & np.uint64((1 << bits) - 1)
    return out.reshape(-1, block + _MOST)[:, :block].reshape(-1)
