"""Whole texts as flat byte arrays, for operators that work on words inside Arrow batches.

A word is a longest run of ASCII letters and digits and of any characters
beyond ASCII; ASCII letters are lower-cased.  All arrays cover one block of
rows, a megabyte of text, so a task's memory does not follow the size of
its partition.  A single longer text makes a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_LOWER = np.zeros(256, dtype=np.uint8)
_LOWER[ord("0") : ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
_LOWER[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LOWER[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LOWER[128:] = np.arange(128, 256)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            table = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Block(NamedTuple):
    """Rows ``first`` to ``first + rows`` of a batch: their bytes, and where each text starts and ends."""

    first: int
    rows: int
    data: np.ndarray
    offsets: np.ndarray


def blocks(column: pa.Array, limit: int = BLOCK_BYTES, rows: int = 1 << 16) -> Iterator[Block]:
    """Cut a text column into blocks of at most ``limit`` bytes and ``rows`` rows; null counts as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), row + rows, len(column))
        yield Block(row, end - row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end
    pa.default_memory_pool().release_unused()  # workers live on, and others need what a large batch took


class Words(NamedTuple):
    """The words of a block: hash, row within the block, first byte and end byte of each."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def words(block: Block) -> Words:
    """Find and hash the words of a block; a word never crosses from one text into the next."""
    n = len(block.data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, none)
    lower = _LOWER[block.data]
    inside = lower != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = block.offsets[:-1][block.offsets[:-1] < n]
    starts[first] = inside[first]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = block.offsets[1:][block.offsets[1:] > 0] - 1
    ends[last] = inside[last]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    powers, inverses = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(lower * powers[:n], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * inverses[start] + (end - start).astype(np.uint64))
    return Words(hashes, np.searchsorted(block.offsets, start, side="right") - 1, start, end)


def shingles(found: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and rows of all runs of ``size`` words; a shorter text, if it has words, is one run."""
    h, rows = found.hashes, found.rows
    if not len(h):
        return h, rows
    first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    count = np.diff(np.r_[first, len(h)])
    place = np.arange(len(h)) - np.repeat(first, count)
    left = np.repeat(count, count) - place
    total = np.zeros(len(h), np.uint64)
    for k in range(size):
        take = left > k
        total[take] = mix(total[take] + h[np.flatnonzero(take) + k] + np.uint64(k + 1))
    keep = (left >= size) | (place == 0)
    return total[keep], rows[keep]
