"""Words and word shingles of UTF-8 text columns, as NumPy arrays.

A word is a run of bytes other than the space and the controls 0x09-0x0D, so
words are found in the UTF-8 bytes without decoding them. Work goes in blocks
of bounded size, whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 20
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


class Words(NamedTuple):
    """Byte spans of words, the row each belongs to, and a 64-bit hash of its bytes."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base, and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(max(n, _BLOCK + 1), base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers = tuple(tables)
    return _powers


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans of ``data``: polynomial prefix sums, then mixed."""
    power, inverse = _powers_up_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * power[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its row offsets; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _blocks(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about ``_BLOCK`` bytes that split no word."""
    lo = 0
    while lo < len(data):
        hi = min(lo + _BLOCK, len(data))
        while hi < len(data):
            cut = offsets[np.searchsorted(offsets, hi, "right") - 1]
            spaces = np.flatnonzero(SPACE[data[max(lo, hi - 4096) : hi]])
            if len(spaces):
                cut = max(cut, max(lo, hi - 4096) + spaces[-1] + 1)
            if cut > lo:
                hi = int(cut)
                break
            hi = min(hi + 4096, len(data))
        yield lo, hi
        lo = hi


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """All words of the rows that ``offsets`` cuts ``data`` into, in text order."""
    found = []
    for lo, hi in _blocks(data, offsets):
        block = data[lo:hi]
        inside = ~SPACE[block]
        before, after = np.zeros(hi - lo, bool), np.zeros(hi - lo, bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        rows = offsets[np.searchsorted(offsets, lo, "right") : np.searchsorted(offsets, hi)] - lo
        before[rows], after[rows - 1] = False, False
        start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        hashes = span_hashes(block, start, end)
        found.append((start + lo, end + lo, np.searchsorted(offsets, start + lo, "right") - 1, hashes))
    if not found:
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    return Words(*(np.concatenate(x) for x in zip(*found)))


def shingles(words: Words, rows: int, size: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every ``size`` successive words, their rows and first words, in text order.

    A row with fewer words gives one shingle of all of them; one without words, none.
    """
    counts = np.bincount(words.row, minlength=rows)
    stop = np.cumsum(counts)
    at = np.arange(len(words.row))
    last = stop[words.row]
    whole = (at + size <= last) | (at == last - counts[words.row])
    at, last = at[whole], last[whole]
    total = np.zeros(len(at), np.uint64)
    for i in range(size):
        inside = at + i < last
        part = words.hash[np.where(inside, at + i, 0)] * np.uint64(pow(_BASE, i + 1, 1 << 64))
        total += np.where(inside, part, np.uint64(0))
    return mix(total), words.row[at], at


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 1 << 22
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(ends):
            base = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, base + limit, "right")))
            yield batch.slice(at, to - at)
            at = to
