"""Texts of an Arrow batch as flat byte arrays: words, lines and their 64-bit hashes, without a loop over words.

A batch's texts lie one after the other in one UTF-8 buffer. Words are runs of
bytes other than space and 0x09-0x0D, so they never cross texts and never cut
a character in two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER_ASCII = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds at most `limit` text bytes, or one longer text.

    This bounds the working arrays, which take some ten times the text's size.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes and each text's start in them, with the end as a last entry; null counts as empty."""
    values = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = values.buffers()
    starts = np.frombuffer(offsets, np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any of their bits can serve as a hash."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES)
        up, down = np.full(size, _BASE), np.full(size, _INVERSE)
        up[0] = down[0] = 1
        _powers = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span data[start:end]; equal bytes give equal hashes wherever they lie."""
    up, down = _powers_up_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the number of its first word (with the total as a last entry).

    `between` tells for each byte value whether it lies between words.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~between[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    final = inside[:-1] & ~inside[1:]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    begins[cuts] = inside[cuts]
    cuts = cuts[cuts > 0]
    final[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(final) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, first: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `width` words inside one text, with each text's first run (and the total)."""
    counts = np.maximum(np.diff(first) - (width - 1), 0)
    runs = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(runs[-1]) + np.repeat(first[:-1] - runs[:-1], counts)
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        total = total * _BASE + words[at + k]
    return mix(total), runs


def shingle_sets(column: pa.Array, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of runs of `width` words, in lower-case A-Z.

    A text of fewer words has one entry, for the whole sequence; a text
    without words, or null, has none.
    """
    data, offsets = text_bytes(column)
    data = LOWER_ASCII[data]
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    hashes, runs = window_hashes(words, first, width)
    sets = []
    for i in range(len(column)):
        a, b = first[i], first[i + 1]
        if runs[i] < runs[i + 1]:
            sets.append(np.unique(hashes[runs[i]:runs[i + 1]]))
        elif a < b:
            short = np.uint64(b - a)
            for w in words[a:b]:
                short = np.uint64((int(short) * int(_BASE) + int(w)) % (1 << 64))
            sets.append(mix(np.array([short])))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
