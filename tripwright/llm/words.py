"""Vectorised word splitting and hashing of Arrow text columns.

A batch of texts is handled as one byte array: a table lookup marks the bytes
that belong to words, and prefix sums of a 64-bit polynomial give the hash of
any word, or of any run of words, without a Python loop.  Batches are cut so
that the temporary arrays stay small; a single text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

# Bytes of text handled at once; the temporary arrays take about 40 times as much.
CHUNK_BYTES = 2_000_000

_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 2**64)


def _byte_class(ranges: list[tuple[int, int]], inside: bool) -> np.ndarray:
    table = np.full(256, not inside)
    for first, last in ranges:
        table[first:last + 1] = inside
    return table


# Words are what stands between spaces, tabs and line ends.
SPACED = _byte_class([(0x20, 0x20), (0x09, 0x0D)], inside=False)
# Words are ASCII letters and digits and every character beyond ASCII.
ALPHANUMERIC = _byte_class([(0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)], inside=True)

_FOLDED = _BYTE_VALUES.copy()
_FOLDED[0x41:0x5B] = _BYTE_VALUES[0x61:0x7B]

_powers = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64; kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair; equal runs hash alike wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_STEP, len(values)), out=sums[1:])
    back = _power(_STEP_BACK, len(values) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of a batch: byte positions, hashes and where each text's words begin."""

    data: np.ndarray       # bytes of all texts
    text_ends: np.ndarray  # text i has bytes text_ends[i]:text_ends[i + 1]
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray      # text i has words first[i]:first[i + 1]

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> np.ndarray:
        """Start of every run of ``size`` words that lies within one text."""
        if len(self.hashes) < size:
            return np.zeros(0, np.int64)
        last = np.repeat(self.first[1:], np.diff(self.first))
        at = np.arange(len(self.hashes))
        return at[at + size <= last]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, letters: np.ndarray = SPACED, fold_case: bool = False) -> Words:
    """Split every text into words; ``fold_case`` hashes A-Z as a-z."""
    data, bounds = text_bytes(texts)
    n = len(data)
    inside = letters[data]
    opens, closes = inside.copy(), inside.copy()
    if n:
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        cut = bounds[(bounds > 0) & (bounds < n)]
        opens[cut] = inside[cut]
        closes[cut - 1] = inside[cut - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = run_hashes((_FOLDED if fold_case else _BYTE_VALUES)[data], starts, ends)
    return Words(data, bounds, starts, ends, hashes, np.searchsorted(starts, bounds))


def small_slices(table: pa.Table | pa.RecordBatch, column: str = "text",
                 size: int = CHUNK_BYTES) -> Iterator[pa.Table | pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``size`` bytes together."""
    if not table.num_rows:
        return
    lengths = pa.compute.binary_length(table.column(column)).fill_null(0)
    total = np.cumsum(np.asarray(lengths.to_numpy(zero_copy_only=False) if isinstance(lengths, pa.Array)
                                 else lengths.to_numpy(), dtype=np.int64))
    start = 0
    while start < table.num_rows:
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + size, side="right")))
        yield table.slice(start, stop - start)
        start = stop
