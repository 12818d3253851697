"""Counting quotient filters over 64-bit fingerprints.

A filter splits a value into a quotient, whose bit says that a run of slots
belongs to it, and a remainder, stored in that run in ascending order.  A value
added more than once has a counter slot behind its remainder.  Values keep all
their bits, so filters with quotients of different widths can be merged by
their sorted remainders without losing anything.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable

import numpy as np

_HEADER = struct.Struct("<BI")
# A counter slot is as wide as a remainder, and remainders keep at least this many bits.
COUNTER_BITS = 40


def _distinct(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, np.int64)
    return values[first], np.add.reduceat(counts, first) if len(values) else counts


def pack_filter(values: np.ndarray, counts: np.ndarray | None = None) -> bytes:
    """The filter of ``values`` (uint64), each added as often as ``counts`` says, or once."""
    values, counts = _distinct(values, np.ones(len(values), np.uint64) if counts is None else counts)
    quotient_bits = min(max(len(values).bit_length(), 3), 64 - COUNTER_BITS)
    shift = np.uint64(64 - quotient_bits)
    quotients = (values >> shift).astype(np.int64)
    counted = counts > 1
    # Each value takes one slot, and one more for its counter.
    at = np.arange(len(values)) + np.cumsum(counted) - counted
    slots = np.zeros(len(values) + int(counted.sum()), np.uint64)
    slots[at] = values & ((np.uint64(1) << shift) - np.uint64(1))
    slots[at[counted] + 1] = counts[counted]
    occupied, counters, run_ends = np.zeros(1 << quotient_bits, bool), np.zeros(len(slots), bool), np.zeros(len(slots), bool)
    occupied[quotients] = True
    counters[at[counted] + 1] = True
    if len(values):
        last = np.flatnonzero(np.r_[quotients[1:] != quotients[:-1], True])
        run_ends[at[last] + counted[last]] = True
    width = (int(shift) + 7) // 8
    return b"".join([
        _HEADER.pack(quotient_bits, len(slots)), np.packbits(occupied).tobytes(), np.packbits(counters).tobytes(),
        np.packbits(run_ends).tobytes(), slots.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()])


def unpack_filter(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a filter in ascending order, and how often each was added."""
    quotient_bits, n = _HEADER.unpack_from(packed)
    data, at = np.frombuffer(packed, np.uint8), _HEADER.size

    def bits(size: int) -> np.ndarray:
        nonlocal at
        part = np.unpackbits(data[at:at + (size + 7) // 8], count=size).astype(bool)
        at += (size + 7) // 8
        return part

    occupied, counters, run_ends = bits(1 << quotient_bits), bits(n), bits(n)
    shift = 64 - quotient_bits
    slots = np.zeros((n, 8), np.uint8)
    slots[:, :(shift + 7) // 8] = data[at:].reshape(n, -1) if n else 0
    slots = slots.reshape(-1).view("<u8").astype(np.uint64)
    run = np.cumsum(run_ends) - run_ends
    quotients = np.flatnonzero(occupied).astype(np.uint64)[run] if n else np.zeros(0, np.uint64)
    held = np.flatnonzero(~counters)
    counts = np.ones(len(held), np.uint64)
    more = np.flatnonzero(np.r_[counters, False][held + 1])
    counts[more] = slots[held[more] + 1]
    return (quotients[held] << np.uint64(shift)) | slots[held], counts


def merge_filters(filters: Iterable[bytes]) -> bytes:
    """One filter that holds what all ``filters`` hold."""
    parts = [unpack_filter(f) for f in filters]
    if not parts:
        return pack_filter(np.zeros(0, np.uint64))
    return pack_filter(np.concatenate([v for v, _ in parts]), np.concatenate([c for _, c in parts]))
