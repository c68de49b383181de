"""Elias-Fano coding of increasing 64-bit numbers, searched without decoding them."""

from __future__ import annotations

import numpy as np

WORD = 64


def _select(words: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Place of set bit number ``rank`` (from 0) in each word."""
    words, rank = words.copy(), rank.astype(np.int64)
    place = np.zeros(len(words), np.int64)
    for half in (32, 16, 8, 4, 2, 1):
        low = np.bitwise_count(words & np.uint64((1 << half) - 1)).astype(np.int64)
        above = rank >= low
        rank -= np.where(above, low, 0)
        place += np.where(above, half, 0)
        words >>= np.where(above, half, 0).astype(np.uint64)
    return place


class Monotone:
    """Distinct increasing numbers as three arrays, which may be memory-mapped.

    The low bytes of each number stand in ``low``.  The rest names a bucket; ``high`` has a
    1 for each number and a 0 at the end of each bucket.  ``zeros`` counts the zeros before
    each word of ``high``, which leads to a bucket's end however full the buckets are.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, zeros: np.ndarray):
        self.low, self.high, self.zeros = low, high, zeros
        self.buckets = int(zeros[-1]) + int(np.bitwise_count(~high[-1]))

    @classmethod
    def of(cls, numbers: np.ndarray) -> Monotone:
        numbers = numbers.astype(np.uint64)
        span = int(numbers[-1]) // len(numbers) if len(numbers) else 0
        width = min(7, max(0, -(-(span.bit_length() - 3) // 8)))
        low = numbers.view(np.uint8).reshape(-1, 8)[:, :width].copy()
        bucket = (numbers >> np.uint64(8 * width)).astype(np.int64)
        buckets = int(bucket[-1]) + 1 if len(numbers) else 1
        bits = np.ones((buckets + len(numbers)) // WORD * WORD + WORD, np.uint8)
        bits[np.cumsum(np.bincount(bucket, minlength=buckets)) + np.arange(buckets)] = 0
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        count = np.bitwise_count(~high).astype(np.int64)
        return cls(low, high, (np.cumsum(count) - count).astype(np.uint32 if buckets < 1 << 32 else np.uint64))

    def _before(self, bucket: np.ndarray) -> np.ndarray:
        """Numbers up to the end of each bucket."""
        at = np.searchsorted(self.zeros, bucket.astype(self.zeros.dtype), side="right") - 1
        return at * WORD + _select(~self.high[at], bucket - self.zeros[at]) - bucket

    def find(self, numbers: np.ndarray) -> np.ndarray:
        """Place of each number among the coded ones, or -1; fastest for numbers in order."""
        width, out = self.low.shape[1], np.full(len(numbers), -1, np.int64)
        numbers = numbers.astype(np.uint64)
        bucket = (numbers >> np.uint64(8 * width)).astype(np.int64)
        asked = np.flatnonzero(bucket < self.buckets)
        numbers, bucket = numbers[asked], bucket[asked]
        start = np.where(bucket > 0, self._before(np.maximum(bucket - 1, 0)), 0)
        stop = end = self._before(bucket)
        rest = numbers & np.uint64((1 << 8 * width) - 1)
        left = np.flatnonzero(start < end)
        while len(left):
            middle = (start[left] + end[left]) // 2
            less = self._low(middle) < rest[left]
            start[left[less]] = middle[less] + 1
            end = end.copy() if end is stop else end
            end[left[~less]] = middle[~less]
            left = left[start[left] < end[left]]
        hit = np.flatnonzero(start < stop)
        hit = hit[self._low(start[hit]) == rest[hit]]
        out[asked[hit]] = start[hit]
        return out

    def _low(self, place: np.ndarray) -> np.ndarray:
        value = np.zeros(len(place), np.uint64)
        for byte in range(self.low.shape[1]):
            value |= self.low[place, byte].astype(np.uint64) << np.uint64(8 * byte)
        return value
