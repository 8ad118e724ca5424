"""Byte-pair encoding (BPE) as a monoid: joining two encodings encodes their concatenated bytes."""

from collections.abc import Callable, Mapping, Sequence
from heapq import heappop, heappush

import numpy as np

Tokens = tuple[int, ...]

LEAF_TOKENS = 512
MAX_CACHE_KEY_LENGTH = 64


class BoundedCache(dict):
    """Memoization cache that stores only short keys and evicts all entries when full."""

    def __init__(self, function: Callable, capacity: int):
        super().__init__()
        self._function = function
        self._capacity = capacity

    def __missing__(self, key: Sequence) -> object:
        value = self._function(key)
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            if len(self) >= self._capacity:
                self.clear()
            self[key] = value
        return value


class MergeTree:
    """Divide-and-conquer BPE encoder and decoder that uses merge ranks as token ids.

    Encoding recurses down to single bytes, so merges happen only in the window around a split point.
    Halves and windows are cached because they repeat far more often than whole words.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._bytes_of = np.full(max(ranks.values()) + 1, None, object)
        for token, rank in ranks.items():
            self._bytes_of[rank] = token
        self._halves = BoundedCache(self.encode, capacity=100_000)
        self._reencoded = BoundedCache(self._reencode, capacity=100_000)

    def encode(self, data: bytes) -> Tokens:
        if len(data) <= 1:
            return (self._ranks[data],) if data else ()
        # Split at the power of two nearest the midpoint to keep long runs of one byte aligned.
        split_at = 1 << (len(data) * 2 // 3).bit_length() - 1
        return self.join(self._halves[data[:split_at]], self._halves[data[split_at:]])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into one by re-encoding a window around their boundary.

        A token sequence is a valid encoding if and only if each adjacent pair re-encodes to itself:
        the first merge across any boundary would also happen between those two tokens alone. This
        invariant holds inside and outside the re-encoded window. The window doubles until it also
        holds across both edges, which guarantees that no token outside the window can change.
        """
        radius = 1
        while True:
            prefix, suffix = left[:-radius], right[radius:]
            window = self._reencoded[left[-radius:] + right[:radius]]
            left_pair = prefix[-1:] + window[:1]
            right_pair = window[-1:] + suffix[:1]
            if (
                self._reencoded[left_pair] == left_pair
                and self._reencoded[right_pair] == right_pair
            ):
                return prefix + window + suffix
            radius *= 2

    def decode(self, tokens: np.ndarray) -> bytes:
        if len(tokens) <= LEAF_TOKENS:
            return b"".join(self._bytes_of[tokens].tolist())
        middle = len(tokens) // 2
        return self.decode(tokens[:middle]) + self.decode(tokens[middle:])

    def _reencode(self, tokens: Tokens) -> Tokens:
        """Rerun BPE from single bytes, merging the lowest-ranked pair first (leftmost on ties)."""
        data = b"".join([self._bytes_of[token] for token in tokens])
        end_by_start = {start: start + 1 for start in range(len(data))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        merge_heap = []

        def push_candidate(boundary: int) -> None:
            start = start_by_end.get(boundary)
            end = end_by_start.get(boundary)
            if start is not None and end is not None and data[start:end] in self._ranks:
                heappush(
                    merge_heap, (self._ranks[data[start:end]], start, boundary, end)
                )

        for boundary in range(1, len(data)):
            push_candidate(boundary)
        while merge_heap:
            _, start, boundary, end = heappop(merge_heap)
            if (
                end_by_start.get(start) == boundary
                and end_by_start.get(boundary) == end
            ):
                del end_by_start[boundary], start_by_end[boundary]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return tuple(
            self._ranks[data[start:end]] for start, end in end_by_start.items()
        )
