"""T-occurrence search over one shard's inverted index (Li, Lu and Lu, ICDE 2008)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from clickcast.llm.batches import run_starts, sort_hashes

# Cost of one vectorised binary search step, relative to merging one entry through the heap.
PROBE_COST = 0.002


def merge_skip(
    lists: Sequence[Sequence[int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield (document, count) for documents in at least `threshold` of the sorted posting lists."""
    heap = [(postings[0], k, 0) for k, postings in enumerate(lists) if len(postings)]
    heapify(heap)
    while len(heap) >= threshold:
        doc, popped = heap[0][0], []
        while heap and heap[0][0] == doc:
            popped.append(heappop(heap))
        if len(popped) >= threshold:
            yield doc, len(popped)
            target = doc + 1
        else:
            # No document before the head of the threshold-th list can appear in enough lists.
            while len(popped) < threshold - 1:
                popped.append(heappop(heap))
            target = heap[0][0]
        for _, k, position in popped:
            postings = lists[k]
            position = bisect_left(postings, target, position)
            if position < len(postings):
                heappush(heap, (postings[position], k, position))


class InvertedIndex:
    """Maps each term to its posting list: the sorted indices of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        order, terms = sort_hashes(np.concatenate(sets))
        starts = run_starts(terms)
        self._n_sets = len(sets)
        self._terms = terms[starts]
        self._docs = np.repeat(np.arange(len(sets)), [len(terms) for terms in sets])[
            order
        ]
        # Flatten the posting lists into one sorted array so a single call can probe many of them.
        term_ids = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(terms)))
        self._entries = term_ids * self._n_sets + self._docs

    def search(
        self, query: np.ndarray, threshold: int, first: int, last: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (indices, overlaps) of sets in [first, last) with `threshold` or more query terms.

        Uses DivideSkip: merge the short posting lists to find candidates that could still reach the
        threshold, then probe the long lists for those candidates only.
        """
        term_ids = np.minimum(np.searchsorted(self._terms, query), len(self._terms) - 1)
        bases = term_ids[self._terms[term_ids] == query] * self._n_sets
        starts, ends = (
            np.searchsorted(self._entries, bases + bound) for bound in (first, last)
        )
        by_length = np.argsort(starts - ends, kind="stable")[
            : np.count_nonzero(ends - starts)
        ]
        if len(by_length) < threshold:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)

        max_length = int((ends - starts).max())
        n_long = min(
            int(threshold / (PROBE_COST * math.log2(max_length) + 1)), threshold - 1
        )
        short = [self._docs[starts[k] : ends[k]].tolist() for k in by_length[n_long:]]
        candidates = np.array(
            list(merge_skip(short, threshold - n_long)), np.int64
        ).reshape(-1, 2)

        probes = np.add.outer(np.sort(bases[by_length[:n_long]]), candidates[:, 0])
        hits = (
            self._entries.take(np.searchsorted(self._entries, probes), mode="clip")
            == probes
        )
        overlaps = candidates[:, 1] + hits.sum(axis=0)
        return candidates[overlaps >= threshold, 0], overlaps[overlaps >= threshold]
