"""DivideSkip T-occurrence search (Li, Lu and Lu, "Efficient merging and filtering algorithms", 2008)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import numpy as np

from tarn.llm.batches import run_start_mask

# Cost of probing a posting list relative to merging it. Low because probes are vectorised and merges are not.
PROBE_COST = 0.001


class InvertedIndex:
    """Index over non-empty sets that maps each token to a sorted posting list of the ids of the sets containing it."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self.sizes = np.array([len(tokens) for tokens in sets])
        tokens = np.concatenate(sets)
        token_order = np.argsort(tokens, kind="stable")
        is_list_start = run_start_mask(tokens[token_order])
        self._tokens = tokens[token_order[is_list_start]]
        self._bounds = np.append(np.flatnonzero(is_list_start), len(tokens))
        set_ids = np.repeat(np.arange(len(sets)), self.sizes)[token_order]
        self._members = set_ids.tolist()
        # Encode all posting lists as one sorted array, so that a single binary search can probe any of them.
        self._entries = (np.cumsum(is_list_start) - 1) * len(sets) + set_ids

    def search(
        self, query: np.ndarray, required: int, upper_bound: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlaps of sets with an id below `upper_bound` and at least `required` query tokens.

        The short posting lists are merged to find candidates that can still reach the required overlap. Only those
        candidates are looked up in the long lists.
        """
        list_ids = np.searchsorted(self._tokens, query)
        list_ids = list_ids[self._tokens.take(list_ids, mode="clip") == query]
        if len(list_ids) < required:
            return list_ids[:0], list_ids[:0]
        lengths = self._bounds[list_ids + 1] - self._bounds[list_ids]
        num_long = min(
            required - 1, int(required / (PROBE_COST * math.log2(lengths.max()) + 1))
        )
        list_ids = list_ids[np.argsort(-lengths)]
        long_ids = list_ids[:num_long]
        short_ids = list_ids[num_long:]
        spans = zip(
            self._bounds[short_ids].tolist(), self._bounds[short_ids + 1].tolist()
        )
        short_lists = [
            [*self._members[start:end], len(self.sizes)] for start, end in spans
        ]
        merged = list(merge_skip(short_lists, required - num_long, upper_bound))
        candidates, overlaps = np.array(merged, np.int64).reshape(-1, 2).T
        probes = long_ids[:, None] * len(self.sizes) + candidates
        overlaps += (
            self._entries.take(np.searchsorted(self._entries, probes), mode="clip")
            == probes
        ).sum(axis=0)
        return candidates[overlaps >= required], overlaps[overlaps >= required]


def merge_skip(
    posting_lists: list[list[int]], required: int, upper_bound: int
) -> Iterator[tuple[int, int]]:
    """Yield `(value, count)` for each value below `upper_bound` that occurs in at least `required` sorted lists.

    Every list must end with a sentinel of at least `upper_bound`. The heap holds the current head values of the lists.
    When too few lists share the smallest heads, they all skip to the first value that could still occur in enough lists.
    """
    heap, lists_by_head = [], {}
    to_advance, target = posting_lists, 0
    while len(posting_lists) >= required:
        for postings in to_advance:
            head = postings[bisect_left(postings, target)]
            if head in lists_by_head:
                lists_by_head[head].append(postings)
            else:
                lists_by_head[head] = [postings]
                heappush(heap, head)
        to_advance = []
        while len(to_advance) + len(lists_by_head[heap[0]]) < required:
            to_advance += lists_by_head.pop(heappop(heap))
        target = heap[0]
        if target >= upper_bound:
            return
        if not to_advance:
            to_advance = lists_by_head.pop(heappop(heap))
            yield target, len(to_advance)
            target += 1
