"""A suffix array over the words of one shard, with vectorised multi-pattern search."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tarn.llm.batches import run_start_mask

# Marks the end of a text. It never matches any token, including another separator.
SEPARATOR_TOKEN = 0


class PrefixMatches(NamedTuple):
    """Each pattern's longest matching prefix: its token count (`lengths`) and suffix array range `[low, high)`."""

    lengths: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """The sorted suffixes of a sequence of positive tokens and separators, which must end with a separator.

    Each suffix extends to the next separator. `order` holds the start positions of the suffixes in sorted order.
    """

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.order = _sort_suffixes(tokens)

    def search(
        self, patterns: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> PrefixMatches:
        """Find the longest prefix match of each `patterns[start:start + size]`, using two binary searches per token."""
        lengths = np.zeros(len(starts), np.int64)
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        active, depth = np.flatnonzero(sizes), 0
        while len(active):
            targets = patterns[starts[active] + depth]
            lower_bound = self._first_at_least(
                targets, depth, low[active], high[active]
            )
            upper_bound = self._first_at_least(
                targets + 1, depth, lower_bound.copy(), high[active]
            )
            has_match = lower_bound < upper_bound
            depth = depth + 1
            active = active[has_match]
            lengths[active], low[active], high[active] = (
                depth,
                lower_bound[has_match],
                upper_bound[has_match],
            )
            active = active[sizes[active] > depth]
        return PrefixMatches(lengths, low, high)

    def match_lengths(
        self, positions: np.ndarray, patterns: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length of each `tokens[position:]` and separator-terminated `patterns[start:]`."""
        lengths = np.zeros(len(positions), np.int64)
        active = np.arange(len(positions))
        while len(active):
            targets = patterns[starts[active] + lengths[active]]
            active = active[
                (targets != SEPARATOR_TOKEN)
                & (targets == self.tokens[positions[active] + lengths[active]])
            ]
            lengths[active] += 1
        return lengths

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_less = self.tokens[self.order[mid] + depth] < targets[active]
            low[active[is_less]], high[active[~is_less]] = (
                mid[is_less] + 1,
                mid[~is_less],
            )
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by Larsson-Sadakane prefix doubling. Each pass sorts only the suffixes that are still tied."""
    separators = np.flatnonzero(tokens == SEPARATOR_TOKEN)
    order = np.flatnonzero(tokens != SEPARATOR_TOKEN)
    ranks = np.empty(len(tokens), np.int64)
    ranks[separators] = np.arange(len(separators))
    tied = np.arange(len(order))
    keys = tokens[order]
    prefix_length = 1
    while len(tied):
        sort_indices = np.argsort(keys)
        order[tied] = suffixes = order[tied[sort_indices]]
        is_group_start = run_start_mask(keys[sort_indices])
        ranks[suffixes] = len(separators) + np.maximum.accumulate(
            np.where(is_group_start, tied, 0)
        )
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        suffixes = order[tied]
        keys = ranks[suffixes] * len(tokens) + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order
