"""Relative Lempel-Ziv parsing of a block of words against a reference block (Kuruppu, Puglisi and Zobel, 2010)."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import count, repeat
from typing import NamedTuple

# Code for words missing from the reference. These words are literals, and no factor can span one.
LITERAL = "\0"


class Factor(NamedTuple):
    """A match of `length` words at offset `start` in the input and offset `source` in the reference."""

    start: int
    length: int
    source: int

    @property
    def end(self) -> int:
        return self.start + self.length


class ReferenceIndex:
    """Sorted-suffix index of a reference block. Each distinct word maps to one character, so comparisons are exact."""

    def __init__(self, words: Sequence[bytes]) -> None:
        self._codes = dict(zip(dict.fromkeys(words), map(chr, count(1))))
        encoded = self._coded(words)
        self._suffixes = sorted([encoded[start:] for start in range(len(encoded))])

    def long_factors(self, words: Sequence[bytes], min_length: int) -> Iterator[Factor]:
        """Yield factors of at least `min_length` words that cover every n-gram of that length shared with the reference.

        Greedy parsing can split such an n-gram across two factors that are both too short, so each boundary is checked
        for matches that start in the preceding factor. These cannot extend past the following factor, because it is
        already the longest match.
        """
        encoded = self._coded(words)
        for segment in re.finditer(f"[^{LITERAL}]{{{min_length},}}", encoded):
            previous = None
            for factor in self._parse(encoded, *segment.span()):
                if previous and min(previous.length, factor.length) < min_length:
                    yield from self._across_boundary(
                        encoded, previous, factor, min_length
                    )
                if factor.length >= min_length:
                    yield factor
                previous = factor

    def _coded(self, words: Sequence[bytes]) -> str:
        return "".join(map(self._codes.get, words, repeat(LITERAL)))

    def _parse(self, encoded: str, start: int, end: int) -> Iterator[Factor]:
        while start < end:
            factor = self._longest_match(encoded, start, end)
            yield factor
            start = factor.end

    def _across_boundary(
        self, encoded: str, left: Factor, right: Factor, min_length: int
    ) -> Iterator[Factor]:
        covered_end = right.start
        min_start = max(left.start, right.start - min_length) + 1
        for start in range(min_start, min(right.start, right.end - min_length + 1)):
            match = self._longest_match(encoded, start, right.end)
            if match.length >= min_length and match.end > covered_end:
                yield match
                covered_end = match.end

    def _longest_match(self, encoded: str, start: int, end: int) -> Factor:
        pattern = encoded[start:end]
        insertion_point = bisect_left(self._suffixes, pattern)
        neighbours = self._suffixes[max(insertion_point - 1, 0) : insertion_point + 1]
        length, suffix_length = max(
            (_common_prefix_length(pattern, suffix), len(suffix))
            for suffix in neighbours
        )
        return Factor(start, length, len(self._suffixes) - suffix_length)


def _common_prefix_length(pattern: str, suffix: str) -> int:
    return bisect_left(
        range(1, len(pattern) + 1),
        True,
        key=lambda size: not suffix.startswith(pattern[:size]),
    )
