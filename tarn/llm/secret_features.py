"""Extract candidate credentials from text and compute their features for the classifier."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Set
from itertools import pairwise

# Publicly documented credential formats, most specific first. Each regex has one capture group: the candidate.
RULES = {
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s{0,8}([A-Za-z0-9+/=\r\n]{15,}[A-Za-z0-9+/=])",
    "cloud_key": r"\b((?:AKIA|ASIA)[A-Z0-9]{16}\b|AIza[\w-]{35})",
    "service_token": r"\b((?:gh[pousr]_|glpat-|xox[abprs]-|[rs]k_(?:live|test)_|sk-)[\w-]{16,})",
    "web_token": r"\b(eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,})",
    "url_password": r"://[^\s:/@]{1,64}:([^\s/@]{3,128})@",
    "assignment": r"""(?i:password|passwd|pwd|secret|token|key)["']? {0,3}[:=] {0,3}["']?([^\s"',;]{6,})""",
    "opaque_string": r"\b([A-Za-z0-9][\w+/-]{19,}={0,2})",
}
COMBINED_RULE_PATTERN = "|".join(RULES.values())

SHAPE_FEATURES = (
    "length",
    "entropy",
    "digits",
    "upper_case",
    "lower_case",
    "hexadecimal",
    "kind_changes",
    "letter_digit_changes",
    "case_changes",
    "repeats_or_steps",
    "dictionary_coverage",
)
# Length limits for dictionary words; shorter words would match by chance in any random string.
MIN_LETTERS, MAX_LETTERS = 3, 16
NEIGHBOUR_CHARS = 60
WORDS_BEFORE = 3
WORDS_AFTER = 2


def extract_candidates(text: str, path: str, dictionary: Set[str]) -> Iterator[dict]:
    """Yield the non-overlapping candidates in a text. `start` and `end` are zero-based code point offsets."""
    rule_names = list(RULES)
    for match in re.finditer(COMBINED_RULE_PATTERN, text, re.ASCII):
        start, end = match.span(match.lastindex)
        before = text[max(start - NEIGHBOUR_CHARS, 0) : start]
        after = text[end : end + NEIGHBOUR_CHARS]
        context = {
            "rule": [rule_names[match.lastindex - 1]],
            "path": _split_words(path),
            "before": _split_words(before)[-WORDS_BEFORE:],
            "after": _split_words(after)[:WORDS_AFTER],
        }
        yield {
            "start": start,
            "end": end,
            "rule": context["rule"][0],
            "shape": shape(text[start:end], dictionary),
            "context": sorted(
                {
                    f"{prefix}:{word}"
                    for prefix, words in context.items()
                    for word in words
                }
            ),
        }


def shape(value: str, dictionary: Set[str]) -> list[float]:
    """Compute a candidate's `SHAPE_FEATURES`: its length and per-character entropy, followed by ratios."""
    char_classes = [
        "d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "o"
        for c in value
    ]
    length = len(value)
    n_pairs = max(len(value) - 1, 1)
    transitions = Counter(
        frozenset(pair) for pair in pairwise(char_classes) if pair[0] != pair[1]
    )
    return [
        length,
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        *(char_classes.count(char_class) / length for char_class in "dul"),
        sum(c in "0123456789abcdefABCDEF" for c in value) / length,
        transitions.total() / n_pairs,
        (transitions[frozenset("du")] + transitions[frozenset("dl")]) / n_pairs,
        transitions[frozenset("ul")] / n_pairs,
        sum(ord(b) - ord(a) in (0, 1) for a, b in pairwise(value)) / n_pairs,
        sum(_count_dictionary_letters(word, dictionary) for word in _split_words(value))
        / length,
    ]


def _split_words(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower())


def _count_dictionary_letters(letters: str, dictionary: Set[str]) -> int:
    """Count the letters covered by dictionary words, using greedy longest-match."""
    covered = start = 0
    while start < len(letters):
        lengths = range(min(MAX_LETTERS, len(letters) - start), MIN_LETTERS - 1, -1)
        match_length = next(
            (
                length
                for length in lengths
                if letters[start : start + length] in dictionary
            ),
            0,
        )
        covered, start = covered + match_length, start + max(match_length, 1)
    return covered
