import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tarn.llm.batches import chunk_by_size
from tarn.llm.words import (
    LOWER_CASE_OR_DIGIT,
    NOT_SPACE,
    Words,
    combine,
    sliding_window_reduce,
)
from tests.llm.corpus import TO_LOWER

TEXTS = st.lists(st.text("aB9_é語😀\0 \t\n\x1c\xa0", max_size=40), max_size=6)


@given(TEXTS, st.sampled_from([NOT_SPACE, LOWER_CASE_OR_DIGIT]))
def test_split_matches_regex_and_respects_text_boundaries(texts, char_class):
    words = Words.split(pa.array(["skipped", *texts])[1:], char_class, lower=True)
    expected = [
        re.findall(f"{char_class}+", text.translate(TO_LOWER)) for text in texts
    ]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.spelled().to_pylist() == [
        word.encode() for text_words in expected for word in text_words
    ]


@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.split(pa.array(texts + texts[::-1], pa.string()))
    tokens = words.spelled().to_pylist()
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


@given(st.lists(st.sampled_from("ab"), max_size=200), st.integers(1, 12))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(words, width):
    hashes = sliding_window_reduce(
        combine, Words.split(pa.array([" ".join(words)])).hashes(), width
    ).tolist()
    ngrams = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_only_single_element_chunks_exceed_size_limit():
    assert list(chunk_by_size(np.array([4, 4, 4, 30, 0, 1]), 10)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
        slice(4, 6),
    ]
