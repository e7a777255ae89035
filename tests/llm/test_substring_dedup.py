import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarn.llm.lempel_ziv import Factor, ReferenceIndex
from tarn.llm.substring_dedup import duplicate_spans, remove_duplicate_spans
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_text,
    check_and_drop_conflicting_columns,
    split_words,
)
from tests.support import to_multiset

WORDS = st.lists(
    st.sampled_from([b"a", b"a", b"b", b"b", b"c"]), min_size=1, max_size=60
)


def sliding_windows(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


@settings(max_examples=500)
@given(WORDS, WORDS, st.integers(1, 7))
def test_long_factors_cover_exactly_the_shared_windows(source, words, size):
    factors = list(ReferenceIndex(source).long_factors(words, size))
    source_windows = set(sliding_windows(source, size))
    for factor in factors:
        assert (
            words[factor.start : factor.end]
            == source[factor.source : factor.source + factor.length]
        )
    shared_starts = [
        start
        for start, window in enumerate(sliding_windows(words, size))
        if window in source_windows
    ]
    covered_positions = {
        pos for factor in factors for pos in range(factor.start, factor.end)
    }
    assert covered_positions == {
        pos for start in shared_starts for pos in range(start, start + size)
    }


def test_finds_match_spanning_greedy_parse_boundary():
    assert list(
        ReferenceIndex(b"a b c x b c d e".split()).long_factors(b"a b c d e".split(), 4)
    ) == [Factor(1, 4, 4)]


@pytest.mark.parametrize(
    ("size", "block_windows", "vocabulary"), [(50, 512, 5000), (7, 5, 4)]
)
def test_span_removal_matches_brute_force(
    spark, scratch, size, block_windows, vocabulary
):
    rng = random.Random(1)
    hot_text, shared_passage, long_text = (
        generate_text(rng, size * multiplier, vocabulary)
        for multiplier in (4, 1, size * 20)
    )
    texts = [
        apply_random_edits(rng, hot_text, rng.randrange(4), vocabulary)
        for _ in range(50)
    ]
    texts += [
        f"{generate_text(rng, rng.randrange(size))} {shared_passage}\n{generate_text(rng, rng.randrange(size))}"
        for _ in range(40)
    ]
    texts += [
        generate_text(rng, rng.randrange(3 * size), vocabulary) for _ in range(40)
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 30),
        shared_passage.upper(),
        shared_passage.partition(" ")[2],
        None,
        "",
        *["la " * 200] * 2,
    ]
    rng.shuffle(texts)
    repeated_text = generate_text(rng, size)
    rows = [
        *enumerate(texts),
        (9, texts[9]),
        (None, hot_text),
        (-5, f"{repeated_text} {repeated_text}"),
        (-5, repeated_text),
    ]
    first_doc_ids = {}
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    )[::-1]:
        first_doc_ids |= dict.fromkeys(sliding_windows(split_words(text), size), doc_id)
    expected = []
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        duplicate_starts = [
            pos
            for pos, window in enumerate(sliding_windows(words, size))
            if doc_id is not None and first_doc_ids[window] < doc_id
        ]
        removed_positions = {
            pos for start in duplicate_starts for pos in range(start, start + size)
        }
        expected.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                *(w for pos, w in enumerate(words) if pos not in removed_positions),
            )
        )
    deduped_rows = check_and_drop_conflicting_columns(
        remove_duplicate_spans(documents(spark, rows), scratch, size, block_windows)
    ).to_pylist()
    actual = [
        (row["doc_id"], row["n_words"], row["n_removed"], *split_words(row["text"]))
        for row in deduped_rows
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_spans_reference_source_and_removal_preserves_remaining_whitespace(
    spark, scratch
):
    docs_df = documents(spark, [(1, "x y a b c"), (2, " é\n\na\tb  c end\n")])
    spans_df = duplicate_spans(docs_df, scratch, 3).withColumn(
        "document", F.col("document.doc_id")
    )
    assert to_multiset(spans_df) == to_multiset([(2, 1, 3, 1, 2)])
    assert to_multiset(
        remove_duplicate_spans(docs_df, scratch, 3).select("text")
    ) == to_multiset([("x y a b c",), (" é\n\nend\n",)])


def test_handles_empty_input(spark, scratch):
    assert remove_duplicate_spans(documents(spark, []), scratch).collect() == []
