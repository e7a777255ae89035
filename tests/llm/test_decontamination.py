import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tarn.llm.decontamination import (
    find_contamination,
    find_longest_matches,
    remove_contaminated,
)
from tarn.llm.suffix_array import SEPARATOR_TOKEN, SuffixArray
from tests.llm.corpus import (
    TO_LOWER,
    documents,
    generate_text,
    check_and_drop_conflicting_columns,
)
from tests.support import to_multiset, make_df, get_physical_plan


def make_benchmark_df(spark, rows):
    return make_df(spark, "item_id bigint, text string", rows).coalesce(1)


def split_normalized_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(TO_LOWER)
    )


def maximal_matches(words, item_words):
    for start in range(len(words)):
        for item_start in range(len(item_words)):
            extends_previous_match = (
                start and item_start and words[start - 1] == item_words[item_start - 1]
            )
            if words[start] == item_words[item_start] and not extends_previous_match:
                yield start, len(
                    commonprefix([words[start:], item_words[item_start:]])
                ), item_start


@given(
    st.lists(st.integers(0, 3), max_size=80), st.lists(st.integers(1, 4), max_size=8)
)
def test_suffix_array_search_finds_all_occurrences_of_longest_match(tokens, pattern):
    index = SuffixArray(np.array([*tokens, SEPARATOR_TOKEN]))
    (length,), (low,), (high,) = index.search(
        np.array([*pattern, SEPARATOR_TOKEN]), np.array([0]), np.array([len(pattern)])
    )
    match_lengths = {
        pos: len(commonprefix([tokens[pos:], pattern]))
        for pos, token in enumerate(tokens)
        if token != SEPARATOR_TOKEN
    }
    assert length == max(match_lengths.values(), default=0)
    assert sorted(index.order[low:high]) == [
        pos for pos in match_lengths if match_lengths[pos] == length
    ]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 500, "block_bytes": 200}])
def test_matches_equal_brute_force_regardless_of_shard_and_block_size(
    spark, scratch, sizes
):
    rng = random.Random(1)
    items = [
        (i % 7, generate_text(rng, num_words, 3))
        for i, num_words in enumerate([3, 4, 5, 6, 9, 20, 30, 40, 0])
    ]
    items += [items[5], (None, "Straße, STRASSE!"), (20, None), (21, "a " * 12)]
    docs = [
        (doc_id, generate_text(rng, rng.randrange(120), rng.choice([3, 4, 9])))
        for doc_id in range(60)
    ]
    docs += [
        docs[0],
        (None, "straße-strasse"),
        (61, None),
        (62, ""),
        (63, "?!"),
        (64, "A " * 50),
    ]
    result_df = find_contamination(
        documents(spark, docs),
        make_benchmark_df(spark, items),
        scratch,
        window=5,
        **sizes,
    )
    rows = check_and_drop_conflicting_columns(result_df).to_pylist()
    assert to_multiset((row["doc_id"], row["text"]) for row in rows) == to_multiset(
        docs
    )
    for row in rows:
        words = split_normalized_words(row["text"])
        expected = {
            (start, length, "" if item_id is None else str(item_id), item_start)
            for item_id, text in items
            for start, length, item_start in maximal_matches(
                words, split_normalized_words(text)
            )
            if length >= min(5, len(split_normalized_words(text)))
        }
        matched_positions = {
            pos
            for start, length, *_ in expected
            for pos in range(start, start + length)
        }
        assert [tuple(match.values()) for match in row["matches"]] == sorted(expected)
        assert (row["n_words"], row["n_hit"]) == (len(words), len(matched_positions))
        assert row["contaminated"] == (
            bool(matched_positions) and 20 * len(matched_positions) >= len(words)
        )


def test_removes_documents_at_five_percent_overlap_and_fully_scans_long_documents(
    spark, scratch
):
    item_text = " ".join(f"word{i}" for i in range(13))
    docs = [
        (1, "x " * 247 + item_text),
        (2, "x " * 248 + item_text),
        (3, item_text[:-7]),
        (4, None),
        (5, "word0 " * 10**6 + item_text),
    ]
    benchmark_df = make_benchmark_df(spark, [(1, item_text)])
    assert to_multiset(
        check_and_drop_conflicting_columns(
            remove_contaminated(documents(spark, docs), benchmark_df, scratch)
        )
    ) == to_multiset(docs[1:])
    result_df = find_contamination(documents(spark, docs[4:]), benchmark_df, scratch)
    assert to_multiset(result_df.select("n_words", "n_hit")) == to_multiset(
        [(10**6 + 13, 13)]
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_finds_longest_match_per_item_across_shards(spark):
    docs_df = documents(
        spark,
        [
            (1, "one two x three"),
            (2, "y y two three four"),
            (3, None),
            (4, "four five"),
        ],
    )
    benchmark_df = make_benchmark_df(
        spark, [(7, "One two three four five."), (8, "unseen"), (9, None)]
    )
    assert to_multiset(
        find_longest_matches(docs_df, benchmark_df, shard_bytes=1)
    ) == to_multiset([("7", 3, 1, 2, 2)])


def test_handles_empty_corpus_or_benchmark(spark, scratch):
    assert (
        remove_contaminated(
            documents(spark, []), make_benchmark_df(spark, [(1, "a")]), scratch
        ).count()
        == 0
    )
    assert (
        remove_contaminated(
            documents(spark, [(1, "a")]), make_benchmark_df(spark, []), scratch
        ).count()
        == 1
    )
