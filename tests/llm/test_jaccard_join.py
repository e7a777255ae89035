import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tarn.llm import block_search
from tarn.llm import jaccard_join as join_steps
from tarn.llm.divide_skip import InvertedIndex, merge_skip
from tarn.llm.jaccard_join import jaccard_join, remove_near_duplicates
from tests.llm.corpus import (
    TO_LOWER,
    brute_force_components,
    documents,
    apply_random_edits,
    generate_text,
    check_and_drop_conflicting_columns,
    split_words,
)
from tests.support import to_multiset

TOKEN_SETS = st.sets(st.integers(0, 15), min_size=1)


@given(st.lists(TOKEN_SETS), st.integers(1, 6), st.integers(0, 16))
def test_merge_skip_returns_values_meeting_min_count(
    token_sets, min_count, upper_bound
):
    counts = Counter(
        value for values in token_sets for value in values if value < upper_bound
    )
    actual = merge_skip(
        [[*sorted(values), 16] for values in token_sets], min_count, upper_bound
    )
    assert list(actual) == sorted(
        item for item in counts.items() if item[1] >= min_count
    )


@given(st.lists(TOKEN_SETS, min_size=1), TOKEN_SETS, st.integers(1, 10))
def test_index_search_returns_sets_meeting_min_overlap(token_sets, query, min_overlap):
    index = InvertedIndex([np.array(sorted(values)) for values in token_sets])
    expected = [
        (set_id, len(values & query))
        for set_id, values in enumerate(token_sets)
        if len(values & query) >= min_overlap
    ]
    assert (
        list(zip(*index.search(np.array(sorted(query)), min_overlap, len(token_sets))))
        == expected
    )


def make_edge_case_corpus():
    rng = random.Random(1)
    hot_text = generate_text(rng, 150)
    shared_passage = generate_text(rng, 90)
    edit_chain = [generate_text(rng, 100)]
    long_text = generate_text(rng, 30_000)
    for _ in range(30):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = [
        *edit_chain,
        *(apply_random_edits(rng, hot_text, rng.randrange(4)) for _ in range(100)),
        long_text,
        apply_random_edits(rng, long_text, 20),
    ]
    texts += [
        f"{shared_passage} {generate_text(rng, rng.randrange(20))}" for _ in range(50)
    ]
    texts += [generate_text(rng, rng.randrange(40), 2) for _ in range(60)] + [
        generate_text(rng, 80) for _ in range(40)
    ]
    texts += [None, None, "", " \n", "one", "ONE", "one two", "One\ttwo ", "É", "é"]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (0, texts[0]),
        (1, hot_text),
        (None, hot_text),
        (None, "alone"),
        (None, "twin"),
        (None, "twin"),
    ]


@pytest.mark.parametrize(
    ("width", "percent", "block_shingles"), [(3, 90, 30_000), (5, 80, 2**17)]
)
def test_components_and_link_counts_match_brute_force(
    spark, scratch, width, percent, block_shingles
):
    ids, texts = zip(*make_edge_case_corpus())
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (split_words((text or "").translate(TO_LOWER)) for text in texts)
    ]

    def is_linked(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap > 0 and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    expected = [
        (doc_id, len(shingles), *component)
        for doc_id, shingles, component in zip(
            ids, shingle_sets, brute_force_components(ids, is_linked)
        )
    ]
    joined_df = jaccard_join(
        documents(spark, zip(ids, texts)), scratch, width, percent, block_shingles
    )
    assert to_multiset(joined_df) == to_multiset(expected)


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark, scratch):
    expected = [
        (1, "a b c d e"),
        (3, "a b c x y"),
        (4, None),
        (4, None),
        (5, ""),
        (None, "p q"),
    ]
    rows = [
        *expected,
        (2, "a b c d"),
        (1, "a b c d e"),
        (None, "a b c d e"),
        (None, "p q"),
    ]
    deduped_df = remove_near_duplicates(
        documents(spark, rows), scratch, shingle_words=1
    )
    assert to_multiset(check_and_drop_conflicting_columns(deduped_df)) == to_multiset(
        expected
    )


def brute_force_jaccard_components(ids, texts):
    token_sets = [set(text.split()) for text in texts]
    return brute_force_components(
        ids,
        lambda a, b: 100 * len(token_sets[a] & token_sets[b])
        >= 80 * len(token_sets[a] | token_sets[b]),
    )


@pytest.mark.parametrize("min_twins", [join_steps.MIN_TWINS, 1000])
def test_large_cluster_deduplication_matches_brute_force(
    spark, scratch, monkeypatch, min_twins
):
    monkeypatch.setattr(join_steps, "MIN_TWINS", min_twins)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(200)]
    # Three dense clusters share most of their words. A single pair links the first two; the third is disconnected.
    texts = [
        " ".join([*words[start : start + 100], f"own{start}.{n}"])
        for start in (0, 11, 23)
        for n in range(90)
    ]
    texts += [" ".join(words[start : start + 100]) for start in (0, 11)]
    base_text = generate_text(rng, 60)
    texts += [apply_random_edits(rng, base_text, rng.randrange(25)) for _ in range(150)]
    ids = rng.sample(range(len(texts)), len(texts))
    components = brute_force_jaccard_components(ids, texts)
    assert components[0][1] == components[90][1] != components[180][1]
    deduped_df = remove_near_duplicates(
        documents(spark, zip(ids, texts)),
        scratch,
        shingle_words=1,
        block_shingles=10_000,
    )
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        {(component_id,) for _, component_id in components}
    )


@pytest.fixture
def visited(monkeypatch):
    """Record, per search, the number of cross-block probes (a set sent to a block other than its own)."""
    original_tallies = block_search._tallies
    probe_counts = []

    def tallies_spy(*args):
        probe_counts.append(args[-1].count())
        return original_tallies(*args)

    monkeypatch.setattr(block_search, "_tallies", tallies_spy)
    return probe_counts


def make_text_variant(prefix, variant_id, unique_positions):
    """Return a 100-word text whose words at `unique_positions` occur in no other variant."""
    return " ".join(
        f"{prefix}{pos}.{variant_id}" if pos in unique_positions else f"{prefix}{pos}"
        for pos in range(100)
    )


def test_large_cluster_deduplication_needs_one_probe_per_member(
    spark, scratch, monkeypatch, visited
):
    monkeypatch.setattr(join_steps, "MIN_TWINS", 2000)
    text = generate_text(random.Random(3), 100)
    deduped_df = remove_near_duplicates(
        documents(spark, [(n, f"{text} {n}") for n in range(1500)]), scratch
    )
    assert (
        to_multiset(deduped_df.select("doc_id")) == to_multiset([(0,)])
        and sum(visited) < 1500
    )


def test_variants_linked_only_to_original_need_one_probe_each(spark, scratch, visited):
    rng = random.Random(4)
    texts = [
        make_text_variant("w", n, rng.sample(range(100), 10 * (n != 700)))
        for n in range(1500)
    ]
    deduped_df = remove_near_duplicates(
        documents(spark, enumerate(texts)), scratch, shingle_words=1
    )
    assert (
        to_multiset(deduped_df.select("doc_id")) == to_multiset([(0,)])
        and sum(visited) < 1500
    )


def test_prunes_variants_that_cannot_reach_threshold(spark, scratch, visited):
    rng = random.Random(5)
    texts = [make_text_variant("w", n, rng.sample(range(100), 12)) for n in range(600)]
    joined_df = jaccard_join(
        documents(spark, enumerate(texts)), scratch, shingle_words=1
    )
    assert (
        to_multiset(joined_df) == to_multiset((n, 100, 0, n) for n in range(600))
        and sum(visited) == 0
    )


def test_equivalent_variants_get_exact_link_counts_from_one_search(
    spark, scratch, visited
):
    # Groups that differ only in unique words: "a" links internally and to a second group, "b" only via its original, "c" never.
    texts = [
        make_text_variant("a", n, range(2) if n < 100 else range(5, 9))
        for n in range(200)
    ]
    texts += [make_text_variant("b", n, range(12)) for n in range(100)] + [
        " ".join(f"b{pos}" for pos in range(12, 100))
    ]
    texts += [make_text_variant("c", n, range(15)) for n in range(100)] + [
        " ".join(f"c{pos}" for pos in range(30, 100))
    ]
    texts += [texts[0], texts[7], texts[7], texts[250], texts[350]]
    ids = random.Random(6).sample(range(len(texts)), len(texts))
    expected = [
        (doc_id, *component)
        for doc_id, component in zip(ids, brute_force_jaccard_components(ids, texts))
    ]
    joined_df = jaccard_join(
        documents(spark, zip(ids, texts)), scratch, shingle_words=1
    )
    assert (
        to_multiset(joined_df.drop("n_shingles")) == to_multiset(expected)
        and sum(visited) == 0
    )


def test_deduplicates_documents_larger_than_block_size(spark, scratch):
    texts = [make_text_variant("w", n, [n]) for n in range(12)]
    deduped_df = remove_near_duplicates(
        documents(spark, enumerate(texts)), scratch, shingle_words=1, block_shingles=50
    )
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset([(0,)])


def test_handles_empty_input(spark, scratch):
    assert remove_near_duplicates(documents(spark, []), scratch).count() == 0
