"""Helpers for building small synthetic test corpora."""

import re
import string

from pyspark.sql import functions as F

from tests.support import make_df

# Names that the operators use for their intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "document",
        "row",
        "key",
        "node",
        "block",
        "count",
        "size",
        "line",
        "leaf",
        "spans",
        "found",
        "features",
    ),
    *(
        "length",
        "payload",
        "shard",
        "escaped",
        "first",
        "words",
        "pos",
        "col",
        "odd.name",
    ),
)
TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def add_conflicting_columns(df):
    return df.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMNS})


def check_and_drop_conflicting_columns(df):
    """Assert that the conflicting columns are unchanged, then return an Arrow table without them."""
    table = df.toArrow()
    assert {
        value for name in CONFLICTING_COLUMNS for value in table[name].to_pylist()
    } <= {"own"}
    return table.drop_columns(list(CONFLICTING_COLUMNS))


def documents(spark, rows):
    """Build a two-partition DataFrame of `doc_id` and `text`, with extra columns to expose name collisions."""
    return add_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows).coalesce(2)
    )


def generate_text(rng, num_words, vocab_size=5000):
    """Generate random words that contain no digits."""
    numbers = " ".join(str(rng.randrange(vocab_size)) for _ in range(num_words))
    return numbers.translate(str.maketrans(string.digits, "aetnoisrhé"))


def apply_random_edits(rng, text, num_edits, vocab_size=5000):
    """Return the text with random words replaced, inserted or deleted."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2), vocab_size
        ).split()
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_components(ids, is_linked):
    """Return each row's degree and the minimum id in its connected component, by comparing all pairs."""
    neighbors = [
        {other for other in range(len(ids)) if other != row and is_linked(row, other)}
        for row in range(len(ids))
    ]
    min_ids = {}
    for row in range(len(ids)):
        visited, frontier = set(), {row} - min_ids.keys()
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[node] for node in frontier)) - visited
        min_ids |= dict.fromkeys(
            visited, min({ids[node] for node in visited} - {None}, default=None)
        )
    return [(len(neighbors[row]), min_ids[row]) for row in range(len(ids))]
