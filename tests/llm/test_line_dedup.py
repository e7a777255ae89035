import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tarn.llm.line_dedup import (
    WILDCARD,
    TemplateTree,
    mine_recurring_templates,
    remove_recurring_lines,
)
from tests.llm.corpus import (
    documents,
    generate_text,
    check_and_drop_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, get_physical_plan

TEMPLATE_TREE = TemplateTree(min_documents=3)


def compute_expected_templates(docs):
    """Map each non-blank line to its template using a line-by-line reference implementation."""

    def parse_line(line):
        masked = tuple(
            WILDCARD if re.search("[0-9]", token) else token
            for token in split_words(line)
        )
        has_letter = any(char.isalpha() for char in "".join(masked))
        return (
            (len(masked), masked[: TEMPLATE_TREE.depth]),
            masked if has_letter else tuple(split_words(line)),
            has_letter,
        )

    lines = {
        (doc, line)
        for doc in docs
        for line in (doc[1] or "").split("\n")
        if split_words(line)
    }
    patterns = {(doc, *parse_line(line)[:2]) for doc, line in lines}
    support = Counter(
        (leaf, *field) for _, leaf, pattern in patterns for field in enumerate(pattern)
    )
    templates = {}
    for _, line in lines:
        leaf, pattern, has_letter = parse_line(line)
        counts = sorted(
            (
                support[leaf, *field]
                for field in enumerate(pattern)
                if field[1] != WILDCARD
            ),
            reverse=True,
        )
        min_tokens = (
            max(
                math.ceil(round(len(counts) * TEMPLATE_TREE.similarity, 6)),
                TEMPLATE_TREE.depth + 1,
            )
            if has_letter
            else len(counts)
        )
        min_support = min(counts[:min_tokens])
        templates[line] = leaf, *(
            t if support[leaf, pos, t] >= min_support else WILDCARD
            for pos, t in enumerate(pattern)
        )
    return templates


def test_replaces_variable_fields_with_wildcards(spark, scratch):
    # The names and page footers are synthetic.
    authors = [("ada", "sport"), ("bo", "art"), ("cy", "food")]
    rows = [
        (
            doc_id,
            f"Posted by {name} in {topic}\nI like {topic} says {name}\n\nPage {doc_id} of 12\n{doc_id} | 7",
        )
        for doc_id, (name, topic) in enumerate(authors)
    ]
    result = mine_recurring_templates(documents(spark, rows), scratch, TEMPLATE_TREE)
    assert to_multiset(
        result.templates.select("template", "documents", "first.doc_id")
    ) == to_multiset(
        [
            ("Posted by <*> in <*>", 3, 0),
            ("I like <*> says <*>", 3, 0),
            ("Page <*> of <*>", 3, 0),
        ]
    )
    assert to_multiset(result.lines.select("line_number")) == to_multiset(
        [(0,), (1,), (3,)] * 3
    )


@pytest.mark.parametrize("keep_first", [False, True])
def test_line_removal_matches_reference_on_edge_cases(spark, scratch, keep_first):
    rng = random.Random(1)
    long_line = generate_text(rng, 20_000)
    line_factories = [
        lambda: generate_text(rng, rng.randrange(7), 3),
        lambda: generate_text(rng, 12),
        lambda: f"Seen  {rng.randrange(99)}x\tby {generate_text(rng, 1, 30)} today \r",
        lambda: rng.choice(
            ["-----", "1 2", f"{rng.randrange(999)} %", " ", "All rights reserved."]
        ),
    ]
    texts = [
        "\n".join(rng.choice(line_factories)() for _ in range(rng.randrange(8)))
        for _ in range(150)
    ]
    texts += [None, "", "same\n" * 5, *[f"{long_line}\n" + "many lines\n" * 20_000] * 3]
    rows = [
        *enumerate(texts),
        *[(500, "one row thrice")] * 3,
        (None, "-----"),
        (900, "1 2\nx"),
        (900, "y\n1 2"),
    ]
    templates = compute_expected_templates(rows)
    docs_by_template = defaultdict(set)
    for doc in rows:
        for line in set((doc[1] or "").split("\n")) & templates.keys():
            docs_by_template[templates[line]].add(doc)
    first_doc_ids = {
        key: min(doc[0] for doc in docs if doc[0] is not None)
        for key, docs in docs_by_template.items()
        if len(docs) >= 3
    }
    expected = []
    for doc_id, text in rows:
        lines = text.split("\n") if text else []
        retained_lines = [
            line
            for line in lines
            if templates.get(line) not in first_doc_ids
            or (keep_first and first_doc_ids[templates[line]] == doc_id)
        ]
        expected.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    cleaned_df = remove_recurring_lines(
        documents(spark, rows), scratch, TEMPLATE_TREE, keep_first
    )
    assert to_multiset(check_and_drop_conflicting_columns(cleaned_df)) == to_multiset(
        expected
    )
    assert "Python" not in get_physical_plan(cleaned_df)


def test_handles_empty_input(spark, scratch):
    assert remove_recurring_lines(documents(spark, []), scratch).collect() == []
