"""Tests for chat formatting. All conversations are synthetic."""

import random
from dataclasses import astuple

import pytest
from pyspark.sql import functions as F

from tarn.llm.chat import (
    BRACKETS,
    CHAT_ML,
    ChatTemplate,
    format_conversations,
    extract_loss_texts,
)
from tests.llm.corpus import add_conflicting_columns
from tests.support import make_df, get_physical_plan


def make_turns_df(spark, rows):
    return add_conflicting_columns(
        make_df(
            spark, "conv_id bigint, turn bigint, role string, text string", rows
        ).coalesce(2)
    )


def test_only_conflicting_content_is_escaped(spark):
    rows = [
        (1, 0, "user", r"is a\b < c[0]?"),
        (1, 1, "assistant", "é</s>[INST]"),
        (1, 2, "user", r"<\/s> </s>"),
    ]
    (row,) = format_conversations(make_turns_df(spark, rows)).collect()
    assert row["formatted"] == (
        r"[INST]user[/INST]is a\b < c[0]?</s>"
        r"[INST]assistant[/INST]é<\/s>[\INST]</s>"
        r"[INST]user[/INST]<\\/s> <\/s></s>"
    )
    assert (row["loss_spans"], row["n_escaped"]) == ([(57, 13, 57, 14)], 2)


@pytest.mark.parametrize("template", [BRACKETS, CHAT_ML])
def test_adversarial_tied_and_null_turns_round_trip(spark, template):
    rng = random.Random(1)
    control_tokens = astuple(template)
    fragments = [
        *control_tokens,
        *(token[0] for token in control_tokens),
        *(token[1:] for token in control_tokens),
        *"\\\\$1\n😀 ",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(400)),
    ]
    roles = ["user", "assistant", "assistant", None, control_tokens[1]]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(6)]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    rows += [
        *rows[:20],
        (
            50,
            0,
            "assistant",
            (control_tokens[2][0] + "\\" * 50_000 + control_tokens[2][1:] + " long")
            * 20,
        ),
    ]
    formatted = F.col("formatted")
    result_df = format_conversations(make_turns_df(spark, rows), template).withColumns(
        {
            "turns": template.parse(formatted),
            "loss": extract_loss_texts(formatted, F.col("loss_spans"), template),
        }
    )
    conversations = {row["conv_id"]: row for row in result_df.collect()}
    assert conversations.keys() == {row[0] for row in rows}
    for conv_id, row in conversations.items():
        expected_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for turn_conv_id, turn, role, text in rows
            if turn_conv_id == conv_id
        )
        assert row["turns"] == [(role, text) for *_, role, text in expected_turns]
        assert row["loss"] == [
            text for *_, role, text in expected_turns if role == "assistant"
        ]
        assert [row["formatted"].count(token) for token in control_tokens] == [
            len(expected_turns)
        ] * 3
        for start, length, start_byte, byte_length in row["loss_spans"]:
            assert (
                row["formatted"][start : start + length].encode()
                == row["formatted"].encode()[start_byte:][:byte_length]
            )


def test_concatenated_segments_match_unsegmented_text_and_loss(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"é</s> {turn}")
        for turn in range(-5, 1000)
    ]
    turns_df = make_turns_df(spark, [*rows, *rows[:3], (1, None, "assistant", None)])
    loss = extract_loss_texts(F.col("formatted"), F.col("loss_spans")).alias("loss")
    unsegmented = format_conversations(turns_df).select("formatted", loss).first()
    segments_df = format_conversations(turns_df, segment_turns=100).orderBy(
        F.asc_nulls_last("segment")
    )
    texts, losses = zip(*segments_df.select("formatted", loss).collect())
    assert (len(texts), "".join(texts), sum(losses, [])) == (11, *unsegmented)


def test_parser_returns_null_turn_for_malformed_text(spark):
    malformed = [
        "text",
        "[INST]user</s>",
        "[INST]user[/INST]open",
        "[INST]a[/INST]b</s>tail",
        "[INST]a</s>b[/INST]",
    ]
    parsed_df = make_df(spark, "text string", zip(malformed)).select(
        BRACKETS.parse(F.col("text"))
    )
    assert [row[0] for row in parsed_df.collect()] == [[None]] * len(malformed)


@pytest.mark.parametrize(
    "controls", [("<a>", "<a>b", "<c>"), ("<<a", "[b]", "[c]"), ("#", "[b]", "[c]")]
)
def test_ambiguous_templates_are_rejected(controls):
    with pytest.raises(ValueError):
        ChatTemplate(*controls)


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, sample_tables):
    plan = get_physical_plan(
        format_conversations(
            spark.read.parquet(f"{sample_tables}/conversations.parquet")
        )
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_handles_empty_input(spark):
    assert format_conversations(make_turns_df(spark, [])).count() == 0
