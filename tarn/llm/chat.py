"""Render conversations as training text that is verified to parse back into the original turns.

    conversation := turn*
    turn         := BEGIN field BODY field END      (the role, then the text)

A field that contains one of the three control strings could inject a fake turn. Each turn is therefore rendered, parsed
and compared with its source, with increasingly strict escaping until it round-trips. Escaping inserts a backslash after
the first character of a control string, so the string never appears literally and all other text is unchanged.

The implementation uses only built-in Spark SQL functions.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarn.llm.columns import evaluate_once

LOSS_ROLES = ("assistant",)


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that open a turn, separate its role from its text, and close it."""

    begin: str = "[INST]"
    body: str = "[/INST]"
    end: str = "</s>"

    def __post_init__(self) -> None:
        controls = astuple(self)
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        can_overlap = any(
            control[0] in other[1:] for control in controls for other in controls
        )
        if can_overlap or any(
            control.startswith(other) for control, other in permutations(controls, 2)
        ):
            raise ValueError(
                "control strings must not be able to overlap, or a text could be parsed in two ways"
            )

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn from already escaped fields."""
        return F.concat(
            F.lit(self.begin), role, F.lit(self.body), text, F.lit(self.end)
        )

    def parse(self, rendered: Column) -> Column:
        """Parse rendered text into an array of (`role`, `text`) structs, with a null for each malformed part."""

        def parse_turn(part: Column, fields: Column) -> Column:
            role, text = F.get(fields, 1), F.get(fields, 2)
            return F.when(
                part == self.render(role, text),
                _make_turn_struct(self.unescape(role), self.unescape(text)),
            )

        control_pattern = "|".join(map(re.escape, astuple(self)))
        parts = F.array_remove(F.split(rendered, f"(?={re.escape(self.begin)})"), "")
        return F.transform(
            parts,
            lambda part: evaluate_once(
                F.split(part, control_pattern), lambda fields: parse_turn(part, fields)
            ),
        )

    def escapes(self, field: Column) -> list[Column]:
        """Return the field unchanged, with control strings escaped, and with escape-like sequences escaped too."""
        return [
            field,
            *(
                self._rewrite(field, backslash_pattern, r"$1\\")
                for backslash_pattern in ("()", r"(\\*+)")
            ),
        ]

    def unescape(self, field: Column) -> Column:
        """Remove one backslash from each escaped control string."""
        return F.when(
            field.contains("\\"), self._rewrite(field, r"\\(\\*+)", "$1")
        ).otherwise(field)

    def _rewrite(
        self, field: Column, backslash_pattern: str, replacement: str
    ) -> Column:
        """Replace the zero or more backslashes that follow the first character of a control string."""
        lookarounds = [
            f"(?<={re.escape(control[0])})(?=\\\\*+{re.escape(control[1:])})"
            for control in astuple(self)
        ]
        return F.regexp_replace(
            field, f"(?:{'|'.join(lookarounds)}){backslash_pattern}", replacement
        )


BRACKETS = ChatTemplate()
CHAT_ML = ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>")


def escape_turns(turns: DataFrame, template: ChatTemplate = BRACKETS) -> DataFrame:
    """Apply the minimal escaping level at which each turn round-trips. No shuffle is required.

    Returns `conv_id`, `turn`, and the `source` and `escaped` forms as structs of `role` and `text`. A null role or
    text is treated as empty.
    """
    source = _make_turn_struct(
        *[F.coalesce(name, F.lit("")) for name in ("role", "text")]
    )
    candidates = [
        F.when(
            template.parse(template.render(role, text)) == F.array("source"),
            _make_turn_struct(role, text),
        )
        for role, text in zip(
            template.escapes(F.col("source.role")),
            template.escapes(F.col("source.text")),
        )
    ]
    escaped = F.coalesce(
        *candidates, F.raise_error("a turn does not read back under any escaping")
    )
    # Explode a single-element array so the struct is evaluated once, however often its fields are referenced.
    return turns.select("conv_id", "turn", source.alias("source")).withColumn(
        "escaped", F.explode(F.array(escaped))
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = BRACKETS,
    loss_roles: Sequence[str] = LOSS_ROLES,
    segment_turns: int | None = None,
) -> DataFrame:
    """Aggregate rows of `conv_id`, `turn`, `role` and `text` into one row per conversation.

    - `formatted`: the rendered turns.
    - `loss_spans`: the position in `formatted` of the text of each turn whose role is in `loss_roles`. `start` and
      `length` are in code points, and `start_byte` and `bytes` are in UTF-8 bytes. Offsets are zero-based.
    - `n_escaped`: the number of turns that needed escaping.

    Turns are ordered by `turn`, nulls last, with ties broken by role and text. Duplicate rows are kept, a null role or
    text is treated as empty, and rows with a null `conv_id` form one conversation. Other columns are ignored.

    Each conversation becomes a single value, so it must fit in one row. With `segment_turns`, it is split into one row
    per range of that many turn numbers, which bounds each aggregated group. Concatenating the rows in `segment` order,
    nulls last, gives the same text; spans are relative to their own segment. Rows that tie on `turn` share a segment.
    """
    if segment_turns is not None and segment_turns < 1:
        raise ValueError("segment_turns must be positive")
    role = F.col("escaped.role")
    text = F.col("escaped.text")
    escaped_turns = escape_turns(turns, template).withColumn(
        "was_escaped", F.col("escaped") != F.col("source")
    )
    group_keys = ["conv_id"]
    if segment_turns is not None:
        escaped_turns = escaped_turns.withColumn(
            "segment", F.expr(f"turn div {segment_turns}")
        )
        group_keys = [*group_keys, "segment"]
    turn_window = Window.partitionBy(*group_keys).orderBy(
        F.asc_nulls_last("turn"), template.unescape(role), template.unescape(text)
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def text_start(length_fn: Callable[[Column], Column]) -> Column:
        turn_end = F.sum(length_fn(template.render(role, text))).over(cumulative_window)
        return turn_end - length_fn(text) - length_fn(F.lit(template.end))

    span = F.struct(
        text_start(F.length).alias("start"),
        F.length(text).alias("length"),
        text_start(F.octet_length).alias("start_byte"),
        F.octet_length(text).alias("bytes"),
    )
    sortable_turn = F.struct(
        "span.start", template.render(role, text).alias("rendered")
    )
    is_loss_role = template.unescape(role).isin(*loss_roles)
    return (
        escaped_turns.withColumn("span", span)
        .groupBy(*group_keys)
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(sortable_turn))["rendered"], ""
            ).alias("formatted"),
            F.sort_array(F.collect_list(F.when(is_loss_role, F.col("span")))).alias(
                "loss_spans"
            ),
            F.count_if("was_escaped").alias("n_escaped"),
        )
    )


def extract_loss_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = BRACKETS
) -> Column:
    """Return the unescaped texts covered by the loss mask of a formatted conversation."""

    def slice_spans(utf8: Column) -> Column:
        return F.transform(
            loss_spans,
            lambda span: F.substring(utf8, span["start_byte"] + 1, span["bytes"]),
        )

    return F.transform(
        evaluate_once(formatted.cast("binary"), slice_spans),
        lambda utf8: template.unescape(utf8.cast("string")),
    )


def _make_turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))
