"""Remove boilerplate lines by mining line templates with a fixed-depth parse tree, as in log parsing.

1. Lines are tokenized on whitespace, and tokens that contain a digit are masked up front.
2. The tree routes each line to a leaf by its token count and then by each of its first `depth` tokens.
3. Within a leaf, a token's support is how often it occurs at that position in the leaf's documents. A line keeps its
   highest-support tokens, as many as `similarity` requires plus any ties, and the rest are masked.
4. A template is recurring if it occurs in at least `min_documents` documents.

The tree follows Drain (He, Zhu, Zheng and Lyu, 2017), but step 3 uses frequency counts where Drain compares lines
sequentially. The result is therefore independent of row order, and no leaf has to fit in a single task: each step is
an aggregation, or a join that adaptive query execution can split. Only built-in Spark SQL functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.functions.rows import coalesce_to_zero
from tarn.llm.columns import (
    document_key,
    evaluate_once,
    collapse_whitespace,
    apply_lookup,
)
from tarn.operators.joins import broadcast_if_small, lookup_join
from tarn.storage.scratch import Scratch

WILDCARD = "<*>"
TOKEN_WITH_DIGIT = r"(?<!\S)[^\s\d]*+\d\S*"

SHAPE = ["leaf", "shape_id"]
TEMPLATE = ["leaf", "template_id"]


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings that control how lines are generalised and when a template counts as recurring.

    A template keeps at least the fraction `similarity` of its line's digit-free tokens, and more than `depth` of them.
    A line with no letter in any of those tokens, such as a row of numbers, is never generalised.
    """

    depth: int = 2
    similarity: float = 0.6
    min_documents: int = 10

    def __post_init__(self) -> None:
        if self.depth < 1 or not 0 < self.similarity <= 1 or self.min_documents < 2:
            raise ValueError(
                "depth must be at least 1, similarity in (0, 1], and min_documents at least 2"
            )

    def leaf(self, line: Column) -> Column:
        """Return the leaf id of a whitespace-normalised line: the hash of its path through the tree."""
        return F.xxhash64(
            _count_parts(line, " "),
            _mask_digit_tokens(F.substring_index(line, " ", self.depth)),
        )

    def constants_needed(self, masked_line: Column) -> Column:
        """Return the minimum number of constant tokens in the template of a masked line."""
        token_count = F.size(F.array_remove(F.split(masked_line, " "), WILDCARD))
        min_constants = F.greatest(
            F.ceil(F.round(token_count * self.similarity, 6)), F.lit(self.depth + 1)
        )
        return (
            F.when(_has_letter(masked_line), F.least(min_constants, token_count))
            .otherwise(token_count)
            .cast("int")
        )


class RecurringTemplates(NamedTuple):
    """The recurring templates and their matching lines, joinable on `leaf` and `template_id`.

    `templates` has the `template`, its document count in `documents` and its `first` document. `lines` has the
    `document` and the zero-based `line_number`. Documents are identified by a struct of `doc_id` and `text_hash`.
    """

    templates: DataFrame
    lines: DataFrame


def mine_recurring_templates(
    docs: DataFrame, scratch: Scratch, tree: TemplateTree = TemplateTree()
) -> RecurringTemplates:
    """Find the recurring line templates in documents with `doc_id` and `text` columns.

    Blank lines have no template. Duplicate lines within a document count once, as do duplicate rows. Different texts
    with the same id, including a null id, are separate documents. The first document is the one with the smallest id.
    """
    lines = _explode_lines(docs).withColumn("leaf", tree.leaf(F.col("line")))
    with Scratch(docs.sparkSession) as temp_scratch:
        frequent_leaves = (
            lines.groupBy("leaf").count().filter(F.col("count") >= tree.min_documents)
        )
        candidates = temp_scratch.keep(
            _with_masked_lines(_filter_by_leaves(lines, frequent_leaves, temp_scratch))
        )
        candidates = _filter_by_leaves(
            candidates, _find_candidate_leaves(candidates, tree), temp_scratch
        )
        shapes = temp_scratch.keep(
            candidates.groupBy(*SHAPE, "shape").agg(
                F.count_distinct("document").alias("documents")
            )
        )
        templates = temp_scratch.keep(_derive_templates(shapes, tree))
        parsed_lines = temp_scratch.keep(
            lookup_join(
                candidates.drop("shape"), templates.drop("template"), SHAPE
            ).drop("shape_id")
        )
        first_document = F.min(F.struct(F.col("document.doc_id").isNull(), "document"))[
            "document"
        ]
        template_counts = (
            parsed_lines.select(*TEMPLATE, "document").distinct().groupBy(*TEMPLATE)
        )
        template_counts = template_counts.agg(
            F.count("*").alias("documents"), first_document.alias("first")
        )
        template_texts = templates.select(*TEMPLATE, "template").distinct()
        recurring = scratch.keep(
            template_counts.filter(F.col("documents") >= tree.min_documents).join(
                template_texts, TEMPLATE
            )
        )
        return RecurringTemplates(
            recurring,
            scratch.keep(
                lookup_join(
                    parsed_lines, recurring.select(*TEMPLATE), TEMPLATE, "left_semi"
                )
            ),
        )


def remove_recurring_lines(
    docs: DataFrame,
    scratch: Scratch,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = False,
) -> DataFrame:
    """Remove the lines found by `mine_recurring_templates` from each `text`, and add `n_lines` and `n_removed`.

    With `keep_first`, each template's first document keeps its lines, so one copy of heavily duplicated text remains.
    All other lines, including blank ones, are unchanged. Null text stays null and, like empty text, has zero lines.
    Every row is returned, even if all of its lines are removed.
    """
    templates, lines = mine_recurring_templates(docs, scratch, tree)
    if keep_first:
        lines = lookup_join(
            lines, templates.select(*TEMPLATE, "first"), TEMPLATE
        ).filter("document != first")
    lines_to_remove = lines.groupBy("document").agg(
        F.collect_set("line_number").alias("numbers")
    )

    def rebuild_text(df: DataFrame, match: Column) -> DataFrame:
        text = F.col("text")
        line_numbers = match["numbers"]
        kept_lines = evaluate_once(
            F.split(text, "\n"),
            lambda parts: F.transform(
                _complement_positions(parts, line_numbers), lambda i: parts[i]
            ),
        )
        return df.withColumns(
            {
                "text": F.when(match.isNull(), text).otherwise(
                    F.array_join(kept_lines, "\n")
                ),
                "n_lines": coalesce_to_zero(
                    F.when(text != "", _count_parts(text, "\n"))
                ),
                "n_removed": coalesce_to_zero(F.array_size(line_numbers)),
            }
        )

    return apply_lookup(docs, document_key(), lines_to_remove, rebuild_text)


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with whitespace collapsed to single spaces."""
    keyed_docs = docs.select(
        document_key().alias("document"),
        collapse_whitespace(F.col("text")).alias("text"),
    )
    lines = keyed_docs.select(
        "document", F.posexplode(F.split("text", "\n")).alias("line_number", "line")
    )
    return lines.withColumn("line", F.trim("line")).filter(F.col("line") != "")


def _count_parts(text: Column, separator: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(separator))) + 1


def _mask_digit_tokens(text: Column) -> Column:
    return F.regexp_replace(text, TOKEN_WITH_DIGIT, WILDCARD)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _with_masked_lines(lines: DataFrame) -> DataFrame:
    """Replace each line with its `shape`, in which tokens that contain a digit are masked."""
    shape = F.when(_has_letter(F.col("masked")), F.col("masked")).otherwise(
        F.col("line")
    )
    masked_lines = (
        lines.withColumn("masked", _mask_digit_tokens(F.col("line")))
        .withColumn("shape", shape)
        .drop("line", "masked")
    )
    return masked_lines.withColumn("shape_id", F.xxhash64("shape"))


def _filter_by_leaves(
    lines: DataFrame, leaves: DataFrame, scratch: Scratch
) -> DataFrame:
    leaves, metrics = scratch.keep_and_measure(
        leaves.select("leaf"), leaves=F.count("*")
    )
    return lookup_join(
        lines, broadcast_if_small(leaves, metrics["leaves"]), ["leaf"], "left_semi"
    )


def _find_candidate_leaves(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the leaves that may contain a recurring template, pruning those whose lines only share a prefix.

    If a line can have n variable tokens, at least one of the first n + 1 token pairs after its tree prefix is constant,
    and so occurs in every document of its template. A line with fewer pairs cannot be ruled out, so its leaf is kept.
    """
    shape = F.col("shape")
    suffix = F.substr(shape, F.length(F.substring_index(shape, " ", tree.depth)) + 2)
    line_pairs = lines.select(
        "leaf",
        F.regexp_extract_all(suffix, F.lit("[^ ]++(?: [^ ]++)?"), 0).alias("pairs"),
        (_count_parts(shape, " ") - tree.constants_needed(shape) + 1).alias("enough"),
    )
    leading_pairs = F.when(
        F.size("pairs") >= F.col("enough"), F.slice("pairs", 1, "enough")
    )
    pairs = line_pairs.select("leaf", F.posexplode_outer(leading_pairs))
    pair_counts = pairs.groupBy(
        "leaf", F.when(F.col("pos").isNotNull(), F.hash("pos", "col")).alias("pair")
    ).count()
    return (
        pair_counts.filter(
            F.col("pair").isNull() | (F.col("count") >= tree.min_documents)
        )
        .select("leaf")
        .distinct()
    )


def _derive_templates(shapes: DataFrame, tree: TemplateTree) -> DataFrame:
    """Derive a template for each shape that has enough tokens with a support of at least `min_documents`."""
    tokens = shapes.select(
        *SHAPE,
        "documents",
        F.posexplode(F.split("shape", " ")).alias("position", "token"),
    )
    fields = tokens.filter(F.col("token") != WILDCARD).withColumn(
        "field", F.xxhash64("leaf", "position", "token")
    )
    support = fields.groupBy("field").agg(F.sum("documents").alias("support"))
    frequent_fields = lookup_join(
        fields, support.filter(F.col("support") >= tree.min_documents), ["field"]
    )
    fields_by_support = F.sort_array(
        F.collect_list(F.struct("support", "position")), asc=False
    )
    ranked_shapes = shapes.join(
        frequent_fields.groupBy(*SHAPE).agg(fields_by_support.alias("ranked")), SHAPE
    )
    min_support = F.get(
        F.col("ranked.support"), tree.constants_needed(F.col("shape")) - 1
    )
    constant_positions = evaluate_once(
        min_support,
        lambda cutoff: F.filter("ranked", lambda field: field["support"] >= cutoff),
    )["position"]
    eligible_shapes = ranked_shapes.filter(min_support.isNotNull()).select(
        *SHAPE, "shape", constant_positions.alias("constants")
    )
    template = evaluate_once(
        F.split("shape", " "),
        lambda shape_tokens: _mask_except_positions(shape_tokens, F.col("constants")),
    )
    return eligible_shapes.select(*SHAPE, template.alias("template")).withColumn(
        "template_id", F.xxhash64("template")
    )


def _mask_except_positions(tokens: Column, positions: Column) -> Column:
    """Join the tokens into a line, replacing those not at `positions` with the wildcard."""
    constants = F.transform(
        positions, lambda i: F.struct(i.alias("position"), tokens[i].alias("token"))
    )
    wildcards = F.transform(
        _complement_positions(tokens, positions),
        lambda i: F.struct(i.alias("position"), F.lit(WILDCARD).alias("token")),
    )
    return F.array_join(F.sort_array(F.concat(constants, wildcards))["token"], " ")


def _complement_positions(values: Column, positions: Column) -> Column:
    """Return the indices of a non-empty array that are not in `positions`, in ascending order."""
    return F.array_except(F.sequence(F.lit(0), F.size(values) - 1), positions)
