"""Score documents by line quality with a linear-chain conditional random field (CRF).

The CRF labels each line good or bad from its own features, its neighbours' features and the adjacent labels. A
document's score is the length-weighted mean of its lines' forward-backward marginals: the expected fraction of its
text that is good. Scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.llm.batches import (
    make_list_array,
    map_texts,
    owners,
    run_start_mask,
    make_struct_array,
)
from tarn.llm.columns import with_derived_columns
from tarn.llm.crf import ChainCrf
from tarn.llm.line_features import (
    FEATURES,
    extract_line_features,
    add_neighbour_features,
)

MIN_SCORE = 0.3
MAX_TRAINING_DOCUMENTS = 4_000
MAX_TRAINING_LINES = 40_000

SCORE_TYPE = (
    "struct<score: double, line_scores: array<struct<line: bigint, good: double>>>"
)


@dataclass(frozen=True)
class QualityModel:
    """A CRF over line features standardised by their mean (`centre`) and standard deviation (`spread`)."""

    centre: np.ndarray
    spread: np.ndarray
    field: ChainCrf

    @classmethod
    def from_json(cls, text: str) -> QualityModel:
        """Deserialise a model from the output of `to_json`."""
        params = {name: np.array(values) for name, values in json.loads(text).items()}
        return cls(params.pop("centre"), params.pop("spread"), ChainCrf(**params))

    def to_json(self) -> str:
        """Serialise the model to JSON so that it can be reused to score later batches."""
        params = {"centre": self.centre, "spread": self.spread, **vars(self.field)}
        return json.dumps({name: values.tolist() for name, values in params.items()})

    def score(self, texts: pa.Array) -> pa.Array:
        """Return a `SCORE_TYPE` struct for each text."""
        lines = extract_line_features(texts)
        features = add_neighbour_features(
            (lines.features - self.centre) / self.spread, lines.bounds
        )
        good_probs = self.field.marginals(features, lines.bounds)
        text_indices = owners(lines.bounds)
        good_length, total_length = (
            np.bincount(text_indices, lines.lengths * weight, len(texts))
            for weight in (good_probs, 1)
        )
        line_scores = make_list_array(
            lines.bounds, make_struct_array(line=lines.numbers, good=good_probs)
        )
        return make_struct_array(
            score=good_length / np.maximum(total_length, 1), line_scores=line_scores
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
) -> QualityModel:
    """Train a model on documents (`doc_id`, `text`) whose `labels` (`doc_id`, `quality`) are 1 for good and 0 for bad.

    Training uses a hash-based sample of at most `max_documents` documents and `max_lines` of their lines.

    Labels are per document, but even a bad document has good lines. A first model is therefore fitted to each line
    independently, using its document's label. Lines of bad documents that it predicts to be good are then relabelled,
    unless that would leave the document with no bad line, and the final CRF is fitted to the updated labels.

    Null labels and ids are ignored, and conflicting labels resolve to bad. With no training data, every line is good
    with probability 0.5.
    """
    sample = _sample_training_lines(docs, labels, max_documents, max_lines)
    raw_features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    weak_labels = sample["quality"].to_numpy()
    doc_offsets = np.append(
        np.flatnonzero(run_start_mask(sample["document"].to_numpy())), len(sample)
    )
    scaling_data = raw_features if len(raw_features) else np.zeros((1, len(FEATURES)))
    # Floor the standard deviation so that standardisation does not amplify near-constant features.
    mean = scaling_data.mean(axis=0)
    std = np.maximum(scaling_data.std(axis=0), 0.01)
    line_offsets = np.arange(len(sample) + 1)
    line_features, chain_features = (
        add_neighbour_features((raw_features - mean) / std, offsets)
        for offsets in (line_offsets, doc_offsets)
    )
    predicted_good = (
        ChainCrf.fit(line_features, weak_labels, line_offsets).marginals(
            line_features, line_offsets
        )
        > 0.5
    )
    has_bad_line = (
        np.bincount(owners(doc_offsets), ~predicted_good)[owners(doc_offsets)] > 0
    )
    return QualityModel(
        mean,
        std,
        ChainCrf.fit(
            chain_features, weak_labels | (predicted_good & has_bad_line), doc_offsets
        ),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add `score`, `predicted` and `line_scores` columns, computed from each document's full `text` only.

    `predicted` is 1 if the score is at least `min_score`, and 0 otherwise. `line_scores` holds the zero-based number of
    each non-blank line and its probability of being good. Null or blank text has no line scores and scores 0.
    """
    return with_derived_columns(
        docs,
        map_texts(model.score, F.col("text"), SCORE_TYPE),
        lambda result: {
            "score": result["score"],
            "predicted": (result["score"] >= min_score).cast("int"),
            "line_scores": result["line_scores"],
        },
    )


def keep_good(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to the documents that `score_quality` predicts to be good, preserving the input schema."""
    nested_docs = docs.select("text", F.struct("*").alias("document"))
    return (
        score_quality(nested_docs, model, min_score)
        .filter("predicted = 1")
        .select("document.*")
    )


def _sample_training_lines(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> pa.Table:
    """Collect a sample of training lines, grouped by document and in line order."""

    def featurise(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        return make_list_array(
            lines.bounds,
            make_list_array(
                np.arange(len(lines.features) + 1) * len(FEATURES),
                lines.features.ravel(),
            ),
        )

    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("quality")
    )
    sampled_labels = deduplicated_labels.orderBy(F.xxhash64("doc_id")).limit(
        max_documents
    )
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .distinct()
    )
    line_features = map_texts(featurise, F.col("text"), "array<array<double>>")
    documents = texts.select(
        F.xxhash64("doc_id", "text").alias("document"),
        "quality",
        line_features.alias("lines"),
    )
    lines = documents.select(
        "document", "quality", F.size("lines").alias("size"), F.posexplode("lines")
    )
    # Sort very long documents last so that they cannot dominate the sample.
    sort_keys = [F.col("size") > max_lines // 100, "document", "pos"]
    return (
        lines.orderBy(*sort_keys)
        .limit(max_lines)
        .withColumnRenamed("col", "features")
        .toArrow()
    )
