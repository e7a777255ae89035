"""Detect credentials in documents: broad regexes find candidates, and a random forest filters out false positives.

    dictionary = build_word_dictionary(docs)
    findings = find_candidates(docs, dictionary)
    forest = train_secret_forest(reviewed)           # a subset of the findings, manually labelled with `is_secret`
    clean = redact(docs, forest.classify(findings).where("is_secret"))

The features cover a candidate's length, character class transitions and dictionary word coverage, plus the words in
its path and the surrounding text. Findings contain offsets and features, never the candidate string itself.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tarn.errors import LakeError
from tarn.llm.batches import sizes_to_offsets, make_list_array, map_texts, chunk_by_size
from tarn.llm.columns import document_key, apply_lookup
from tarn.llm.secret_features import (
    COMBINED_RULE_PATTERN,
    MAX_LETTERS,
    MIN_LETTERS,
    SHAPE_FEATURES,
    extract_candidates,
)
from tarn.llm.words import Words
from tarn.storage.paths import Location
from tarn.storage.scratch import Scratch, get_checkpoint_dir

DICTIONARY_SIZE = 20_000
# Words commonly used in placeholder values. Always included in the dictionary, regardless of the corpus language.
PLACEHOLDER_WORDS = (
    *(
        "access",
        "api",
        "change",
        "default",
        "dummy",
        "env",
        "example",
        "fake",
        "here",
        "insert",
        "key",
        "none",
    ),
    *(
        "null",
        "password",
        "placeholder",
        "redacted",
        "replace",
        "sample",
        "secret",
        "test",
        "token",
        "value",
        "your",
    ),
)
WORD_COUNT_CHUNK_BYTES = 8 * 2**20

MAX_TRAINING_FINDINGS = 100_000
CONTEXT_TERMS = 96
FOREST_PARAMS = {"numTrees": 40, "maxDepth": 10, "featureSubsetStrategy": "onethird"}
MIN_SCORE = 0.5
WORDS_FILE, TREES_FOLDER = "words.json", "trees"

CANDIDATE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "rule": pa.string(),
        "shape": pa.list_(pa.float64()),
        "context": pa.list_(pa.string()),
    }
)


def build_word_dictionary(
    docs: DataFrame, size: int = DICTIONARY_SIZE
) -> frozenset[str]:
    """Return the `size` most frequent words (runs of a-z) in the lower-cased texts, plus `PLACEHOLDER_WORDS`."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_size(
                pc.binary_length(batch["text"]).to_numpy(), WORD_COUNT_CHUNK_BYTES
            ):
                tokens = Words.split(
                    batch["text"][chunk], "[a-z]", lower=True
                ).spelled()
                words, counts = tokens.value_counts().flatten()
                yield pa.record_batch({"word": words.cast(pa.string()), "uses": counts})

    partial_counts = (
        docs.select("text").dropna().mapInArrow(count_words, "word string, uses bigint")
    )
    eligible_words = partial_counts.where(
        F.length("word").between(MIN_LETTERS, MAX_LETTERS)
    )
    top_words = (
        eligible_words.groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .orderBy(F.desc("uses"), "word")
        .limit(size)
    )
    return frozenset([*PLACEHOLDER_WORDS, *top_words.toArrow()["word"].to_pylist()])


def find_candidates(
    docs: DataFrame, dictionary: frozenset[str], path_col: str = "source"
) -> DataFrame:
    """Scan each full `text` and return one row per candidate, in a single pass with no shuffle.

    The output has `doc_id`, `text_hash`, the zero-based code point offsets `start` and `end`, the matching `rule`, and
    the `shape` and `context` features. `path_col` names the column with the document's source path; a null path adds no
    context words. Null and empty texts have no candidates, and duplicate rows produce duplicate candidates.
    """
    broadcast_dictionary = docs.sparkSession.sparkContext.broadcast(dictionary)

    def scan_batch(texts: pa.Array, paths: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        batch_candidates = []
        for i in np.flatnonzero(pc.match_substring_regex(texts, COMBINED_RULE_PATTERN)):
            doc_candidates = list(
                extract_candidates(
                    texts[i].as_py(), paths[i].as_py() or "", broadcast_dictionary.value
                )
            )
            counts[i] = len(doc_candidates)
            batch_candidates += doc_candidates
        return make_list_array(
            sizes_to_offsets(counts), pa.array(batch_candidates, CANDIDATE_TYPE)
        )

    result_type = from_arrow_type(pa.list_(CANDIDATE_TYPE)).simpleString()
    candidates = map_texts(
        scan_batch, F.col("text"), result_type, along=[F.col(path_col).cast("string")]
    )
    return docs.select(
        document_key().alias("document"), candidates.alias("found")
    ).select("document.*", F.inline("found"))


@dataclass(frozen=True)
class SecretForest:
    """A random forest over a candidate's shape features and a multi-hot encoding of the `terms` in its context."""

    terms: Sequence[str]
    model: RandomForestClassificationModel | None

    def classify(self, findings: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Add `score`, the predicted probability that a finding is a secret, and `is_secret` (`score >= min_score`)."""
        df = findings.select(
            F.struct("*").alias("finding"), _build_feature_vector(self.terms)
        )
        if self.model is None:
            df = df.withColumn("score", F.lit(1.0))
        else:
            df = self.model.transform(df).withColumn(
                "score", vector_to_array("probability")[1]
            )
        scored = df.select(
            F.col("finding").withField("score", F.col("score")).alias("finding")
        ).select("finding.*")
        return scored.withColumn("is_secret", F.col("score") >= min_score)


def train_secret_forest(
    labelled_findings: DataFrame,
    max_findings: int = MAX_TRAINING_FINDINGS,
    seed: int = 0,
) -> SecretForest:
    """Train a random forest on `find_candidates` rows labelled with a boolean `is_secret`.

    Training uses a hash-based sample of at most `max_findings` rows and ignores null labels. Unless both classes are
    present, no candidate can be ruled out, so the returned classifier scores every candidate 1.
    """
    examples = labelled_findings.select(
        "shape", "context", F.col("is_secret").cast("double").alias("label")
    ).dropna()
    with Scratch(labelled_findings.sparkSession) as temp_scratch:
        sample = temp_scratch.keep(
            examples.orderBy(F.xxhash64("shape", "context", "label")).limit(
                max_findings
            )
        )
        if sample.agg(F.min("label") < F.max("label")).first()[0] is not True:
            return SecretForest([], None)
        term_counts = (
            sample.select(F.explode("context").alias("term")).groupBy("term").count()
        )
        terms = [
            row["term"]
            for row in term_counts.orderBy(F.desc("count"), "term")
            .limit(CONTEXT_TERMS)
            .collect()
        ]
        model = RandomForestClassifier(**FOREST_PARAMS, seed=seed).fit(
            sample.select(_build_feature_vector(terms), "label").coalesce(1)
        )
        return SecretForest(
            terms, _drop_training_summary(labelled_findings.sparkSession, model)
        )


def save_scanner(
    folder: Location, dictionary: frozenset[str], forest: SecretForest
) -> None:
    """Save a forest and its feature dictionary to a new folder. `WORDS_FILE` is written last as the commit marker."""
    if folder.exists():
        raise LakeError(f"{folder} exists already")
    if forest.model is not None:
        forest.model.save(str(folder / TREES_FOLDER))
    metadata = {
        "dictionary": sorted(dictionary),
        "terms": list(forest.terms),
        "trained": forest.model is not None,
    }
    folder.create_file(WORDS_FILE, json.dumps(metadata))


def load_scanner(folder: Location) -> tuple[frozenset[str], SecretForest]:
    """Load the dictionary and forest written by `save_scanner`."""
    if not (folder / WORDS_FILE).exists():
        raise LakeError(f"{folder} holds no finished scanner")
    metadata = json.loads((folder / WORDS_FILE).read_text())
    model = (
        RandomForestClassificationModel.load(str(folder / TREES_FOLDER))
        if metadata["trained"]
        else None
    )
    return frozenset(metadata["dictionary"]), SecretForest(metadata["terms"], model)


def redact(
    docs: DataFrame, findings: DataFrame, replacement: str = "[REDACTED]"
) -> DataFrame:
    """Replace each finding in its source `text` with `replacement`. Other texts, including nulls, are unchanged."""
    document = F.struct("doc_id", "text_hash").alias("document")
    spans = findings.groupBy(document).agg(
        F.sort_array(F.collect_set(F.array("start", "end"))).alias("spans")
    )

    def redact_text(text: str, span_offsets: list[int] | None) -> str:
        boundaries = [0, *(span_offsets or []), len(text)]
        return replacement.join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )

    def redact_batch(texts: pa.Array, span_offsets: pa.Array) -> pa.Array:
        return pa.array(
            map(redact_text, texts.to_pylist(), span_offsets.to_pylist()), pa.string()
        )

    def apply_redactions(df: DataFrame, match: Column) -> DataFrame:
        text_to_redact = F.when(match.isNotNull(), F.col("text"))
        redacted = map_texts(
            redact_batch, text_to_redact, "string", along=[F.flatten(match["spans"])]
        )
        return df.withColumn(
            "text", F.when(match.isNull(), F.col("text")).otherwise(redacted)
        )

    return apply_lookup(docs, document_key(), spans, apply_redactions)


def _drop_training_summary(
    spark: SparkSession, model: RandomForestClassificationModel
) -> RandomForestClassificationModel:
    """Save and reload the model to drop its training summary, whose session is not serialisable after observing metrics."""
    folder = get_checkpoint_dir(spark).new_folder("forest")
    try:
        model.save(str(folder))
        return RandomForestClassificationModel.load(str(folder))
    finally:
        folder.remove()


def _build_feature_vector(terms: Sequence[str]) -> Column:
    vocabulary = F.lit(list(terms)).cast("array<string>")
    term_indicators = F.transform(
        vocabulary, lambda term: F.array_contains("context", term).cast("double")
    )
    n_features = len(SHAPE_FEATURES) + len(terms)
    return array_to_vector(F.concat("shape", term_indicators)).alias(
        "features", metadata={"ml_attr": {"num_attrs": n_features}}
    )
