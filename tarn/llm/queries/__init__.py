"""Queries that run each operator over a full directory of corpus tables, as functions of `(spark, data_dir)`.

They return metrics and digests instead of full texts, so that runs are easy to compare. Intermediate files are left
under `spark.checkpoint.dir` because the result is read from them. Where a query can be expressed in SQL, a `.sql` file
named after the function provides the DuckDB equivalent, and the tests check that the two agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.rows import alias_columns
from tarn.llm.byte_bpe import ByteBpe, load_tokenizer
from tarn.llm.chat import BRACKETS, format_conversations, extract_loss_texts
from tarn.llm.columns import collapse_whitespace
from tarn.llm.decontamination import find_contamination
from tarn.llm.embedding_dedup import link_embeddings
from tarn.llm.jaccard_join import jaccard_join
from tarn.llm.line_dedup import remove_recurring_lines
from tarn.llm.quality import QualityModel, score_quality, train_quality_model
from tarn.llm.secret_scan import find_candidates, train_secret_forest
from tarn.llm.substring_dedup import remove_duplicate_spans
from tarn.llm.warc import read_warc, resolve_revisits, write_warc
from tarn.storage.scratch import Scratch, get_checkpoint_dir

FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `embeddings`, `pages`, `benchmark`, `labels` or `conversations`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contamination = find_contamination(
        docs.select("doc_id", "text"), benchmark, Scratch(spark)
    )
    return contamination.withColumn(
        "items", F.sort_array(F.array_distinct("matches.item_id"))
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("items").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"),
        "contaminated",
        F.array_max("matches.length").alias("longest_match"),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and connected component."""
    components = link_embeddings(
        read_table(spark, data_dir, "embeddings"), Scratch(spark)
    )
    return components.select("vec_id", "n_links", "component_id", "kept")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and return counts and digests of the turns and the text in loss spans."""
    parsed_columns = {
        "turns": BRACKETS.parse(F.col("formatted")),
        "loss": F.array_join(
            extract_loss_texts(F.col("formatted"), F.col("loss_spans")), ""
        ),
    }
    serialised_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    metrics = {
        "n_turns": _array_size("turns"),
        "turns_sha256": _sha256(F.array_join(serialised_turns, "")),
        "loss_chars": F.length("loss").cast("bigint"),
        "loss_sha256": _sha256(F.col("loss")),
        "formatted_chars": F.length("formatted").cast("bigint"),
    }
    return (
        format_conversations(turns)
        .withColumns(parsed_columns)
        .select("conv_id", *alias_columns(metrics), "n_escaped")
    )


def secret_findings(
    docs: DataFrame, dictionary: frozenset[str], labelled_findings: DataFrame
) -> DataFrame:
    """Classify every candidate secret in the documents with a random forest trained on the labelled findings."""
    findings = train_secret_forest(labelled_findings).classify(
        find_candidates(docs, dictionary)
    )
    return findings.select("doc_id", "start", "end", "rule", "score", "is_secret")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return its token count and digests."""
    codec = ByteBpe(spark, load_tokenizer())
    encoded = codec.encode(
        read_table(spark, data_dir, "documents"), offsets=False, decoded=True
    )
    return encoded.select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive, read it back, and return each record's metadata."""
    archive_dir = str(get_checkpoint_dir(spark).new_folder("warc"))
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    records = resolve_revisits(
        Scratch(spark).keep(read_warc(spark, archive_dir, payloads=False))
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 90%."""
    components = jaccard_join(
        read_table(spark, data_dir, "documents"),
        Scratch(spark),
        shingle_words=3,
        min_percent=90,
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document, and return word counts and a digest of the remaining text."""
    deduplicated = remove_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        Scratch(spark),
    )
    normalised_text = F.trim(
        collapse_whitespace(F.replace("text", F.lit("\n"), F.lit(" ")))
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(normalised_text).alias("kept_sha256")
    )


def held_out() -> Column:
    """Return true for documents in the holdout set (one in `FOLDS`), whose labels are excluded from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(True))


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model on the labelled documents outside the holdout set."""
    return train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, quality_model(spark, docs, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines that match a recurring template from each document."""
    cleaned = remove_recurring_lines(
        read_table(spark, data_dir, "documents"), Scratch(spark)
    )
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def _array_size(column_name: str) -> Column:
    return F.size(column_name).cast("bigint")


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)
