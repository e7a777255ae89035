"""From raw documents to token ids: filter by quality, strip boilerplate, deduplicate, decontaminate and encode.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing `documents`, `labels`
and `benchmark` as Parquet. All stages but the last preserve their input columns. Each output is materialised to shared
storage and read back by the next stage, so losing an executor never recomputes an earlier stage.
"""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.errors import LakeError
from tarn.llm.byte_bpe import ByteBpe, load_tokenizer
from tarn.llm.decontamination import remove_contaminated
from tarn.llm.jaccard_join import remove_near_duplicates
from tarn.llm.line_dedup import remove_recurring_lines
from tarn.llm.quality import keep_good
from tarn.llm.queries import quality_model, read_table
from tarn.session import build_session
from tarn.storage.paths import Location
from tarn.storage.scratch import Scratch


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects.

    Null and blank texts score 0 and are dropped. Duplicate rows are kept or dropped together.
    """
    return keep_good(docs, quality_model(spark, docs, sf_dir))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match a recurring template, and drop documents left blank as a result.

    The first document containing a template keeps its lines; otherwise a heavily duplicated text would be removed
    entirely before deduplication could keep one copy. `n_chars` is recomputed for modified texts. Null and blank texts
    pass through, and duplicate rows are treated identically.
    """
    cleaned_df = remove_recurring_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row")),
        Scratch(spark),
        keep_first=True,
    )
    is_modified = F.col("n_removed") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars")),
        )
    return (
        cleaned_df.filter(~is_modified | F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of exact or near duplicates. Texts without words never match."""
    return remove_near_duplicates(docs, Scratch(spark))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are 5% or more benchmark text.

    Null and blank texts pass through. Duplicate rows are kept or dropped together.
    """
    return remove_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), Scratch(spark)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids`, `n_tokens` and a `round_trip` check per row. Null text is treated as empty."""
    round_trip_ok = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    encoded_df = ByteBpe(spark, load_tokenizer()).encode(
        docs, offsets=False, decoded=True
    )
    return encoded_df.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        round_trip_ok.alias("round_trip"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`. Each output is deleted once the next is written, so at most two are stored."""
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = nullcontext()
    for _, stage in STAGES:
        scratch = Scratch(spark)
        with previous_scratch:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        previous_scratch = scratch
    return docs


def run_pipeline(spark: SparkSession, sf_dir: str, folder: str) -> list[dict]:
    """Run the stages and write every output under `folder`. Rerunning after an interruption skips completed stages.

    Each stage writes to a new subdirectory and then creates a manifest, `<stage>.json`, with its output path (`result`)
    and row count (`rows`). Returns the manifests in stage order. Raises `LakeError` if `folder` contains manifests for
    a different input.
    """
    output_dir = Location(spark, folder)
    docs = read_table(spark, sf_dir, "documents")
    manifests = []
    input_uri = Location(spark, sf_dir).uri()
    for name, stage in STAGES:
        if not (output_dir / f"{name}.json").exists():
            stage_path = str(output_dir.new_folder(name))
            stage(spark, docs, sf_dir).write.parquet(stage_path)
            manifest = {
                "stage": name,
                "input": input_uri,
                "result": stage_path,
                "rows": spark.read.parquet(stage_path).count(),
            }
            output_dir.create_file(f"{name}.json", json.dumps(manifest, indent=1))
        manifest = json.loads((output_dir / f"{name}.json").read_text())
        if manifest["input"] != input_uri:
            raise LakeError(
                f"{folder} holds a run over {manifest['input']}; use a new folder"
            )
        manifests.append(manifest)
        docs = spark.read.parquet(manifest["result"])
    return manifests


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        metavar="FOLDER",
        help="holds documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="a new folder, or that of a stopped run",
    )
    args = parser.parse_args(argv)
    try:
        manifests = run_pipeline(
            build_session("tarn corpus pipeline"), args.input, args.output
        )
    except LakeError as error:
        print(f"tarn: {error}", file=sys.stderr)
        return 1
    for manifest in manifests:
        print(f"{manifest['stage']}: {manifest['rows']} rows in {manifest['result']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
