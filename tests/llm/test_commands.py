"""End-to-end tests for the CLI commands. All texts, turns and credentials are synthetic."""

import random
import uuid

import pytest
from pyspark.sql import functions as F

from tarn.llm.cli import main
from tarn.storage.scratch import get_checkpoint_dir
from tests.llm.corpus import generate_text
from tests.support import to_multiset, make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"


@pytest.fixture
def stored(spark, tmp_path):
    def write_parquet(schema, rows):
        path = str(tmp_path / uuid.uuid4().hex)
        make_df(spark, schema, rows).coalesce(1).write.parquet(path)
        return path

    return write_parquet


@pytest.fixture
def run(spark, tmp_path):
    """Run a command, assert that it succeeds and cleans up its scratch data, and return its output path."""

    def run_command(command, input_path, *options):
        output_path = str(tmp_path / uuid.uuid4().hex)
        entries_before = get_checkpoint_dir(spark).names()
        assert (
            main([command, "--input", input_path, "--output", output_path, *options])
            == 0
        )
        assert get_checkpoint_dir(spark).names() == entries_before
        return output_path

    return run_command


@pytest.mark.parametrize(
    ("command", "options", "second"),
    [
        ("dedup-lines", ["--min-documents", "2", "--keep-first"], [(2, "own")]),
        ("dedup-documents", ["--shingle-words", "1"], []),
        ("dedup-passages", ["--min-words", "4"], [(2, "own")]),
    ],
)
def test_text_deduplication_commands(spark, stored, run, command, options, second):
    output_path = run(
        command,
        stored(DOCUMENT_SCHEMA, [(1, "a b c d"), (2, "a b c d\nown")]),
        *options,
    )
    assert to_multiset(
        spark.read.parquet(output_path).select("doc_id", "text")
    ) == to_multiset([(1, "a b c d"), *second])


def test_dedup_embeddings_decontaminate_and_format_chat_commands(spark, stored, run):
    vectors_path = stored(
        "vec_id bigint, embedding array<double>", [(1, [1.0, 0.0]), (2, [1.0, 0.1])]
    )
    linked_df = spark.read.parquet(run("dedup-embeddings", vectors_path))
    assert to_multiset(linked_df.select("vec_id", "kept")) == to_multiset(
        [(1, True), (2, False)]
    )
    benchmark_path = stored("item_id bigint, text string", [(1, "two plus two")])
    decontaminated_path = run(
        "decontaminate",
        stored(DOCUMENT_SCHEMA, [(1, "Two plus two?"), (2, None)]),
        "--benchmark",
        benchmark_path,
    )
    assert to_multiset(spark.read.parquet(decontaminated_path)) == to_multiset(
        [(2, None)]
    )
    turns_path = stored(
        "conv_id bigint, turn int, role string, text string", [(1, 0, "user", "hi")]
    )
    assert (
        spark.read.parquet(run("format-chat", turns_path)).first()["formatted"]
        == "[INST]user[/INST]hi</s>"
    )


def test_tokenizer_and_warc_commands_round_trip(spark, stored, run):
    docs = [(1, "Grüße, 世界"), (2, "")]
    assert to_multiset(
        spark.read.parquet(run("decode", run("encode", stored(DOCUMENT_SCHEMA, docs))))
    ) == to_multiset(docs)
    pages_path = stored(
        "page_id bigint, url string, html string",
        [(n, f"http://a.test/{n}", "é" * 99) for n in (1, 2)],
    )
    records_df = spark.read.parquet(
        run("read-warc", run("write-warc", pages_path, "--shards", "2"))
    )
    assert to_multiset(
        records_df.selectExpr("page_id", "string(payload)")
    ) == to_multiset([(1, "é" * 99), (2, "é" * 99)])


def test_saved_quality_model_filters_new_documents(spark, stored, run):
    rng = random.Random(1)
    docs = [
        (
            n,
            (
                f"The {generate_text(rng, 60)}."
                if n % 2
                else generate_text(rng, 60).replace(" ", "### ")
            ),
        )
        for n in range(60)
    ]
    labels_path = stored("doc_id bigint, quality int", [(n, n % 2) for n in range(50)])
    model_path = run(
        "train-quality", stored(DOCUMENT_SCHEMA, docs[:50]), "--labels", labels_path
    )
    filtered_path = run(
        "filter-quality", stored(DOCUMENT_SCHEMA, docs[50:]), "--model", model_path
    )
    assert to_multiset(spark.read.parquet(filtered_path)) == to_multiset(docs[51::2])


def test_scanner_trained_on_reviewed_findings_detects_secrets_in_new_documents(
    spark, stored, run, tmp_path
):
    rng = random.Random(1)
    schema = f"{DOCUMENT_SCHEMA}, source string"
    reviewed_path = str(tmp_path / "reviewed")
    docs = [
        (
            n,
            f"token = {rng.randbytes(12).hex() if n % 2 else 'your_api_key_here'}",
            "app",
        )
        for n in range(60)
    ]
    train_path = stored(schema, docs[:50])
    holdout_path = stored(schema, docs[50:])
    train_findings_df = spark.read.parquet(run("scan-secrets", train_path))
    train_findings_df.withColumn("is_secret", F.col("doc_id") % 2 == 1).write.parquet(
        reviewed_path
    )
    holdout_findings_path = run(
        "scan-secrets",
        holdout_path,
        "--model",
        run("train-secrets", train_path, "--findings", reviewed_path),
    )
    redacted_df = spark.read.parquet(
        run("redact-secrets", holdout_path, "--findings", holdout_findings_path)
    )
    assert to_multiset(redacted_df) == to_multiset(
        (n, "token = [REDACTED]" if n % 2 else text, source)
        for n, text, source in docs[50:]
    )


def test_invalid_input_or_output_is_rejected_before_writing(stored, tmp_path, capsys):
    missing_text_path = stored("doc_id bigint", [(1,)])
    output_path = tmp_path / "output"
    for source, target, expected_error in [
        (missing_text_path, missing_text_path, "exists already"),
        (missing_text_path, output_path, "lacks the column text"),
        (tmp_path / "nothing", output_path, "no table"),
    ]:
        assert (
            main(["dedup-lines", "--input", str(source), "--output", str(target)]) == 1
        )
        assert expected_error in capsys.readouterr().err and not output_path.exists()
