"""Tests for the corpus pipeline. All documents, including low-quality ones and duplicates, are synthetic."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarn.errors import LakeError
from tests.llm.corpus import (
    documents,
    generate_text,
    check_and_drop_conflicting_columns,
)
from tests.support import SimulatedFailure, to_multiset, make_df


def write_tables(spark, directory, docs, labels, benchmark_items):
    documents(spark, docs).withColumn("n_chars", F.length("text")).write.parquet(
        f"{directory}/documents.parquet"
    )
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{directory}/labels.parquet"
    )
    make_df(spark, "item_id bigint, text string", benchmark_items).write.parquet(
        f"{directory}/benchmark.parquet"
    )
    return str(directory)


def test_each_stage_removes_only_its_target_documents(spark, scratch, tmp_path):
    rng = random.Random(1)
    clean = {doc_id: f"The {generate_text(rng, 80)}." for doc_id in range(60)}
    with_footers = {
        doc_id: f"{clean[doc_id]}\nThe page {doc_id} of the archive."
        for doc_id in range(20, 35)
    }
    low_quality = {
        doc_id: generate_text(rng, 60).replace(" ", "### ")
        for doc_id in range(100, 120)
    } | {120: None, 121: ""}
    frequent_duplicates = dict.fromkeys(range(200, 215), clean[0])
    duplicates = {300: clean[1], 301: f"{clean[2]} The end."}
    texts = clean | with_footers | low_quality | frequent_duplicates | duplicates
    labels = [(doc_id, int(doc_id in clean)) for doc_id in clean | low_quality]
    input_dir = write_tables(
        spark, tmp_path, [*texts.items(), (5, clean[5])], labels, [(1, clean[3][:150])]
    )

    docs_df, removed_ids = spark.read.parquet(f"{input_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = scratch.keep(stage(spark, docs_df, input_dir))
        assert output_df.dtypes == docs_df.dtypes
        removed_ids.append(
            sorted(
                doc_id
                for (doc_id,) in to_multiset(docs_df.select("doc_id"))
                - to_multiset(output_df.select("doc_id"))
            )
        )
        docs_df = output_df
    assert removed_ids == [
        list(low_quality),
        list(frequent_duplicates),
        [5, 300, 301],
        [3],
    ]
    expected = {
        doc_id: text
        for doc_id, text in (clean | {20: with_footers[20]}).items()
        if doc_id != 3
    }
    assert to_multiset(check_and_drop_conflicting_columns(docs_df)) == to_multiset(
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    )
    tokens_df = corpus_pipeline.tokenize(spark, docs_df, input_dir)
    assert to_multiset(tokens_df.select("doc_id", "round_trip")) == to_multiset(
        (doc_id, True) for doc_id in expected
    )


@pytest.mark.parametrize("docs", [[], [(1, "Nothing to learn from.")]])
def test_runs_without_labels_or_benchmark(spark, tmp_path, docs):
    tokens_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, docs, [], []))
    assert to_multiset(tokens_df.select("doc_id", "n_tokens")) == to_multiset(
        (doc_id, 5) for doc_id, _ in docs
    )


def test_deletes_intermediate_output_after_next_stage_is_written(
    spark, tmp_path, monkeypatch
):
    input_files, exists_by_stage = [], []

    def passthrough_stage(spark, docs, sf_dir):
        input_files.append(Path(urlparse(docs.inputFiles()[0]).path))
        exists_by_stage.append([file.exists() for file in input_files])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("same", passthrough_stage)] * 3)
    result_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [(1, "a")], [], [])
    )
    assert exists_by_stage[-1] == [True, False, True] and to_multiset(
        check_and_drop_conflicting_columns(result_df)
    ) == to_multiset([(1, "a", 1)])


def test_interrupted_run_resumes_from_failed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    input_counts = []

    def drop_min_doc_id(spark, docs, sf_dir):
        input_counts.append(docs.count())
        if len(input_counts) == 2:
            raise SimulatedFailure
        return docs.filter(F.col("doc_id") > docs.agg(F.min("doc_id")).first()[0])

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", drop_min_doc_id), ("second", drop_min_doc_id)],
    )
    input_dir = write_tables(spark, tmp_path / "in", enumerate("abc"), [], [])
    output_dir = str(tmp_path / "out")
    with pytest.raises(SimulatedFailure):
        corpus_pipeline.run_pipeline(spark, input_dir, output_dir)
    first_stage, second_stage = corpus_pipeline.run_pipeline(
        spark, input_dir, output_dir
    )
    assert (first_stage["rows"], second_stage["rows"]) == (2, 1)
    assert to_multiset(
        check_and_drop_conflicting_columns(spark.read.parquet(second_stage["result"]))
    ) == to_multiset([(2, "c", 1)])

    assert corpus_pipeline.main(["--input", input_dir, "--output", output_dir]) == 0
    assert (
        input_counts == [3, 2, 2]
        and f"second: 1 rows in {second_stage['result']}" in capsys.readouterr().out
    )
    with pytest.raises(LakeError, match="use a new folder"):
        corpus_pipeline.run_pipeline(
            spark, write_tables(spark, tmp_path / "other", [], [], []), output_dir
        )
