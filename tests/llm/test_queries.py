from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tarn.llm import queries
from tarn.queries import get_query_sql
from tests.support import assert_equals_sql, to_multiset

QUERIES_WITH_SQL = [
    file.stem for file in sorted(Path(queries.__file__).parent.glob("*.sql"))
]


@pytest.fixture(scope="module")
def comparisons(spark, sample_tables):
    """Run the SQL comparisons concurrently, since each one leaves most cores idle."""

    def compare(query):
        assert_equals_sql(
            query(spark, sample_tables), get_query_sql(query), sample_tables
        )

    with ThreadPoolExecutor(len(QUERIES_WITH_SQL)) as pool:
        yield {
            name: pool.submit(compare, getattr(queries, name))
            for name in QUERIES_WITH_SQL
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_predicts_held_out_quality_without_label_leakage(
    spark, sample_tables, tmp_path
):
    labels_df = queries.read_table(spark, sample_tables, "labels")
    scores_df = queries.quality_scores(spark, sample_tables)
    is_correct = (F.col("predicted") == F.col("quality")).cast("int")
    recalls = (
        scores_df.filter("held_out")
        .join(labels_df, "doc_id")
        .groupBy("quality")
        .agg(F.avg(is_correct))
        .collect()
    )
    assert [recall >= 0.9 for _, recall in recalls] == [True, True]

    (tmp_path / "documents.parquet").symlink_to(f"{sample_tables}/documents.parquet")
    flipped_label = F.when(queries.held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    pq.write_table(
        labels_df.withColumn("quality", flipped_label).toArrow(),
        tmp_path / "labels.parquet",
    )
    assert to_multiset(queries.quality_scores(spark, str(tmp_path))) == to_multiset(
        scores_df
    )
