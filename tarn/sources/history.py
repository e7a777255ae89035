"""Read row history from a caller-supplied directory instead of the lake's own Bronze table.

Spark reads a column that is missing from the files as all null, and a Silver load would persist those nulls. To
prevent that, the columns actually present in the directory are validated first.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StringType,
    StructField,
    StructType,
)

from tarn.errors import MissingColumnsError, MissingTableError
from tarn.sources.files import FileSource, read_parquet
from tarn.sources.schema import conform_to_schema
from tarn.spec import TableSpec
from tarn.storage.paths import escape_glob, path_of
from tarn.storage.table import StoredTable


def read_history(
    spark: SparkSession, path: str, spec: TableSpec, every_file: bool = True
) -> DataFrame:
    """Read the declared columns, by name, from a stored table or plain Parquet directory. Raise if any is missing.

    If `every_file` is set, also raise if a column is missing from only some plain Parquet files. This requires a scan.
    """
    if StoredTable.is_at(spark, path):
        return conform_to_schema(StoredTable.open(spark, path).read(), spec)
    source = FileSource(spark, path)
    try:
        df = source.read(spec)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingTableError(
                f"{path} holds no history of {spec.name}"
            ) from error
        raise
    if every_file and (
        missing := _find_missing_columns(
            spark, source.path_of(spec.name), source.schema_to_read(spec)
        )
    ):
        raise MissingColumnsError(spec.name, missing)
    return df


def validate_file_columns(df: DataFrame, spec: TableSpec) -> None:
    """Raise if any `_file` in the batch is missing a column. Only files with an all-null column need checking."""
    non_null_counts = df.groupBy("_file").agg(
        F.least(*[F.count(name) for name in spec.columns]).alias("least")
    )
    for (path,) in (
        non_null_counts.filter("least = 0")
        .select(path_of(F.col("_file")))
        .toLocalIterator()
    ):
        reader = df.sparkSession.read.option("basePath", _get_base_path(path))
        conform_to_schema(reader.parquet(escape_glob(path)), spec)


def _find_missing_columns(
    spark: SparkSession, path: str, schema: StructType
) -> list[str]:
    """Return the columns missing from at least one file.

    Missing and all-null columns both read as null, but only missing columns pick up a default value.
    """
    df = read_parquet(spark, path, schema)
    columns = schema.fieldNames()
    counts_per_file = (
        df.withColumn("_file", F.input_file_name())
        .groupBy("_file")
        .agg(*_build_non_null_counts(columns))
    )
    non_null_counts = counts_per_file.agg(
        *[F.when(F.min(name) == 0, F.sum(name)).alias(name) for name in columns]
    ).first()
    candidates = [name for name in columns if non_null_counts[name] is not None]
    if not candidates:
        return []
    schema_with_defaults = StructType(
        [
            _with_default(column) if column.name in candidates else column
            for column in schema
        ]
    )
    counts_with_defaults = (
        read_parquet(spark, path, schema_with_defaults)
        .agg(*_build_non_null_counts(candidates))
        .first()
    )
    return [
        name
        for name in candidates
        if counts_with_defaults[name] > non_null_counts[name]
    ]


def _build_non_null_counts(columns: list[str]) -> list[Column]:
    return [F.count(name).alias(name) for name in columns]


def _with_default(column: StructField) -> StructField:
    """Add a default for files that lack the column, like `ADD COLUMN ... DEFAULT`. Nested types are left unchanged."""
    if not isinstance(column.dataType, AtomicType):
        return column
    # The reader does not support defaults for binary columns, but it can read them as strings.
    data_type = StringType() if column.dataType == BinaryType() else column.dataType
    default = (
        "1970"
        if data_type.typeName() in ("date", "timestamp", "timestamp_ntz")
        else "0"
    )
    return StructField(
        column.name,
        data_type,
        metadata={"EXISTS_DEFAULT": f"CAST('{default}' AS {data_type.simpleString()})"},
    )


def _get_base_path(path: str) -> str:
    parent = path.rpartition("/")[0]
    return _get_base_path(parent) if "=" in parent.rpartition("/")[2] else parent
