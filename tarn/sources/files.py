"""Readers for source tables exported as Parquet."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tarn.errors import SchemaError
from tarn.sources import Source
from tarn.sources.schema import conform_to_schema, match_columns
from tarn.spec import TableSpec
from tarn.storage.paths import Location

INTEGERS_BY_WIDTH = (ByteType(), ShortType(), IntegerType(), LongType())
STREAM_BATCH_BYTES_PER_CORE = 256 * 2**20


@dataclass(frozen=True)
class FileSource(Source):
    """A source backed by Parquet files or directories. `{table}` in the path is replaced with the table name.

    Narrower integer types are widened. A TIMESTAMP column declared as TIMESTAMP_NTZ is converted to wall-clock time
    in the session time zone, which reverses the conversion Spark applied when it read the value from a database.
    """

    spark: SparkSession = field(repr=False)
    path: str

    def path_of(self, name: str) -> str:
        return self.path.replace("{table}", name)

    def read(self, spec: TableSpec, keep_added: bool = False) -> DataFrame:
        df = read_parquet(
            self.spark, self.path_of(spec.name), self.schema_to_read(spec, keep_added)
        )
        return conform_to_schema(df, spec, keep_added)

    def schema_to_read(self, spec: TableSpec, keep_added: bool = False) -> StructType:
        """Return the read schema for the files. Raise if a column is missing or has an incompatible type."""
        path = self.path_of(spec.name)
        # A recently added column may exist in only some of the files.
        source_schema = (
            self.spark.read.option("mergeSchema", keep_added).parquet(path).schema
        )
        field_pairs = match_columns(source_schema, spec, keep_added)
        for source, target in field_pairs:
            if not _is_compatible_type(source.dataType, target.dataType):
                raise SchemaError(
                    f"{path} holds {source.simpleString()}, but {target.simpleString()} is declared"
                )
        return StructType(
            [
                source if source.dataType == TimestampType() else target
                for source, target in field_pairs
            ]
        )

    def read_undescribed(self, name: str) -> DataFrame:
        return self.spark.read.option("mergeSchema", True).parquet(self.path_of(name))


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read plain Parquet with an explicit schema, which also sets the type and position of partition columns."""
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select([f"`{name}`" for name in schema.fieldNames()])
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int | None = None,
    located: bool = False,
) -> DataFrame:
    """Read plain Parquet as a stream, processing any backlog in micro-batches of at most `batch_bytes` of files.

    If `located` is set, add a `_file` column with the URL of each row's source file.
    """
    if Location(spark, path).is_file():
        # The file stream source accepts only directories and glob patterns.
        directory, separator, file_name = path.rpartition("/")
        path = f"{directory}{separator}{{{file_name}}}"
    batch_bytes = (
        batch_bytes
        or STREAM_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    # By default, Spark skips files that arrive with a modification time more than a week old.
    df = reader.option("maxFileAge", "36500d").parquet(path)
    return df.select(
        *schema.fieldNames(),
        *[F.col("_metadata.file_path").alias("_file")] if located else [],
    )


def _is_compatible_type(source_type: DataType, target_type: DataType) -> bool:
    if source_type in INTEGERS_BY_WIDTH and target_type in INTEGERS_BY_WIDTH:
        return INTEGERS_BY_WIDTH.index(source_type) <= INTEGERS_BY_WIDTH.index(
            target_type
        )
    if (source_type, target_type) == (TimestampType(), TimestampNTZType()):
        return True
    return (
        source_type == NullType()
        or source_type.simpleString() == target_type.simpleString()
    )
