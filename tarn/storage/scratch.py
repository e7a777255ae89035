"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tarn.errors import LakeError
from tarn.functions.rows import alias_columns
from tarn.session import defaults
from tarn.storage.paths import Location

# By default, Spark retains unused shuffle files until garbage collection triggers their cleanup.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise LakeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarn-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


class Scratch:
    """A temporary directory private to one job. When used as a context manager, it is deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = get_checkpoint_dir(spark).new_folder("scratch")

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back, truncating its lineage.

        Unlike caching, Parquet survives executor loss, allows column pruning in later steps, and gives
        the optimizer accurate size statistics. Upstream shuffle files are cleaned up.
        """
        path = str(self._folder.new_folder("rows"))
        with defaults(self._spark, SHUFFLE_CLEANUP_SETTINGS):
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def keep_and_measure(
        self, df: DataFrame, only: Column | None = None, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize a DataFrame, optionally filtered by `only`, and compute `metrics` over all rows in the same pass.

        The metrics are collected in the write stage, where Spark counts a retried task only once.
        """
        observation = Observation()
        df = df.observe(observation, *alias_columns(metrics))
        return self.keep(df if only is None else df.filter(only)), observation.get
