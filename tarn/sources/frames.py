"""Source tables supplied as DataFrames that the caller created with any reader."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tarn.sources import Source
from tarn.sources.schema import conform_to_schema
from tarn.spec import TableSpec


@dataclass(frozen=True)
class FrameSource(Source):
    """A source backed by a mapping of table names to DataFrames."""

    frames: Mapping[str, DataFrame]

    def read(self, spec: TableSpec, keep_added: bool = False) -> DataFrame:
        return conform_to_schema(self.frames[spec.name], spec, keep_added)

    def read_undescribed(self, name: str) -> DataFrame:
        return self.frames[name]
