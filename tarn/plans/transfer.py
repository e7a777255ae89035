"""Copy tables between the lake and external folders.

`file_format` can be any format the session has a connector for: Parquet and ORC are built in, Delta needs its package.
"""

from __future__ import annotations

from tarn.sources.schema import conform_to_schema
from tarn.spec import TableSpec
from tarn.storage.lake import Lake
from tarn.storage.table import Snapshot


def restore(
    lake: Lake, layer: str, spec: TableSpec, folder: str, file_format: str = "parquet"
) -> Snapshot:
    """Overwrite a table from a backup or a folder maintained by other jobs. Extra columns are preserved."""
    df = lake.spark.read.load(folder, file_format, mergeSchema=True)
    return lake.layer(layer, spec).replace(conform_to_schema(df, spec, keep_added=True))


def export(
    lake: Lake, layer: str, spec: TableSpec, folder: str, file_format: str = "parquet"
) -> None:
    """Write a table's current rows to a folder that does not exist yet.

    The partition column is stored in the data files, so its type and values are preserved without an explicit schema.
    """
    lake.layer(layer, spec).read().write.save(folder, file_format, mode="errorifexists")
