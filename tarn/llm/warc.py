"""Write pages to a sharded, byte-for-byte deterministic WARC archive, and read it back.

    <folder>/part-00003-00000.warc.gz    the records of shard 3, sorted by URL and page id, up to a size limit
    <folder>/part-00003.json             the shard manifest: its files, with their sizes and record counts
    <folder>/manifest.json               the list of shards; writing this file commits the archive

Every file is written under a temporary name and then renamed. Writes are idempotent: a retried task writes the same
bytes under the same names, so losing an executor is safe and a failed job can simply be rerun. Tasks access the folder
through Arrow's file systems: a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import hashlib
import io
import json
import re
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tarn.errors import LakeError
from tarn.llm.warc_records import (
    Capture,
    build_warcinfo_record,
    build_page_record,
    read_page_records,
)
from tarn.operators.joins import lookup_join
from tarn.session import shuffle_partitions
from tarn.storage.paths import Location
from tarn.storage.scratch import Scratch

MANIFEST_FILE = "manifest.json"
MAX_FILE_BYTES = 10**9
MIN_REVISIT_BYTES = 100
UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)
# Keys sampled per shard to compute the range bounds. The bounds only affect which shard a record is written to.
SAMPLE_KEYS_PER_SHARD = 32
# Chunk size for converting rows and records between Arrow and Python.
PORTION_ROWS, PORTION_BYTES = 256, 4 * 2**20

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    shards: int | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime = UNKNOWN_DATE,
) -> dict:
    """Write one record for each row of `page_id`, `url` and `html`, and return the manifest.

    Records are range-partitioned and sorted into at most `shards` shards, by default one per shuffle partition. A file
    rolls over before its compressed size would exceed `max_file_bytes`, but always holds at least one page. Identical
    payloads of at least `min_revisit_bytes` are deduplicated: the smallest page id is written as the response and the
    others as revisit records. Payloads are shuffled once.

    Null html is written as an empty payload, and a null or empty URL reads back as null. When choosing the response,
    null page ids rank last and ties go to the smaller URL. Duplicate rows each get their own record. Other columns are
    ignored. Raises LakeError if the folder already contains an archive.
    """
    spark = pages.sparkSession
    target = Location(pages.sparkSession, folder)
    if (target / MANIFEST_FILE).exists():
        raise LakeError(f"{folder} already holds an archive")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    payload_df = pages.select(
        F.coalesce("url", F.lit("")).alias("url"),
        F.col("page_id").cast("bigint").alias("page_id"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
        payload.alias("payload"),
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    writer = _ShardWriter(_ArchiveFolder(target.uri()), date, max_file_bytes)
    with Scratch(spark) as temp_dir:
        metadata_df = temp_dir.keep(
            payload_df.select(
                "url", "page_id", "digest", F.octet_length("payload").alias("bytes")
            )
        )
        bounds = _compute_range_bounds(metadata_df, shards or shuffle_partitions(spark))
        # Marker rows have no payload, so they sort just before the pages they describe. This avoids joining the payloads.
        markers_df = _find_original_pages(
            metadata_df.where(F.col("bytes") >= min_revisit_bytes)
        )
        shard_stats = (
            payload_df.unionByName(markers_df, allowMissingColumns=True)
            .withColumn("shard", _assign_shard(spark, bounds))
            .repartitionById(len(bounds) + 1, "shard")
            .sortWithinPartitions(
                "shard", "url", "page_id", "digest", F.col("payload").isNotNull()
            )
            .mapInArrow(
                writer.write, "shard bigint, files bigint, records bigint, bytes bigint"
            )
            .collect()
        )
    manifest = {
        "format": "WARC/1.1",
        "shards": [shard.asDict() for shard in sorted(shard_stats)],
    }
    target.create_file(MANIFEST_FILE, json.dumps(manifest, indent=1))
    return manifest


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read an archive as one `RECORD_SCHEMA` row per page. The `payload` column is omitted unless `payloads` is set.

    Revisit records have a null payload and size; see `resolve_revisits`. Only files listed in the manifests are read,
    and a mismatch in file size, record count or digest fails the job.
    """
    source = Location(spark, folder)
    if not (source / MANIFEST_FILE).exists():
        raise LakeError(f"{folder} holds no finished archive")
    shards = [
        entry["shard"]
        for entry in json.loads((source / MANIFEST_FILE).read_text())["shards"]
    ]
    schema = pa.schema(
        field for field in RECORD_SCHEMA if payloads or field.name != "payload"
    )
    archive = _ArchiveFolder(source.uri())

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            yield from _to_record_batches(
                _read_shard(archive, shards[row["id"]]), schema
            )

    return spark.range(len(shards), numPartitions=max(len(shards), 1)).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's `payload_bytes`, and `payload` if that column is present, from its response record.

    The input is scanned twice, so it should be materialised first.
    """
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    responses = records.where("record_type = 'response'")
    originals = responses.select(
        F.col("record_id").alias("refers_to_record"), *payload_cols
    )
    revisits = records.where("record_type = 'revisit'").drop(*payload_cols)
    return responses.unionByName(
        lookup_join(revisits, originals, ["refers_to_record"], "left")
    )


def _compute_range_bounds(metadata_df: DataFrame, shards: int) -> list[tuple]:
    """Return the lower bound of each shard after the first. Unlike Spark, sample by hash to stay deterministic."""
    keys = metadata_df.select("url", "page_id")
    sample_df = keys.orderBy(F.xxhash64("url", "page_id"), "url", "page_id").limit(
        SAMPLE_KEYS_PER_SHARD * shards
    )
    sorted_keys = sorted(_sort_key(*row) for row in sample_df.collect())
    return sorted(
        {
            sorted_keys[len(sorted_keys) * shard // shards]
            for shard in range(1, shards)
            if sorted_keys
        }
    )


def _sort_key(url: str, page_id: int | None) -> tuple:
    return url, page_id is not None, page_id or 0


def _assign_shard(spark: SparkSession, bounds: list[tuple]) -> Column:
    broadcast_bounds = spark.sparkContext.broadcast(bounds)

    def find_shard(urls: pa.Array, page_ids: pa.Array) -> pa.Array:
        keys = map(_sort_key, urls.to_pylist(), page_ids.to_pylist())
        return pa.array(
            [bisect_right(broadcast_bounds.value, key) for key in keys], pa.int32()
        )

    return F.arrow_udf(find_shard, "int")("url", "page_id")


def _find_original_pages(metadata_df: DataFrame) -> DataFrame:
    """Map each page with a duplicated payload to the `original` page whose record stores that payload."""
    first_page = F.min(F.struct(F.col("page_id").isNull(), "page_id", "url"))
    originals = (
        metadata_df.groupBy("digest")
        .agg(first_page.alias("first"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    originals = originals.select(
        "digest", F.struct("first.url", "first.page_id").alias("original")
    )
    return lookup_join(metadata_df.drop("bytes"), originals, ["digest"])


@dataclass(frozen=True)
class _ArchiveFolder:
    """Executor-side access to an archive's folder."""

    uri: str

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Yield an output stream to a temporary file that is renamed to `name` on success."""
        fs, path = self._locate()
        fs.create_dir(path)
        temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
        stream = fs.open_output_stream(
            temp_path, compression=None, buffer_size=PORTION_BYTES
        )
        try:
            with stream:
                yield stream
        except BaseException:
            fs.delete_file(temp_path)
            raise
        fs.move(temp_path, f"{path}/{name}")

    def open(self, name: str) -> io.BufferedReader:
        """Open a file for reading, decompressing it if it has a gzip extension."""
        fs, path = self._locate()
        return io.BufferedReader(fs.open_input_stream(f"{path}/{name}"), PORTION_BYTES)

    def size(self, name: str) -> int | None:
        fs, path = self._locate()
        return fs.get_file_info(f"{path}/{name}").size

    def _locate(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", self.uri))


@dataclass(frozen=True)
class _ShardWriter:
    folder: _ArchiveFolder
    date: str
    max_file_bytes: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write a partition's sorted rows, and yield the file, record and byte counts of each shard."""
        for shard, rows in groupby(_iter_rows(batches), itemgetter("shard")):
            files = self._write_files(shard, self._records(rows))
            with self.folder.create(_shard_manifest_name(shard)) as stream:
                stream.write(json.dumps(files, indent=1).encode())
            totals = {
                name: [sum(file[name] for file in files)]
                for name in ("records", "bytes")
            }
            yield pa.record_batch({"shard": [shard], "files": [len(files)], **totals})

    def _records(self, rows: Iterable[dict]) -> Iterator[bytes]:
        for (url, page_id, digest), group in groupby(
            rows, itemgetter("url", "page_id", "digest")
        ):
            capture = Capture(url, page_id, digest.hex())
            original = None
            for row in group:
                if row["payload"] is None:
                    original = Capture(**row["original"], digest=capture.digest)
                    continue
                yield build_page_record(
                    capture,
                    row["payload"],
                    self.date,
                    None if original == capture else original,
                )
                capture = capture._replace(repeat=capture.repeat + 1)

    def _write_files(self, shard: int, records: Iterator[bytes]) -> list[dict]:
        files, record = [], next(records, None)
        while record:
            name = f"part-{shard:05d}-{len(files):05d}.warc.gz"
            with self.folder.create(name) as stream:
                warcinfo = build_warcinfo_record(name, self.date)
                size, count, digest = (
                    stream.write(warcinfo),
                    0,
                    hashlib.sha256(warcinfo),
                )
                while record and (
                    count == 0 or size + len(record) <= self.max_file_bytes
                ):
                    digest.update(record)
                    size, count, record = (
                        size + stream.write(record),
                        count + 1,
                        next(records, None),
                    )
            files.append(
                {
                    "name": name,
                    "records": count,
                    "bytes": size,
                    "sha256": digest.hexdigest(),
                }
            )
        return files


def _shard_manifest_name(shard: int) -> str:
    return f"part-{shard:05d}.json"


def _read_shard(folder: _ArchiveFolder, shard: int) -> Iterator[dict]:
    with folder.open(_shard_manifest_name(shard)) as stream:
        files = json.load(stream)
    for file in files:
        if folder.size(file["name"]) != file["bytes"]:
            raise ValueError(
                f"{file['name']} is missing, or not of the size that its manifest states"
            )
        count = 0
        with folder.open(file["name"]) as stream:
            for count, record in enumerate(read_page_records(stream), 1):
                yield record
        if count != file["records"]:
            raise ValueError(
                f"{file['name']} holds {count} pages, not {file['records']}"
            )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), PORTION_ROWS):
            yield from batch.slice(start, PORTION_ROWS).to_pylist()


def _to_record_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += record["payload_bytes"] or 0
        if len(buffer) >= PORTION_ROWS or buffered_bytes >= PORTION_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
