"""Build sign-ups by joining the separate inserts of a customer, an address and the link between them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarn.errors import LakeError
from tarn.functions.rows import all_not_null
from tarn.functions.time import to_epoch_seconds
from tarn.operators.change_log import filter_table_changes
from tarn.session import defaults
from tarn.spec import TableSpec
from tarn.storage.paths import Location
from tarn.streaming.deliveries import deduplicate_changes
from tarn.streaming.progress import StreamCheckpoint
from tarn.tables import ADDRESS, CUSTOMER, CUSTOMER_ADDRESS

# The customer and the address must be committed at most this long before or after their link.
JOIN_TOLERANCE = timedelta(hours=1)
# With this bucket size, all inserts within a link's join tolerance fall into two time buckets.
TIME_BUCKET_SIZE = 2 * JOIN_TOLERANCE
# Number of tasks that share the links of one id and time bucket. Each customer or address insert is replicated per salt.
NUM_SALTS = 8

# State management dominates this stream's cost. These settings don't affect results, and deployment config overrides them.
ROCKSDB_SETTINGS = {
    # A join task opens and commits one state store instead of four. A resumed query keeps its original format.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # Tracking the state row count for progress metrics costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each state store would otherwise preallocate megabytes of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def complete_signups(
    log: DataFrame, salts: int = NUM_SALTS, replicate_links: bool = True
) -> DataFrame:
    """Return one row for each link insert with a matching customer insert and address insert.

    Accepts a streaming or batch DataFrame. A stream cannot predict which ids will become hot keys, so the links of
    every id are salted across `salts` tasks. The number of salts does not affect the result.

    One side of each join is replicated into both time buckets within the join tolerance. `replicate_links` selects the
    link side, which needs less state because the other side is already replicated per salt. The result is the same.
    """
    signups_df = _prepare_inserts(log, CUSTOMER_ADDRESS, "link").withColumn(
        "_salt", F.pmod(F.hash("link_change_id"), salts)
    )
    for spec in (CUSTOMER, ADDRESS):
        signups_df = _join_entity_inserts(
            signups_df,
            _prepare_inserts(log, spec, spec.name),
            spec,
            salts,
            replicate_links,
        )
    return signups_df.select(
        "link_change_id",
        "customer_change_id",
        "address_change_id",
        "customerid",
        "addressid",
        "addresstypeid",
        "territoryid",
        "stateprovinceid",
        F.greatest("link_at", "customer_at", "address_at").alias("completed_at"),
    )


def start(
    log: DataFrame, output: str, progress: StreamCheckpoint, salts: int = NUM_SALTS
) -> StreamingQuery:
    """Append each sign-up to a Parquet directory as soon as all three of its inserts have arrived.

    The checkpointed state layout depends on `salts` and on which join side is replicated across time buckets,
    so restarts reuse both settings from the first run.
    """
    checkpoint_dir = Location(log.sparkSession, progress.checkpoint)
    if not (checkpoint_dir / "salts").exists():
        if (checkpoint_dir / "offsets").exists():
            raise LakeError(
                f"the state in {checkpoint_dir} is laid out differently; start anew with other folders"
            )
        checkpoint_dir.create_file("salts", str(salts))
        checkpoint_dir.create_file("copy_links", "")
    signups_df = complete_signups(
        log,
        int((checkpoint_dir / "salts").read_text()),
        (checkpoint_dir / "copy_links").exists(),
    )
    provider = log.sparkSession.conf.get("spark.sql.streaming.stateStore.providerClass")
    with defaults(
        log.sparkSession,
        ROCKSDB_SETTINGS if provider.endswith("RocksDBStateStoreProvider") else {},
    ):
        return progress.start(
            signups_df.writeStream.format("parquet").option("path", output)
        )


def _prepare_inserts(log: DataFrame, spec: TableSpec, prefix: str) -> DataFrame:
    inserts_df = filter_table_changes(log, spec, "insert").filter(
        all_not_null(spec.keys)
    )
    time_bucket = _floor_to_time_bucket(F.col("committed_at")).alias("_slot")
    bucketed_df = inserts_df.select(
        "change_id", "committed_at", time_bucket, *spec.keys, spec.partition
    )
    column_renames = {
        "change_id": f"{prefix}_change_id",
        "committed_at": f"{prefix}_at",
    }
    return deduplicate_changes(bucketed_df).withColumnsRenamed(column_renames)


def _join_entity_inserts(
    links_df: DataFrame,
    inserts_df: DataFrame,
    spec: TableSpec,
    salts: int,
    replicate_links: bool,
) -> DataFrame:
    """Join on id, time bucket and salt, so that a link is compared only with its id's inserts that are close in time."""
    inserted_at = F.col(f"{spec.name}_at")
    linked_at = F.col("link_at")
    if replicate_links:
        links_df = _explode_time_buckets(links_df, linked_at)
    else:
        inserts_df = _explode_time_buckets(inserts_df, inserted_at)
    inserts_df = inserts_df.withColumn("_salt", F.explode(F.lit(list(range(salts)))))
    joined_df = links_df.join(inserts_df, [*spec.keys, "_slot", "_salt"])
    return joined_df.filter(F.abs(inserted_at - linked_at) <= F.lit(JOIN_TOLERANCE))


def _explode_time_buckets(df: DataFrame, timestamp: Column) -> DataFrame:
    """Replicate each row into every time bucket (`_slot`) within `JOIN_TOLERANCE` of `timestamp`."""
    buckets = F.array(
        _floor_to_time_bucket(timestamp - F.lit(JOIN_TOLERANCE)),
        _floor_to_time_bucket(timestamp + F.lit(JOIN_TOLERANCE)),
    )
    return df.withColumn("_slot", F.explode(F.array_distinct(buckets)))


def _floor_to_time_bucket(timestamp: Column) -> Column:
    seconds = to_epoch_seconds(timestamp)
    return F.timestamp_seconds(
        seconds - F.pmod(seconds, F.lit(int(TIME_BUCKET_SIZE.total_seconds())))
    )
