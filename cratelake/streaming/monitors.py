"""Running counts for monitoring the feeds.

Each batch writes partial counts, which are summed on read. Windows never close, so late records
are always counted and the most recent hours are visible immediately.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cratelake.functions.times import utc_hour
from cratelake.operators.rows import drop_null_keys
from cratelake.schemas import (
    BIGINT,
    ENVELOPE,
    INT,
    PACKAGE_KEY,
    TEXT,
    TIMESTAMP,
    build_struct,
)
from cratelake.sources.tables import load, resolve_output_folder
from cratelake.streaming.batch_log import BatchLog
from cratelake.streaming.replay import DEFAULT_NUM_DELIVERIES, replay_feeds
from cratelake.streaming.runner import (
    deduplicate_feed,
    start_foreach_batch,
    table_folder,
)
from cratelake.views import (
    LATE_ARRIVAL_THRESHOLD,
    arrived_within,
    has_position,
    package_struct_array,
    explode_packages,
)
from cratelake.workspace import materialize

ACTIVITY_COUNTS_SCHEMA = build_struct(
    record_count=BIGINT, late_count=BIGINT, unlocated_count=BIGINT
)
ADDRESS_ACTIVITY_SCHEMA = build_struct(
    build_struct(window_start=TIMESTAMP, state=TEXT), ACTIVITY_COUNTS_SCHEMA
)

NEW_PACKAGES_SCHEMA = build_struct(
    package_id=TEXT,
    subpackage_id=INT,
    first_seen_at=TIMESTAMP,
    last_seen_at=TIMESTAMP,
    record_count=BIGINT,
)


def start_address_activity(
    feed: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Count total, late and unlocated address records by state and UTC hour of ``sent_at``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _activity_log(root).append(_aggregate_activity(batch_df), batch_id)

    records = drop_null_keys(feed, ["sent_at"]).select(
        "seq",
        "arrived_at",
        utc_hour(F.col("sent_at")).alias("window_start"),
        "state",
        F.lit(1).alias("record_count"),
        (~arrived_within(LATE_ARRIVAL_THRESHOLD)).cast("int").alias("late_count"),
        (~has_position()).cast("int").alias("unlocated_count"),
    )
    return start_foreach_batch(deduplicate_feed(records), process_batch, root, interval)


def read_address_activity(spark: SparkSession, root: str) -> DataFrame:
    """Read the running counts, one row per hour and state."""
    return _activity_log(root).read(spark)


def start_new_packages(
    feed: DataFrame, inventory: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Track first and last arrival times and record counts for packages not in ``inventory``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        observations = batch_df.select(
            F.inline("packages"),
            F.col("arrived_at").alias("first_seen_at"),
            F.col("arrived_at").alias("last_seen_at"),
            F.lit(1).alias("record_count"),
        )
        # Pre-aggregate to one row per package so that frequent packages cannot skew the join.
        package_stats = _aggregate_package_observations(
            drop_null_keys(observations, PACKAGE_KEY)
        )
        _package_log(root).append(
            package_stats.join(inventory, PACKAGE_KEY, "anti"), batch_id
        )

    packages = F.array_distinct(package_struct_array(PACKAGE_KEY)).alias("packages")
    records = deduplicate_feed(feed.select("seq", "arrived_at", packages))
    return start_foreach_batch(records, process_batch, root, interval)


def read_new_packages(spark: SparkSession, root: str) -> DataFrame:
    """Read the new packages detected so far, one row per package."""
    return _package_log(root).read(spark)


def stream_address_activity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Monitor the address stream by hour and state for volume, lateness and missing positions."""
    root = resolve_output_folder(spark, output, "address-activity")
    feed = load(spark, data_dir, "address_feed").select(
        *ENVELOPE.names, "state", "lat", "lon"
    )
    replay_feeds([feed], root, start_address_activity, deliveries)
    return read_address_activity(spark, root)


def stream_new_packages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Monitor the product stream for packages that are not yet in the inventory."""
    root = resolve_output_folder(spark, output, "new-packages")
    known_packages = explode_packages(
        load(spark, data_dir, "raw_products"), PACKAGE_KEY
    ).select(*PACKAGE_KEY)
    inventory = materialize(known_packages.distinct(), "known-packages")
    feed = load(spark, data_dir, "product_feed").select("seq", "arrived_at", "packages")
    replay_feeds(
        [feed], root, partial(start_new_packages, inventory=inventory), deliveries
    )
    return read_new_packages(spark, root)


def _aggregate_activity(counts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ACTIVITY_COUNTS_SCHEMA.names]
    return counts.groupBy("window_start", "state").agg(*sums)


def _aggregate_package_observations(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*PACKAGE_KEY).agg(
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.sum("record_count").alias("record_count"),
    )


def _activity_log(root: str) -> BatchLog:
    return BatchLog(
        table_folder(root), ADDRESS_ACTIVITY_SCHEMA, combine=_aggregate_activity
    )


def _package_log(root: str) -> BatchLog:
    return BatchLog(
        table_folder(root), NEW_PACKAGES_SCHEMA, combine=_aggregate_package_observations
    )
