"""Incremental updates to the client tables from the client feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from cratelake.incremental.feeds import VERSION_ORDER, FeedBatch, drop_stale_records
from cratelake.operators.grouping import last_per_key
from cratelake.operators.merging import apply_changes
from cratelake.operators.rows import drop_null_keys
from cratelake.plans.silver import active_clients
from cratelake.schemas import BIGINT, CLIENTS, DATE, INT, TEXT, build_struct
from cratelake.sources.buckets import NUM_BUCKETS, BucketedTable
from cratelake.sources.tables import Table, load, resolve_output_folder

# last_seq is the sequence number of the source feed record, or null for rows from bronze.
MERGED_CLIENTS_SCHEMA = build_struct(CLIENTS, last_seq=BIGINT)

STATUS_HISTORY_SCHEMA = build_struct(
    client_id=TEXT,
    version=INT,
    status=TEXT,
    valid_from=DATE,
    valid_to=DATE,
    is_current=BooleanType(),
)


def merge_clients(silver: DataFrame, bronze: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge the ``latest`` feed record for each changed client into the silver clients.

    The record replaces all of the client's rows, or deletes them if the client is not active.
    Staleness is checked against bronze because silver does not retain inactive versions.
    """
    changes = drop_stale_records(latest, bronze).withColumnRenamed("seq", "last_seq")
    return apply_changes(
        silver, [changes.select("client_id")], inserts=active_clients(changes)
    )


def build_status_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each client's status, with contiguous validity periods.

    ``valid_to`` is exclusive, and null for the current period. The feed is first deduplicated to
    the last record per client and day, so window size is bounded by days rather than record count.
    """
    daily_key = ["client_id", "updated_at"]
    daily = last_per_key(
        drop_null_keys(feed, daily_key).select(*daily_key, "seq", "status"),
        daily_key,
        ["seq"],
    )
    client_window = Window.partitionBy("client_id").orderBy("updated_at")
    same_status = F.lag("status").over(client_window).eqNullSafe(F.col("status"))
    is_unchanged = same_status & (F.row_number().over(client_window) > 1)
    return (
        daily.withColumn("continues", is_unchanged)
        .filter(~F.col("continues"))
        .select(
            "client_id",
            F.row_number().over(client_window).alias("version"),
            "status",
            F.col("updated_at").alias("valid_from"),
            F.lead("updated_at").over(client_window).alias("valid_to"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def silver_clients_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Merge the client feed into the silver clients, bootstrapping from bronze on the first run."""
    folder = resolve_output_folder(spark, output, "clients")
    table = BucketedTable(folder, MERGED_CLIENTS_SCHEMA, ["client_id"], buckets).opened(
        spark
    )
    bronze = load(spark, data_dir, "raw_clients")
    batch = FeedBatch(
        load(spark, data_dir, "client_feed"), "client_id", VERSION_ORDER, table
    )
    if not table.exists(spark):
        silver = active_clients(bronze).to(MERGED_CLIENTS_SCHEMA)
        table.create(merge_clients(silver, bronze, batch.changes))
        batch.remember()
    elif affected_buckets := table.buckets_of(batch.changes):
        existing = table.read(spark, affected_buckets)
        bronze_rows = bronze.filter(table.bucket().isin(affected_buckets))
        table.replace_buckets(
            merge_clients(existing, bronze_rows, batch.changes), affected_buckets
        )
        batch.remember()
    return table.read(spark)


def client_status_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each client's status history, which the current-state tables do not retain."""
    table = Table(
        resolve_output_folder(spark, output, "status-history"), STATUS_HISTORY_SCHEMA
    )
    return table.replace(build_status_history(load(spark, data_dir, "client_feed")))
