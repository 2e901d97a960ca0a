"""Incremental updates to the address tables from the change feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratelake.functions.times import utc_day
from cratelake.incremental.feeds import (
    SENDING_ORDER,
    VERSION_ORDER,
    FeedBatch,
    get_last_sent_records,
    last_updated,
    drop_stale_records,
)
from cratelake.operators.joins import lookup_join
from cratelake.operators.merging import apply_changes
from cratelake.plans.gold import client_addresses
from cratelake.plans.silver import active_clients
from cratelake.schemas import (
    ADDRESS_FEED,
    DATE,
    GOLD_CLIENT_ADDRESSES,
    INT,
    build_struct,
)
from cratelake.sources import folders
from cratelake.sources.buckets import NUM_BUCKETS, BucketedTable
from cratelake.sources.tables import Table, load, resolve_output_folder
from cratelake.views import with_numeric_position
from cratelake.workspace import materialize

DAILY_ADDRESSES_SCHEMA = build_struct(ADDRESS_FEED, load_number=INT, sent_day=DATE)


def get_affected_addresses(
    bronze: DataFrame, address_batch: FeedBatch, client_ids: DataFrame
) -> DataFrame:
    """Return the current rows for addresses that changed or ever belonged to the given clients.

    Only rows from the feed have a ``seq``. Each supersedes all other rows with its address ID.
    """
    key = ["address_id"]
    history = address_batch.history()
    bronze_rows = lookup_join(bronze, client_ids, ["client_id"], "semi")
    feed_rows = lookup_join(history, client_ids, ["client_id"], "semi")
    address_ids = (
        bronze_rows.select(*key)
        .union(feed_rows.select(*key))
        .union(address_batch.changes.select(*key))
        .distinct()
    )
    latest = get_last_sent_records(history.join(address_ids, key, "semi"), "address_id")
    base_rows = bronze_rows.withColumn("seq", F.lit(None).cast("bigint"))
    return apply_changes(base_rows, [latest.select(*key)], inserts=latest)


def get_current_clients(
    bronze: DataFrame, client_batch: FeedBatch, client_ids: DataFrame
) -> DataFrame:
    """Return the rows for the given clients with all feed records to date applied."""
    bronze_rows = lookup_join(bronze, client_ids, ["client_id"], "semi")
    latest = last_updated(client_batch.history().join(client_ids, "client_id", "semi"))
    changes = drop_stale_records(latest, bronze_rows)
    return apply_changes(bronze_rows, [changes.select("client_id")], inserts=changes)


def build_client_addresses(
    clients: DataFrame,
    addresses: DataFrame,
    client_changes: DataFrame,
    address_changes: DataFrame,
) -> DataFrame:
    """Build the full gold table from bronze and the latest feed record per client and address."""
    client_updates = drop_stale_records(client_changes, clients)
    current_clients = apply_changes(
        clients, [client_updates.select("client_id")], inserts=client_updates
    )
    current_addresses = apply_changes(
        addresses, [address_changes.select("address_id")], inserts=address_changes
    )
    active = materialize(active_clients(current_clients), "owners")
    return client_addresses(active, with_numeric_position(current_addresses))


def merge_client_addresses(
    table: BucketedTable,
    clients: DataFrame,
    addresses: DataFrame,
    client_batch: FeedBatch,
    address_batch: FeedBatch,
) -> None:
    """Update the stored gold table to match a full rebuild, joining only the affected rows.

    ``clients`` and ``addresses`` are the bronze tables. Both are scanned for affected rows, but
    neither is shuffled when the change set is small.
    """
    changed_client_ids = client_batch.changes.select("client_id")
    affected = with_numeric_position(
        get_affected_addresses(addresses, address_batch, changed_client_ids)
    )
    affected = materialize(affected, "affected")
    if affected_buckets := table.buckets_of(affected):
        current_clients = get_current_clients(
            clients, client_batch, affected.select("client_id").distinct()
        )
        updated_rows = client_addresses(
            materialize(active_clients(current_clients), "owners"), affected
        )
        delete_keys = [
            changed_client_ids,
            affected.filter(F.isnotnull("seq")).select("address_id"),
        ]
        existing = table.read(clients.sparkSession, affected_buckets)
        table.replace_buckets(
            apply_changes(existing, delete_keys, inserts=updated_rows), affected_buckets
        )


def daily_address_table(path: str) -> Table:
    """Return the address table partitioned by UTC send date, falling back to arrival date."""
    return Table(path, DAILY_ADDRESSES_SCHEMA, partition_by="sent_day")


def append_new_records(table: Table, records: DataFrame, load_number: int) -> None:
    """Append records not already in a :func:`daily_address_table`, without rewriting any files.

    Reads only the affected partitions. The append is idempotent, so a partial load can be retried.
    """
    spark = records.sparkSession
    sent_day = utc_day(F.coalesce("sent_at", "arrived_at"))
    incoming = records.withColumns(
        {"load_number": F.lit(load_number), "sent_day": sent_day}
    )
    new_records = incoming.dropDuplicates(["seq"])
    if folders.exists(spark, table.path):
        partition_dates = incoming.agg(F.collect_set("sent_day")).first()[0]
        existing = table.read(spark).filter(F.col("sent_day").isin(partition_dates))
        new_records = new_records.join(existing.select("seq"), "seq", "anti")
    table.write(new_records, mode="append")


def gold_client_addresses_incremental(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Merge both feeds into gold client addresses, bootstrapping from bronze on the first run."""
    folder = resolve_output_folder(spark, output, "client-addresses")
    table = BucketedTable(
        folder, GOLD_CLIENT_ADDRESSES, ["address_id"], buckets
    ).opened(spark)
    clients, addresses, client_feed, address_feed = (
        load(spark, data_dir, name)
        for name in ("raw_clients", "raw_addresses", "client_feed", "address_feed")
    )
    client_batch = FeedBatch(client_feed, "client_id", VERSION_ORDER, table)
    address_batch = FeedBatch(address_feed, "address_id", SENDING_ORDER, table)
    pending_batches = [
        batch for batch in (client_batch, address_batch) if not batch.changes.isEmpty()
    ]
    if not table.exists(spark):
        table.create(
            build_client_addresses(
                clients, addresses, client_batch.changes, address_batch.changes
            )
        )
    elif pending_batches:
        merge_client_addresses(table, clients, addresses, client_batch, address_batch)
    for batch in pending_batches:
        batch.remember()
    return table.read(spark)


def address_partition_reload(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = "2025-01-15T00:00:00Z",
) -> DataFrame:
    """Load the address feed before and after a cutoff and report which partitions were reloaded."""
    table = daily_address_table(resolve_output_folder(spark, output, "daily-addresses"))
    feed = load(spark, data_dir, "address_feed")
    before_cutoff = F.col("arrived_at") < F.lit(cutoff).cast("timestamp")
    append_new_records(table, feed.filter(before_cutoff), load_number=1)
    append_new_records(table, feed.filter(~before_cutoff), load_number=2)
    return (
        table.read(spark)
        .groupBy("sent_day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("load_number") == 1).alias("first_load_count"),
            F.count_distinct("address_id").alias("address_count"),
            F.bool_or(F.col("load_number") > 1).alias("reloaded"),
        )
    )
