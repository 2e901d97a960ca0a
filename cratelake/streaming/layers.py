"""Streaming bronze, silver and gold jobs that apply the same rules as their batch counterparts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cratelake.incremental.feeds import last_updated
from cratelake.operators.joins import lookup_join
from cratelake.operators.skew import hot_keys
from cratelake.plans.gold import client_addresses
from cratelake.plans.silver import active_clients
from cratelake.schemas import (
    ADDRESSES,
    BIGINT,
    CLIENTS,
    GOLD_CLIENT_ADDRESSES,
    build_struct,
)
from cratelake.sources.archive import restore_files
from cratelake.sources.readers import stream_files
from cratelake.sources.tables import Table, load, resolve_output_folder
from cratelake.streaming.batch_log import BatchLog
from cratelake.streaming.replay import (
    DEFAULT_NUM_DELIVERIES,
    build_period_filters,
    replay_feeds,
)
from cratelake.streaming.runner import (
    deduplicate_feed,
    start_append_stream,
    start_foreach_batch,
    table_folder,
)
from cratelake.views import with_numeric_position


def start_bronze_files(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    root: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest each JSON file in ``source_dir`` exactly once into the Parquet table under ``root``.

    Each row's ``file_id`` is the numeric prefix of its source file name.
    """
    documents = stream_files(spark, source_dir, "json", schema)
    file_id = F.regexp_extract("_metadata.file_name", "^-?[0-9]+", 0).try_cast(BIGINT)
    return start_append_stream(
        documents.select(file_id.alias("file_id"), "*"), root, interval
    )


def read_bronze_files(spark: SparkSession, schema: StructType, root: str) -> DataFrame:
    """Read the rows of all files ingested so far."""
    return Table(
        table_folder(root), build_struct(build_struct(file_id=BIGINT), schema)
    ).read(spark)


def start_silver_clients(
    feed: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest record for each client.

    Inactive clients are retained so that a stale record cannot reactivate them.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _client_log(root).append(last_updated(batch_df), batch_id)

    return start_foreach_batch(
        feed.select(*CLIENTS.names, "seq"), process_batch, root, interval
    )


def read_silver_clients(spark: SparkSession, root: str) -> DataFrame:
    """Read the clients whose latest record is active, with that record's sequence number."""
    return active_clients(_client_log(root).read(spark)).withColumnRenamed(
        "seq", "last_seq"
    )


def start_gold_client_addresses(
    feed: DataFrame, clients: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate address records, join them to the silver ``clients`` and append them to gold."""
    join_key = ["client_id"]
    [hot_clients] = hot_keys([clients], join_key)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Cache and count the batch so stateful deduplication runs once and the size is known. With
        # few ids in the batch, Spark can filter the clients in a scan instead of shuffling them.
        try:
            batch_df.persist().count()
            matched_clients = lookup_join(
                clients,
                batch_df.select(*join_key).distinct(),
                join_key,
                "semi",
                hot_clients,
            )
            _address_log(root).append(
                client_addresses(matched_clients, batch_df), batch_id
            )
        finally:
            batch_df.unpersist()

    records = with_numeric_position(deduplicate_feed(feed))
    return start_foreach_batch(records, process_batch, root, interval)


def read_gold_client_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Read the enriched address records from all completed batches."""
    return _address_log(root).read(spark)


def stream_bronze_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Stream the archived address files into bronze exactly once, in landing order."""
    root = resolve_output_folder(spark, output, "bronze-stream")
    landing_dir = f"{root}/inbox"
    archive = load(spark, data_dir, "json_files").filter(
        F.col("dataset") == "addresses"
    )
    for period_filter in build_period_filters([archive], "landed_at", deliveries):
        restore_files(archive.filter(period_filter), {"addresses": landing_dir}, "json")
        start_bronze_files(spark, landing_dir, ADDRESSES, root).awaitTermination()
    return read_bronze_files(spark, ADDRESSES, root)


def stream_silver_clients(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Update the active clients from the client stream, handling late and stale records."""
    root = resolve_output_folder(spark, output, "silver-stream")
    feed = load(spark, data_dir, "client_feed")
    replay_feeds([feed], root, start_silver_clients, deliveries)
    return read_silver_clients(spark, root)


def stream_gold_client_addresses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Enrich the address stream with active clients and append each record to gold exactly once."""
    root = resolve_output_folder(spark, output, "gold-stream")
    feed = load(spark, data_dir, "address_feed")
    clients = active_clients(load(spark, data_dir, "raw_clients"))
    replay_feeds(
        [feed], root, partial(start_gold_client_addresses, clients=clients), deliveries
    )
    return read_gold_client_addresses(spark, root)


def _client_log(root: str) -> BatchLog:
    return BatchLog(
        table_folder(root), build_struct(CLIENTS, seq=BIGINT), combine=last_updated
    )


def _address_log(root: str) -> BatchLog:
    return BatchLog(
        table_folder(root),
        build_struct(build_struct(seq=BIGINT), GOLD_CLIENT_ADDRESSES),
    )
