"""Event-time stream-stream join of clients and addresses, retaining about a day of state."""

from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cratelake.functions.times import utc_hour
from cratelake.reports.estimates import find_frequent_values
from cratelake.schemas import BIGINT, ENVELOPE, INT, TEXT, TIMESTAMP, build_struct
from cratelake.session import get_parallelism
from cratelake.sources.snapshots import SnapshotTable
from cratelake.sources.tables import Table, load, resolve_output_folder
from cratelake.streaming.replay import DEFAULT_NUM_DELIVERIES, replay_feeds
from cratelake.streaming.runner import start_append_stream, table_folder
from cratelake.views import MAX_DELAY, arrived_within, is_active

JOIN_WINDOW = timedelta(hours=1)

# Clients with at least this share of the address records are salted across several tasks.
HOT_CLIENT_MIN_SHARE = 0.01
HOT_CLIENTS_SCHEMA = build_struct(client_id=TEXT, slices=INT)

PAIRS_SCHEMA = build_struct(
    client_seq=BIGINT,
    address_seq=BIGINT,
    client_id=TEXT,
    address_id=TEXT,
    client_sent_at=TIMESTAMP,
    address_sent_at=TIMESTAMP,
)


def join_client_address_streams(
    client_feed: DataFrame, address_feed: DataFrame, slices: Mapping[str, int]
) -> DataFrame:
    """Join each active client record to the client's addresses sent within the following hour.

    Each feed must be in arrival order. Records more than a day late are dropped.

    The join key includes the address's event hour, so records are compared only within an hourly
    bucket. ``slices`` maps each hot client to its number of salt values. Its addresses are hashed
    across those salts, and only hot clients' records are replicated, once per salt.
    """
    clients = _prepare_watermarked_feed(
        client_feed.filter(is_active()), "client", ["client_id"]
    )
    addresses = _prepare_watermarked_feed(
        address_feed, "address", ["client_id", "address_id"]
    )
    window_start = F.col("client_sent_at")
    address_sent_at = F.col("address_sent_at")
    window_end = window_start + F.lit(JOIN_WINDOW)
    clients = clients.withColumn(
        "hour", F.explode(F.array(utc_hour(window_start), utc_hour(window_end)))
    )
    salt_counts = [
        F.when(F.col("client_id") == client_id, slices[client_id])
        for client_id in slices
    ]
    num_salts = F.coalesce(*salt_counts, F.lit(1))
    clients = clients.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    addresses = addresses.withColumns(
        {
            "hour": utc_hour(address_sent_at),
            "slice": F.pmod(F.hash("address_seq"), num_salts),
        }
    )
    key_conditions = [
        clients[name] == addresses[name] for name in ("client_id", "hour", "slice")
    ]
    joined = clients.join(
        addresses,
        [
            *key_conditions,
            address_sent_at >= window_start,
            address_sent_at <= window_end,
        ],
    )
    return joined.drop(addresses["client_id"]).select(*PAIRS_SCHEMA.names)


def start_pairs(
    client_feed: DataFrame,
    address_feed: DataFrame,
    root: str,
    interval: str | None = None,
    slices: Mapping[str, int] | None = None,
) -> StreamingQuery:
    """Append each pair exactly once to the table under ``root``.

    ``slices`` must not change between restarts.
    """
    return start_append_stream(
        join_client_address_streams(client_feed, address_feed, slices or {}),
        root,
        interval,
    )


def read_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Read the client-address pairs written so far."""
    return Table(table_folder(root), PAIRS_SCHEMA).read(spark)


def stream_client_address_pairs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
    hot_share: float = HOT_CLIENT_MIN_SHARE,
    slices_per_task: int = 4,
) -> DataFrame:
    """Join active client records to their addresses sent within the following hour."""
    root = resolve_output_folder(spark, output, "pairs")
    feeds = [
        load(spark, data_dir, "client_feed").select(
            *ENVELOPE.names, "client_id", "status"
        ),
        load(spark, data_dir, "address_feed").select(
            *ENVELOPE.names, "client_id", "address_id"
        ),
    ]
    # The salt is part of the state key, so persist the first run's salt counts for later runs.
    hot_clients_table = SnapshotTable(f"{root}/hot-clients", HOT_CLIENTS_SCHEMA)
    if not hot_clients_table.exists(spark):
        hot_clients_table.write(
            _find_hot_clients(
                feeds[1], hot_share, slices_per_task * get_parallelism(spark)
            )
        )
    start_job = partial(
        start_pairs, slices=dict(hot_clients_table.read(spark).collect())
    )
    return read_pairs(
        spark, replay_feeds(feeds, root, start_job, deliveries, in_order=True)
    )


def _find_hot_clients(
    addresses: DataFrame, min_share: float, total_salts: int
) -> DataFrame:
    """Find at most 2 / ``min_share`` hot clients, each with its proportion of ``total_salts``."""
    client_keys = addresses.select(F.lit("client_id"), "client_id").toDF(
        "key_name", "key_value"
    )
    num_salts = F.ceil(
        total_salts * F.col("estimated_count") / F.col("total_count")
    ).cast("int")
    return (
        find_frequent_values(client_keys, min_share)
        .select("key_value", num_salts)
        .toDF(*HOT_CLIENTS_SCHEMA.names)
    )


def _prepare_watermarked_feed(
    feed: DataFrame, prefix: str, columns: list[str]
) -> DataFrame:
    """Watermark and deduplicate records that have a client id and arrived within ``MAX_DELAY``.

    A sender whose clock runs ahead would advance a ``sent_at`` watermark past other senders'
    records. Spark uses the minimum watermark in a query, so a second branch that emits no rows
    adds one on ``arrived_at``, capping the global watermark by the receiver's clock.
    """
    # Add a second because Spark also drops records that fall exactly on the watermark.
    delay = f"{MAX_DELAY.total_seconds() + 1:.0f} seconds"
    records = feed.filter(F.isnotnull("client_id") & arrived_within(MAX_DELAY))
    by_event_time = records.select("seq", *columns, "sent_at").withWatermark(
        "sent_at", delay
    )
    by_arrival_time = records.select("seq", *columns, "arrived_at").withWatermark(
        "arrived_at", delay
    )
    return (
        by_event_time.union(by_arrival_time.filter(F.isnull("arrived_at")))
        .dropDuplicates(["seq", "sent_at"])
        .withColumnsRenamed({"seq": f"{prefix}_seq", "sent_at": f"{prefix}_sent_at"})
    )
