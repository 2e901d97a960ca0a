"""Helpers for starting streaming queries.

Each streaming job stores its table and checkpoint under one root folder, and resumes from that
checkpoint when restarted on the same root. With a trigger ``interval`` such as "1 minute" it runs
until stopped; without one it processes all available input and terminates.
"""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cratelake.session import get_parallelism

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"

# Keep state on executor disks instead of the heap, checkpoint only each batch's changes,
# and use a single state store for both sides of a join.
ROCKSDB_STATE_SETTINGS = {
    STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

_query_start_lock = threading.Lock()


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Drop redelivered records regardless of delay. State grows by two values per record.

    If duplicates only arrive within a known delay, set a watermark on ``arrived_at`` before
    starting the job. State older than the watermark is then evicted, and older records are dropped.
    """
    return feed.dropDuplicates(["seq", "arrived_at"])


def table_folder(root: str) -> str:
    return f"{root}/table"


def start_append_stream(
    df: DataFrame, root: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to the job's Parquet table with exactly-once semantics."""
    writer = df.writeStream.format("parquet").option("path", table_folder(root))
    return _start(df.sparkSession, writer, root, interval)


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    root: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its id. A failure may replay a batch."""
    return _start(
        df.sparkSession, df.writeStream.foreachBatch(process_batch), root, interval
    )


def _start(
    spark: SparkSession, writer: DataStreamWriter, root: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    defaults = {
        "spark.sql.shuffle.partitions": str(get_parallelism(spark)),
        # No output here waits for a watermark, so no-data micro-batches are unnecessary.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    if spark.conf.get(STATE_PROVIDER, None) is None:
        defaults |= ROCKSDB_STATE_SETTINGS
    # A query copies the session config when it starts.
    with _query_start_lock, _session_defaults(spark, defaults):
        return (
            writer.option("checkpointLocation", f"{root}/progress")
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
