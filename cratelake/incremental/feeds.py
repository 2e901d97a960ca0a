"""Select the latest feed record per key, regardless of arrival order or redelivery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratelake.operators.grouping import last_per_key
from cratelake.operators.rows import drop_null_keys
from cratelake.sources import folders
from cratelake.sources.buckets import BucketedTable
from cratelake.workspace import materialize

# Null timestamps and dates sort first.
SENDING_ORDER = ["sent_at", "seq"]
VERSION_ORDER = ["updated_at", "seq"]


def get_last_sent_records(feed: DataFrame, key: str) -> DataFrame:
    """Return the most recently sent record for each non-null key."""
    return last_per_key(drop_null_keys(feed, [key]), [key], SENDING_ORDER)


def last_updated(client_feed: DataFrame) -> DataFrame:
    """Return the latest version of each client, which is not necessarily the last one sent."""
    key = ["client_id"]
    return last_per_key(drop_null_keys(client_feed, key), key, VERSION_ORDER)


def drop_stale_records(latest: DataFrame, clients: DataFrame) -> DataFrame:
    """Drop records from ``latest`` for which ``clients`` already has a newer version."""
    existing_versions = clients.groupBy("client_id").agg(
        F.max("updated_at").alias("known_at")
    )
    return (
        latest.join(existing_versions, "client_id", "left")
        .filter(F.col("known_at").isNull() | (F.col("updated_at") >= F.col("known_at")))
        .drop("known_at")
    )


class FeedBatch:
    """A batch of feed records, deduplicated against the changes from previously merged batches.

    The target table does not retain deleted keys or row versions. Tracking them in a state table
    allows batches of any size and order without an old record overwriting a newer one.
    ``changes`` holds the new records that are the latest for their key, and is empty on replay.
    """

    def __init__(
        self, feed: DataFrame, key: str, order: Sequence[str], table: BucketedTable
    ):
        spark = feed.sparkSession
        state_path = f"{table.path}/_records_by_{key}"
        self._memory = BucketedTable(state_path, feed.schema, [key], table.buckets)
        records = drop_null_keys(feed, [key]).withColumn("is_known", F.lit(False))
        if table.exists(spark) and folders.exists(spark, state_path):
            state_rows = self._memory.read(spark, self._memory.buckets_of(records))
            existing = state_rows.join(records.select(key).distinct(), key, "semi")
            # As the last column, is_known breaks ties so a stored record outranks its duplicate.
            records = records.unionByName(existing.withColumn("is_known", F.lit(True)))
        latest = last_per_key(records, [key], order)
        self.changes = materialize(
            latest.filter(~F.col("is_known")).drop("is_known"), "changes"
        )

    def history(self) -> DataFrame:
        """Return the changes from this batch and all previous batches."""
        spark = self.changes.sparkSession
        has_state = folders.exists(spark, self._memory.path)
        return (
            self.changes.union(self._memory.read(spark)) if has_state else self.changes
        )

    def remember(self) -> None:
        """Commit the changes to the state table.

        Call this after writing them to the target. Until then, a rerun will reapply them.
        """
        self._memory.append(self.changes)
