"""Feed timeliness metrics, which determine how long streaming jobs must wait for late data."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratelake.functions.times import utc_day
from cratelake.schemas import ENVELOPE
from cratelake.sources.tables import load
from cratelake.views import LATE_ARRIVAL_THRESHOLD, MAX_DELAY, arrived_within

FEEDS = ("client_feed", "address_feed", "product_feed")


def compute_delivery_counts(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count distinct records and delivery anomalies per feed and UTC arrival date.

    ``too_late_count`` and ``untimed_count`` count the records dropped by the event-time streams.
    """
    envelopes = (
        feed.select(F.lit(name).alias("feed"), *ENVELOPE.names)
        for name, feed in feeds.items()
    )
    records = (
        reduce(DataFrame.union, envelopes).groupBy("feed", *ENVELOPE.names).count()
    )
    return records.groupBy(
        "feed", utc_day(F.col("arrived_at")).alias("arrival_day")
    ).agg(
        F.count("*").alias("record_count"),
        F.count_if(F.col("count") > 1).alias("redelivered_count"),
        F.count_if(~arrived_within(LATE_ARRIVAL_THRESHOLD)).alias("late_count"),
        F.count_if(~arrived_within(MAX_DELAY)).alias("too_late_count"),
        F.count_if(F.isnull("sent_at")).alias("untimed_count"),
        F.count_if(F.col("sent_at") > F.col("arrived_at")).alias("clock_ahead_count"),
    )


def feed_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, late arrivals and invalid timestamps per feed and day."""
    return compute_delivery_counts(
        {name: load(spark, data_dir, name) for name in FEEDS}
    )
