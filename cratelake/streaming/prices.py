"""Event-time price change detection on an out-of-order stream.

Changes are written as soon as they are detected. When a late observation falls between two stored
ones, the one after it is re-evaluated. Output does not wait for a watermark, so the last changes
are emitted even if the stream goes idle. To order new observations, the job keeps the last day of
observations in state, plus one older price per product and currency.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cratelake.functions.times import to_microseconds
from cratelake.functions.units import is_positive
from cratelake.operators.grouping import last_per_key
from cratelake.operators.joins import lookup_join
from cratelake.operators.ranking import with_previous_value
from cratelake.operators.rows import drop_null_keys
from cratelake.schemas import (
    BIGINT,
    ENVELOPE,
    FLOAT,
    INT,
    TEXT,
    TIMESTAMP,
    build_struct,
)
from cratelake.sources.tables import load, resolve_output_folder
from cratelake.streaming.batch_log import COMPACTION_INTERVAL_BATCHES, BatchLog
from cratelake.streaming.replay import DEFAULT_NUM_DELIVERIES, replay_feeds
from cratelake.streaming.runner import start_foreach_batch, table_folder
from cratelake.views import MAX_DELAY, arrived_within
from cratelake.workspace import materialize

SERIES_KEY = ["id", "currency"]
EVENT_ORDER = ["sent_at", "seq"]

OBSERVATIONS_SCHEMA = build_struct(ENVELOPE, id=BIGINT, currency=TEXT, price=FLOAT)
PRICE_CHANGES_SCHEMA = build_struct(
    seq=BIGINT,
    id=BIGINT,
    currency=TEXT,
    sent_at=TIMESTAMP,
    old_price=FLOAT,
    new_price=FLOAT,
)
CHANGE_LOG_SCHEMA = build_struct(PRICE_CHANGES_SCHEMA, batch_id=BIGINT)

# Stored observations are sorted by a hash bucket of the product id, so that scans can skip
# Parquet row groups and pages that contain none of a batch's products.
NUM_STATE_BUCKETS = 4096
STATE_SCHEMA = build_struct(OBSERVATIONS_SCHEMA, bucket=INT)


class PriceTracker:
    """Maintains the price change log and the observation state under a root folder."""

    def __init__(
        self, root: str, compact_every: int = COMPACTION_INTERVAL_BATCHES
    ) -> None:
        self._known = BatchLog(
            f"{root}/observations", STATE_SCHEMA, _prune_observations, compact_every
        )
        self._changes = BatchLog(
            table_folder(root), CHANGE_LOG_SCHEMA, _get_current_changes, compact_every
        )

    def apply(self, observations: DataFrame, batch_id: int) -> None:
        """Detect a batch's price changes and re-evaluate stored rows with a new predecessor."""
        observations = observations.withColumn(
            "bucket", F.pmod(F.hash("id"), F.lit(NUM_STATE_BUCKETS))
        )
        self._known.append(observations.sortWithinPartitions("bucket"), batch_id)
        [buckets] = observations.agg(F.collect_set("bucket")).first()
        state = self._known.entries(observations.sparkSession, before=batch_id)
        candidates = state.filter(F.col("bucket").isin(buckets))
        batch_keys = observations.select(*SERIES_KEY)
        matched_state = materialize(
            lookup_join(candidates, batch_keys.distinct(), SERIES_KEY, "semi"), "prices"
        )
        series = (
            observations.withColumn("is_new", F.lit(True))
            .unionByName(matched_state.withColumn("is_new", F.lit(False)))
            .groupBy(*SERIES_KEY, *EVENT_ORDER, F.col("price").alias("new_price"))
            .agg(F.bool_and("is_new").alias("is_new"))
        )
        # Emit a re-evaluated row even if it is not a price change, to retract its earlier result.
        should_emit = F.when(F.col("is_new"), _is_price_change()).otherwise(
            F.col("previous.is_new")
        )
        comparisons = (
            with_previous_value(
                series, SERIES_KEY, EVENT_ORDER, F.struct("new_price", "is_new")
            )
            .withColumn("old_price", F.col("previous.new_price"))
            .withColumn("batch_id", F.lit(batch_id).cast(BIGINT))
        )
        self._changes.append(comparisons.filter(should_emit), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the observations whose price differs from the previous one in their series."""
        return self._changes.read(spark).drop("batch_id")


def extract_price_observations(feed: DataFrame) -> DataFrame:
    """Select product records with a valid key and price that arrived within a day of sending."""
    is_valid = is_positive(F.col("price")) & arrived_within(MAX_DELAY)
    return (
        drop_null_keys(feed, SERIES_KEY)
        .filter(is_valid)
        .select(*OBSERVATIONS_SCHEMA.names)
    )


def start_price_changes(
    feed: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Track price changes per product and currency. The feed must be in arrival order."""
    return start_foreach_batch(
        extract_price_observations(feed), PriceTracker(root).apply, root, interval
    )


def stream_price_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Detect each product's price changes in the extraction stream, in event-time order."""
    root = resolve_output_folder(spark, output, "price-changes")
    feed = load(spark, data_dir, "product_feed").select(*OBSERVATIONS_SCHEMA.names)
    result_root = replay_feeds(
        [feed], root, start_price_changes, deliveries, in_order=True
    )
    return PriceTracker(result_root).read(spark)


def _is_price_change() -> Column:
    return F.col("old_price") != F.col("new_price")


def _get_current_changes(verdicts: DataFrame) -> DataFrame:
    return last_per_key(verdicts, ["seq"], ["batch_id"]).filter(_is_price_change())


def _prune_observations(observations: DataFrame) -> DataFrame:
    """Keep observations that late data can still precede, plus the latest older one per series."""
    latest_arrival_micros = observations.agg(
        F.zeroifnull(F.unix_micros(F.max("arrived_at")))
    ).first()[0]
    is_finalized = F.unix_micros("sent_at") < latest_arrival_micros - to_microseconds(
        MAX_DELAY
    )
    latest_finalized = last_per_key(
        observations.filter(is_finalized), SERIES_KEY, EVENT_ORDER
    )
    return (
        observations.filter(~is_finalized)
        .distinct()
        .union(latest_finalized)
        .orderBy("bucket")
    )
