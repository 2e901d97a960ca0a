"""Replay stored feeds through a streaming job, for example to run a backfill."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cratelake.sources import folders
from cratelake.workspace import materialize

DEFAULT_NUM_DELIVERIES = 3

RECORD_KEY = ["seq", "arrived_at"]


def replay_feeds(
    feeds: Sequence[DataFrame],
    root: str,
    start_job: Callable[..., StreamingQuery],
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
    in_order: bool = False,
) -> str:
    """Copy undelivered records to a job's landing folders, one arrival-time period at a time.

    ``start_job`` is called after each delivery with one stream per feed and a root folder. It
    resumes from its checkpoint, processes the available data and stops. A replay can be rerun on
    the same root after an interruption or when the feeds have new records.

    A job that requires records ``in_order`` evicts old state. If any undelivered record predates
    the latest delivered one, all records are reprocessed from scratch in a subfolder. Returns the
    root folder that contains the result.
    """
    spark = feeds[0].sparkSession
    rerun_id = next(folders.iter_complete_folder_numbers(spark, root, "rerun"), 0)
    run_root = (
        folders.numbered_folder_path(root, "rerun", rerun_id) if rerun_id else root
    )
    landing_folders = [
        _LandingFolder(f"{run_root}/inbox-{index}", feed)
        for index, feed in enumerate(feeds)
    ]
    if in_order and any(folder.lacks_earlier_records() for folder in landing_folders):
        existing_rerun_ids = folders.list_folder_numbers(spark, root, "rerun")
        run_root = folders.numbered_folder_path(
            root, "rerun", max(existing_rerun_ids, default=0) + 1
        )
        replay_feeds(
            [folder.all_records() for folder in landing_folders],
            run_root,
            start_job,
            num_deliveries,
        )
        folders.mark_complete(spark, run_root)
        return run_root
    for period_filter in build_period_filters(
        [folder.lacking for folder in landing_folders], "arrived_at", num_deliveries
    ):
        start_job(
            *(folder.deliver(period_filter) for folder in landing_folders),
            root=run_root,
        ).awaitTermination()
    return run_root


def build_period_filters(
    dfs: Sequence[DataFrame], time_column: str, num_periods: int
) -> list[Column]:
    """Build filters that split the overall ``time_column`` range into equal, ordered periods."""
    if num_periods < 1:
        raise ValueError(f"A replay needs at least one delivery, not {num_periods}.")
    timestamps = reduce(DataFrame.union, (df.select(time_column) for df in dfs))
    min_max_exprs = [
        F.zeroifnull(F.unix_micros(agg_func(time_column)))
        for agg_func in (F.min, F.max)
    ]
    min_micros, max_micros = timestamps.agg(*min_max_exprs).first()
    boundaries = (
        F.timestamp_micros(
            F.lit(min_micros + (max_micros + 1 - min_micros) * step // num_periods)
        )
        for step in range(num_periods + 1)
    )
    return [
        (F.col(time_column) >= start) & (F.col(time_column) < end)
        for start, end in pairwise(boundaries)
    ]


class _LandingFolder:
    """A stream source folder of numbered deliveries. ``lacking`` holds the undelivered records."""

    def __init__(self, path: str, feed: DataFrame) -> None:
        self._spark, self._path = feed.sparkSession, path
        delivery_ids = list(
            folders.iter_complete_folder_numbers(self._spark, path, "delivery")
        )
        self._numbers = count(max(delivery_ids, default=-1) + 1)
        self._delivered, self.lacking = None, feed
        if delivery_ids:
            paths = [
                folders.numbered_folder_path(path, "delivery", delivery_id)
                for delivery_id in delivery_ids
            ]
            self._delivered = self._spark.read.schema(feed.schema).parquet(*paths)
            undelivered = feed.join(
                self._delivered.select(*RECORD_KEY), RECORD_KEY, "anti"
            ).select(*feed.columns)
            self.lacking = materialize(undelivered, "undelivered")

    def lacks_earlier_records(self) -> bool:
        if self._delivered is None:
            return False
        [latest_arrival_micros] = self._delivered.agg(
            F.unix_micros(F.max("arrived_at"))
        ).first()
        return not self.lacking.filter(
            F.unix_micros("arrived_at") < latest_arrival_micros
        ).isEmpty()

    def all_records(self) -> DataFrame:
        return (
            self.lacking
            if self._delivered is None
            else self._delivered.union(self.lacking)
        )

    def deliver(self, period_filter: Column) -> DataFrame:
        """Write a period's undelivered records and return a stream over the landing folder.

        Overwrites any incomplete delivery.
        """
        delivery_path = folders.numbered_folder_path(
            self._path, "delivery", next(self._numbers)
        )
        self.lacking.filter(period_filter).write.parquet(
            delivery_path, mode="overwrite"
        )
        folders.mark_complete(self._spark, delivery_path)
        reader = self._spark.readStream.schema(self.lacking.schema)
        return reader.parquet(self._path, recursiveFileLookup=True)
