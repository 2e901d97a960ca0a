"""A log-structured streaming table whose update cost scales with batch size, not table size."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import takewhile
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cratelake.sources import folders
from cratelake.sources.tables import Table

COMPACTION_INTERVAL_BATCHES = 25


@dataclass(frozen=True)
class BatchLog:
    """A merge-on-read table stored as one Parquet folder per micro-batch.

    ``combine`` reduces the entries of any number of batches, for example to the latest row or the
    sum per key, and must accept its own output as input. Every ``compact_every`` batches that
    output is written as a compacted snapshot, which later reads start from. Without ``combine``
    the table is append-only.

    Writes are idempotent: a batch that Spark retries after a failure overwrites its own folder.
    """

    path: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame] | None = None
    compact_every: int = COMPACTION_INTERVAL_BATCHES

    def append(self, entries: DataFrame, batch_id: int) -> None:
        self._store("batch", batch_id, entries)
        if self.combine and (batch_id + 1) % self.compact_every == 0:
            spark = entries.sparkSession
            paths = [
                *self._paths(spark, before=batch_id),
                self._folder("batch", batch_id),
            ]
            self._store("through", batch_id, self.combine(self._read(spark, paths)))

    def entries(self, spark: SparkSession, before: float = inf) -> DataFrame:
        """Read the entries for batch ids less than ``before``, without applying ``combine``."""
        return self._read(spark, self._paths(spark, before))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table's current rows."""
        entries = self.entries(spark)
        return (
            self.combine(entries).select(*self.schema.names)
            if self.combine
            else entries
        )

    def superseded(self, spark: SparkSession) -> list[str]:
        """List the folders no longer needed for reads or batch retries, for retention cleanup."""
        compaction_ids = list(
            folders.iter_complete_folder_numbers(spark, self.path, "through")
        )
        min_retained_id = compaction_ids[1] if len(compaction_ids) > 1 else -1
        return [
            self._folder(prefix, batch_id)
            for prefix in ("batch", "through")
            for batch_id in folders.list_folder_numbers(spark, self.path, prefix)
            if batch_id < min_retained_id
        ]

    def _paths(self, spark: SparkSession, before: float) -> list[str]:
        """List the latest compacted folder and later batch folders, skipping incomplete writes."""

        def iter_ids_descending(prefix: str) -> Iterator[int]:
            batch_ids = folders.iter_complete_folder_numbers(spark, self.path, prefix)
            return (batch_id for batch_id in batch_ids if batch_id < before)

        compaction_id = next(iter_ids_descending("through"), -1)
        uncompacted_ids = takewhile(
            lambda batch_id: batch_id > compaction_id, iter_ids_descending("batch")
        )
        paths = [self._folder("batch", batch_id) for batch_id in uncompacted_ids]
        return (
            paths
            if compaction_id < 0
            else [*paths, self._folder("through", compaction_id)]
        )

    def _folder(self, prefix: str, batch_id: int) -> str:
        return folders.numbered_folder_path(self.path, prefix, batch_id)

    def _read(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        if not paths:
            return spark.range(0).select().to(self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def _store(self, prefix: str, batch_id: int, df: DataFrame) -> None:
        Table(self._folder(prefix, batch_id), self.schema).write(df)
        folders.mark_complete(df.sparkSession, self._folder(prefix, batch_id))
