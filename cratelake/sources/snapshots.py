"""Atomic table overwrites using versioned snapshots."""

from pyspark.sql import DataFrame, SparkSession

from cratelake.errors import ReadError
from cratelake.sources import folders
from cratelake.sources.tables import Table


class SnapshotTable(Table):
    """A table that stores each version in its own folder; reads use the latest complete version.

    A plain overwrite deletes the old data first, so a failure loses it, and a job cannot read the
    table it is overwriting. Here, existing versions are never modified. Single writer only.
    """

    def exists(self, spark: SparkSession) -> bool:
        return self._current(spark) is not None

    def read(self, spark: SparkSession) -> DataFrame:
        current_version = self._current(spark)
        if current_version is None:
            raise ReadError(f"No version of {self.path} has been published.")
        return self._version(current_version).read(spark)

    def write(self, df: DataFrame, mode: str = "overwrite") -> None:
        """Publish ``df`` as the next version. It may be derived from the current version."""
        if mode != "overwrite":
            raise ValueError(
                f"A snapshot table is only ever overwritten, not written as {mode!r}."
            )
        spark = df.sparkSession
        snapshot = self._version(max(self._numbers(spark), default=0) + 1)
        snapshot.write(df, mode="error")
        folders.mark_complete(spark, snapshot.path)

    def superseded(self, spark: SparkSession) -> list[str]:
        """List the paths of older versions and failed writes that a retention policy may expire."""
        current_version = self._current(spark) or 0
        return [
            self._version(version).path
            for version in self._numbers(spark)
            if version < current_version
        ]

    def _numbers(self, spark: SparkSession) -> list[int]:
        return folders.list_folder_numbers(spark, self.path, "version")

    def _current(self, spark: SparkSession) -> int | None:
        return next(
            folders.iter_complete_folder_numbers(spark, self.path, "version"), None
        )

    def _version(self, version: int) -> Table:
        folder = folders.numbered_folder_path(self.path, "version", version)
        return Table(
            folder, self.schema, self.file_format, self.options, self.partition_by
        )
