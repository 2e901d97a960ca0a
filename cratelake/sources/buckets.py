"""Parquet tables hash-partitioned by key, so that an update rewrites only the affected buckets."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cratelake.schemas import INT, build_struct
from cratelake.sources import folders
from cratelake.sources.readers import read_files
from cratelake.sources.writers import logged_write, write_files

# Use enough buckets to keep each one cheap to rewrite. The count is fixed at table creation.
NUM_BUCKETS = 8


@dataclass(frozen=True)
class BucketedTable:
    """A plain Parquet table with partitions ``bucket=0``, ``bucket=1``, etc. Single writer only."""

    path: str
    schema: StructType
    keys: Sequence[str]
    buckets: int = NUM_BUCKETS

    def __post_init__(self) -> None:
        if self.buckets < 1:
            raise ValueError(f"A table needs at least one bucket, not {self.buckets}.")

    def exists(self, spark: SparkSession) -> bool:
        return folders.is_complete(spark, self.path)

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``. The table does not exist until the write completes."""
        self._store(df, self.path, range(self.buckets))

    def opened(self, spark: SparkSession) -> "BucketedTable":
        """Finish any interrupted publish and return the table with its stored bucket count."""
        if not self.exists(spark):
            return self
        self._publish(spark)
        return replace(
            self, buckets=len(folders.list_partition_values(spark, self.path, "bucket"))
        )

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the distinct bucket IDs that the keys in ``df`` hash to."""
        return df.agg(F.collect_set(self.bucket())).first()[0]

    def read(
        self, spark: SparkSession, bucket_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read all buckets, or only ``bucket_ids`` using partition pruning."""
        df = self._with_buckets(spark, self.path)
        filtered_df = (
            df if bucket_ids is None else df.filter(F.col("bucket").isin(bucket_ids))
        )
        return filtered_df.drop("bucket")

    def append(self, df: DataFrame) -> None:
        write_files(self._placed(df), self.path, mode="append", partition_by="bucket")

    def replace_buckets(self, df: DataFrame, bucket_ids: Sequence[int]) -> None:
        """Overwrite the given buckets with ``df``, which may be derived from those buckets.

        The data is fully staged first, so a failure during the partition swap loses nothing.
        """
        self._store(df, self._staged, bucket_ids)
        self._publish(df.sparkSession)

    @property
    def _staged(self) -> str:
        return f"{self.path}/_staged"

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names, self.bucket().alias("bucket"))

    def _with_buckets(self, spark: SparkSession, path: str) -> DataFrame:
        return read_files(spark, path, "parquet", build_struct(self.schema, bucket=INT))

    def _store(self, df: DataFrame, path: str, bucket_ids: Sequence[int]) -> None:
        """Write ``df`` with a partition folder for each of ``bucket_ids``, including empty ones."""
        spark = df.sparkSession
        writer = self._placed(df).hint("rebalance", "bucket").write
        with logged_write(path, "parquet", "overwrite"):
            writer.options(partitionOverwriteMode="static").parquet(
                path, "overwrite", "bucket"
            )
        for bucket_id in set(bucket_ids) - set(
            folders.list_partition_values(spark, path, "bucket")
        ):
            folders.create_folder(spark, f"{path}/bucket={bucket_id}")
        folders.mark_complete(spark, path)

    def _publish(self, spark: SparkSession) -> None:
        publish_marker_path = f"{self._staged}/_published"
        if not folders.is_complete(spark, self._staged) or folders.is_complete(
            spark, publish_marker_path
        ):
            return
        staged_df = self._with_buckets(spark, self._staged)
        with logged_write(self.path, "parquet", "overwrite"):
            writer = staged_df.write.options(partitionOverwriteMode="dynamic")
            writer.parquet(self.path, "overwrite", "bucket")
        # Dynamic partition overwrite skips buckets that are now empty, so clear them explicitly.
        for bucket_id in folders.list_partition_values(spark, self._staged, "bucket"):
            if folders.is_empty(spark, f"{self._staged}/bucket={bucket_id}"):
                write_files(
                    spark.range(0).select().to(self.schema),
                    f"{self.path}/bucket={bucket_id}",
                )
        folders.mark_complete(spark, publish_marker_path)
