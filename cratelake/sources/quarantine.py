"""A pair of tables for rows that pass validation and rows that fail it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cratelake.schemas import TEXT, build_struct
from cratelake.sources.folders import create_folder
from cratelake.sources.tables import Table
from cratelake.sources.writers import logged_write, require_safe_overwrite


@dataclass(frozen=True)
class Quarantine:
    """An ``accepted`` and a ``quarantined`` table under one base path.

    ``schema`` describes the validated rows. Quarantined rows add a string column named by ``reason``.
    """

    path: str
    schema: StructType
    reason: str

    @property
    def accepted(self) -> Table:
        return Table(f"{self.path}/outcome=accepted", self.schema)

    @property
    def quarantined(self) -> Table:
        return Table(
            f"{self.path}/outcome=quarantined",
            build_struct(self.schema, **{self.reason: TEXT}),
        )

    def write(self, df: DataFrame) -> None:
        """Overwrite both tables; rows with a null reason are accepted.

        One partitioned write fills both, so validation runs once and each row goes to exactly one table.
        """
        require_safe_overwrite(df, self.path)
        outcome = F.when(F.col(self.reason).isNull(), "accepted").otherwise(
            "quarantined"
        )
        # Use static overwrite so that a partition with no new rows does not keep stale data.
        writer = df.withColumn("outcome", outcome).write.options(
            partitionOverwriteMode="static"
        )
        with logged_write(self.path, "parquet", "overwrite"):
            writer.parquet(self.path, mode="overwrite", partitionBy="outcome")
        # Spark writes no folder for an empty partition, but it must be readable as an empty table.
        for table in (self.accepted, self.quarantined):
            create_folder(df.sparkSession, table.path)

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Return the union of both tables; the reason is null for accepted rows."""
        accepted_df = self.accepted.read(spark)
        quarantined_df = self.quarantined.read(spark)
        return accepted_df.unionByName(quarantined_df, allowMissingColumns=True)
