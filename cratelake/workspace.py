"""Working folders on the cluster's shared storage.

Intermediate results are written under ``spark.checkpoint.dir`` so that they survive executor loss.
The DataFrames that jobs return read from these folders, so this module never deletes them.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cratelake-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage without creating it."""
    return f"{get_shared_root(spark)}/cratelake/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and return a DataFrame that reads it back.

    This truncates the lineage and fixes non-deterministic values. The Parquet copy also gives
    downstream steps column pruning and accurate size statistics for join planning.
    """
    spark = df.sparkSession
    path = new_folder_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
