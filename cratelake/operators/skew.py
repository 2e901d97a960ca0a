"""Data skew detection: find hot keys that have too many rows for one task.

Hot keys show up reliably in a small random sample, so only the sample is counted: under 0.1% of
the rows are shuffled, regardless of key cardinality. The detected keys affect only how work is
distributed, never the results.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratelake.operators.rows import create_literal_df
from cratelake.session import get_parallelism
from cratelake.workspace import materialize

# Session config for the row count above which a key is considered hot.
HOT_KEY_ROWS_SETTING = "spark.cratelake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Expected samples for a key at the threshold. A key twice that size is missed 1 time in 100,000.
SAMPLES_AT_THRESHOLD = 32

# Maximum number of hot keys to inline in the query plan, and to broadcast from a materialized
# table. Larger sets use a regular join.
MAX_INLINE_KEYS = 200
MAX_BROADCAST_KEYS = 2_000_000

# Buckets are hash-partitioned, so several small ones per task balance better than one large one.
SALT_BUCKETS_PER_TASK = 4

# Each hot key's hash and salt bucket count, or None if there are no hot keys.
HotKeys = DataFrame | None

Transform = Callable[[DataFrame], DataFrame]


def hot_keys(
    tables: Sequence[DataFrame], keys: Sequence[str] | None = None
) -> list[HotKeys]:
    """Detect each table's hot keys in one scan of ``keys``, which defaults to all its columns."""
    spark = tables[0].sparkSession
    threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    sample_rate = min(SAMPLES_AT_THRESHOLD / threshold, 1.0)
    samples = [
        df.select(F.lit(index), F.xxhash64(*(keys or df.columns))).sample(
            sample_rate, seed=index
        )
        for index, df in enumerate(tables)
    ]
    sample_counts = (
        reduce(DataFrame.union, samples)
        .toDF("table", "key")
        .groupBy("table", "key")
        .count()
    )
    required_tasks = F.ceil(F.col("count") / (sample_rate * threshold))
    num_buckets = SALT_BUCKETS_PER_TASK * F.least(
        required_tasks, F.lit(get_parallelism(spark))
    ).cast("int")
    hot_keys_df = sample_counts.filter(required_tasks > 1).select(
        "table", "key", num_buckets.alias("slices")
    )

    hot_key_rows = hot_keys_df.take(MAX_INLINE_KEYS + 1)
    if not hot_key_rows:
        return [None] * len(tables)
    if len(hot_key_rows) <= MAX_INLINE_KEYS:
        hot_keys_df = create_literal_df(
            spark, hot_key_rows, "table int, key bigint, slices int"
        )
        hot_key_counts = Counter(row.table for row in hot_key_rows)
    else:
        hot_keys_df = materialize(hot_keys_df, "hot-keys")
        hot_key_counts = Counter(dict(hot_keys_df.groupBy("table").count().collect()))

    def get_table_hot_keys(index: int) -> DataFrame:
        table_keys = hot_keys_df.filter(F.col("table") == index).drop("table")
        return (
            F.broadcast(table_keys)
            if hot_key_counts[index] <= MAX_BROADCAST_KEYS
            else table_keys
        )

    return [
        get_table_hot_keys(index) if hot_key_counts[index] else None
        for index in range(len(tables))
    ]


def with_salt_bucket_count(
    df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame, output_col: str
) -> DataFrame:
    """Add the number of salt buckets for each row's key, which is 1 unless the key is hot."""
    joined_df = df.join(
        hot_keys_df.toDF("_hot_key", output_col),
        F.xxhash64(*keys) == F.col("_hot_key"),
        "left",
    )
    return joined_df.drop("_hot_key").withColumn(
        output_col, F.coalesce(output_col, F.lit(1))
    )


def transform_by_group_size(
    df: DataFrame, keys: Sequence[str], small: Transform, large: Transform
) -> DataFrame:
    """Apply ``small`` to groups that fit in one task and ``large`` to the rest.

    The two transforms must be logically equivalent.
    """
    [hot_keys_df] = hot_keys([df], keys)
    if hot_keys_df is None:
        return small(df)
    tagged_df = with_salt_bucket_count(df, keys, hot_keys_df, "_slices")
    is_hot = F.col("_slices") > 1
    small_df, large_df = (
        tagged_df.filter(condition).drop("_slices") for condition in (~is_hot, is_hot)
    )
    return small(small_df).union(large(large_df))
