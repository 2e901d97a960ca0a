"""Salted equi-joins for skewed join keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and
only on the preserved side of an outer join. That excludes joins with an aggregate or with duplicate
keys on both sides. These joins sample the keys first and salt each hot key across several tasks;
all other keys are joined normally. They never force a broadcast, but Spark can still broadcast a
side that it has measured to be small.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from types import EllipsisType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratelake.operators.skew import HotKeys, hot_keys, with_salt_bucket_count


def balanced_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Compute ``left.join(right, keys, how)``, salting hot keys on either side.

    ``how`` is ``inner``, ``left`` or ``right``. The output has the join keys first, then the other
    left and right columns. Null keys never match, and duplicate keys yield a row per matching pair.
    """
    if how == "right":
        non_key_columns = [
            name for name in left.columns + right.columns if name not in keys
        ]
        return balanced_join(right, left, keys, "left").select(*keys, *non_key_columns)
    if how not in ("inner", "left"):
        raise ValueError(f"Join as inner, left or right, not {how!r}.")
    return _salted_join(left, right, keys, how, *hot_keys([left, right], keys))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | EllipsisType = ...,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a ``lookup`` table with one or a few rows per key.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Pass ``hot`` to skip key sampling when
    ``rows`` is expensive to compute; it affects only partition balance, never the result.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"Look up as inner, left, semi or anti, not {how!r}.")
    if hot is ...:
        [hot] = hot_keys([rows], keys)
    return _salted_join(rows, lookup, keys, how, hot, hot_right=None)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_left: HotKeys,
    hot_right: HotKeys,
) -> DataFrame:
    join_keys = list(keys)
    if hot_left is not None:
        left, right = _salt_and_replicate(left, right, keys, hot_left, "_left_slice")
        join_keys.append("_left_slice")
    if hot_right is not None:
        right, left = _salt_and_replicate(right, left, keys, hot_right, "_right_slice")
        right = right.withColumn("_matched", F.lit(True))
        join_keys.append("_right_slice")
    joined = left.join(right, join_keys, how)
    if hot_right is not None and how == "left":
        # A key that is hot on the right has matches, so a replica in an empty salt bucket is not an
        # unmatched row. Null keys are the exception: they never match, so keep their first replica.
        has_null_key = reduce(or_, map(F.isnull, keys))
        unmatched = (F.col("_right_slices") == 1) | (
            has_null_key & (F.col("_right_slice") == 0)
        )
        joined = joined.filter(F.col("_matched").isNotNull() | unmatched)
    return joined.drop(
        "_left_slice", "_left_slices", "_right_slice", "_right_slices", "_matched"
    )


def _salt_and_replicate(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot: DataFrame,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt each row of ``skewed`` and replicate each row of ``other`` to all its key's buckets.

    The salt is a hash of the row's content and input partition id. It does not depend on randomness
    or row order, so task retries are deterministic. The partition id spreads identical rows.
    """
    count_col = f"{salt_col}s"
    hashable = [
        column for column, data_type in skewed.dtypes if "map<" not in data_type
    ]
    hashed = skewed.withColumn(salt_col, F.hash(F.spark_partition_id(), *hashable))
    hashed, other = (
        with_salt_bucket_count(df, keys, hot, count_col) for df in (hashed, other)
    )
    return (
        hashed.withColumn(salt_col, F.pmod(salt_col, count_col)).drop(count_col),
        other.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))
        ),
    )
