"""Deduplicate and collect rows per key, with results that do not depend on partitioning.

Deduplication uses aggregates rather than windows: partial aggregation keeps one candidate per key
in each task before the shuffle, so a hot key costs no more than any other. Null keys form a group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return the first row per key by ``order``, then by the other columns; nulls sort first."""
    return _extreme_per_key(df, keys, order, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return the last row per key by ``order``, then by the other columns; nulls sort first."""
    return _extreme_per_key(df, keys, order, F.max)


def sortable_row(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Column:
    """Pack the non-key columns into a struct that sorts by ``order``, then by the other columns."""
    return F.struct(
        *order, *(name for name in df.columns if name not in {*keys, *order})
    )


def collect_in_order(value: str, order: str) -> Column:
    """Collect a group's non-null values into an array sorted by ``order``, keeping duplicates.

    The array is built in one task, so use this only for inherently bounded groups, such as the
    elements of one record. For unbounded groups, use :func:`cratelake.operators.ranking.paginate`.
    """
    entry = F.struct(F.col(order).alias("order"), F.col(value).alias("value"))
    return F.sort_array(F.collect_list(F.when(F.col(value).isNotNull(), entry)))[
        "value"
    ]


def rollup_level(columns: Sequence[str]) -> Column:
    """Count the rollup columns a row is grouped by, to distinguish subtotals from null values."""
    return (len(columns) - sum(F.grouping(name) for name in columns)).cast("int")


def _extreme_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    deduplicated = df.groupBy(*keys).agg(
        agg_func(sortable_row(df, keys, order)).alias("_picked")
    )
    return deduplicated.select(*keys, "_picked.*").select(*df.columns)
