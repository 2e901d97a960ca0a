"""Exact medians and percentiles for groups of any size.

Spark's exact percentile holds all of a group's values in one task's memory. This module does that
only for groups known to be small. For large groups, it counts each distinct value, computes a
distributed running total of the counts in value order, and selects the values at the target ranks.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratelake.operators.ranking import running_totals
from cratelake.operators.skew import transform_by_group_size


class Quantile(NamedTuple):
    """A quantile, defined as the mean of a column's values at ranks derived from the value count."""

    column: str
    ranks: Callable[[Column], list[Column]]


def median(column: str) -> Quantile:
    """Define the median: the middle value, or the mean of the two middle values."""
    return Quantile(
        column,
        lambda count: [_integer_divide(count + 1, 2), _integer_divide(count + 2, 2)],
    )


def percentile(column: str, percent: int) -> Quantile:
    """Define a nearest-rank percentile: the smallest value >= ``percent`` percent of the values."""
    if not 0 < percent <= 100:
        raise ValueError(
            f"A percentile lies above 0 and at most at 100, not at {percent}."
        )
    return Quantile(column, lambda count: [_integer_divide(count * percent + 99, 100)])


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group with its keys, any extra ``aggregates`` and the named ``quantiles``.

    Quantiles are doubles. They ignore nulls, and are null for a group with no non-null values.
    """

    def aggregate_small_groups(groups_df: DataFrame) -> DataFrame:
        array_cols = {
            column: f"_sorted_{column}" for column in _get_quantile_columns(quantiles)
        }
        sorted_arrays = [
            F.sort_array(F.collect_list(F.col(column).cast("double"))).alias(name)
            for column, name in array_cols.items()
        ]
        quantile_cols = {
            name: _quantile_from_sorted_array(array_cols[q.column], q)
            for name, q in quantiles.items()
        }
        summary = groups_df.groupBy(*keys).agg(*aggregates, *sorted_arrays)
        return summary.withColumns(quantile_cols).drop(*array_cols.values())

    def aggregate_large_groups(groups_df: DataFrame) -> DataFrame:
        # Wrap the keys in a struct to make the join null-safe.
        keyed_df = groups_df.withColumn("_key", F.struct(*keys))
        summary = _ranked_quantiles(keyed_df, quantiles)
        if aggregates:
            summary = keyed_df.groupBy("_key").agg(*aggregates).join(summary, "_key")
        return summary.select("_key.*", *summary.columns[1:])

    return transform_by_group_size(
        df, keys, aggregate_small_groups, aggregate_large_groups
    )


def _quantile_from_sorted_array(array_col: str, quantile: Quantile) -> Column:
    ranks = quantile.ranks(F.size(array_col).cast("bigint"))
    return _mean([F.get(array_col, (rank - 1).cast("int")) for rank in ranks])


def _ranked_quantiles(df: DataFrame, quantiles: Mapping[str, Quantile]) -> DataFrame:
    columns = _get_quantile_columns(quantiles)
    values = F.array(*(F.col(column).cast("double") for column in columns))
    value_counts = (
        df.select("_key", F.posexplode(values).alias("column", "value"))
        .groupBy("_key", "column", "value")
        .agg(F.count("value").alias("count"))
    )
    ranked_df = running_totals(
        value_counts, ["_key", "column"], ["value"], F.col("count")
    )
    last_rank = F.col("running_total")
    first_rank = last_rank - F.col("count") + 1

    def compute_quantile(quantile: Quantile) -> Column:
        value = F.when(
            F.col("column") == columns.index(quantile.column), F.col("value")
        )
        ranks = quantile.ranks(F.col("group_total"))
        return _mean(
            [
                F.max(F.when(rank.between(first_rank, last_rank), value))
                for rank in ranks
            ]
        )

    quantile_cols = [
        compute_quantile(quantile).alias(name) for name, quantile in quantiles.items()
    ]
    return ranked_df.groupBy("_key").agg(*quantile_cols)


def _get_quantile_columns(quantiles: Mapping[str, Quantile]) -> list[str]:
    return sorted({quantile.column for quantile in quantiles.values()})


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _mean(values: list[Column]) -> Column:
    return sum(values[1:], values[0]) / len(values)
