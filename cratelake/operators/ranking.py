"""Running totals, row numbers, lag values and pagination within groups of any size.

A window sorts a whole group in one task. Groups too large for that are range-partitioned instead:
each range is summed independently, then offset by the totals of the preceding ranges.
Ordering is ascending with nulls first, and the sort key must be unique within each group.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratelake.operators.skew import transform_by_group_size
from cratelake.session import get_parallelism
from cratelake.workspace import materialize


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    If ``keys`` is empty, the whole table is treated as one group.
    """
    window_totals = partial(
        _with_window_totals, keys=keys, order=order, weight=F.lit(1)
    )
    range_totals = partial(running_totals, keys=keys, order=order, weight=F.lit(1))
    totals = (
        transform_by_group_size(rows, keys, window_totals, range_totals)
        if keys
        else range_totals(rows)
    )
    return totals.withColumnsRenamed(
        {"running_total": "position", "group_total": "group_size"}
    )


def with_previous_value(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column
) -> DataFrame:
    """Add the preceding row's ``value`` as ``previous``, which is null for a group's first row."""

    def lag_with_window(groups_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order)
        return groups_df.withColumn("previous", F.lag(value).over(window))

    def lag_with_self_join(groups_df: DataFrame) -> DataFrame:
        numbered_df = running_totals(groups_df, keys, order, F.lit(1)).withColumn(
            "_group", _group(keys)
        )
        next_row_number = (F.col("running_total") + 1).alias("running_total")
        shifted_df = numbered_df.select(
            "_group", next_row_number, value.alias("previous")
        )
        joined_df = numbered_df.join(shifted_df, ["_group", "running_total"], "left")
        return joined_df.select(*groups_df.columns, "previous")

    return transform_by_group_size(rows, keys, lag_with_window, lag_with_self_join)


def paginate(
    rows: DataFrame, keys: Sequence[str], value_col: str, page_size: int
) -> DataFrame:
    """Paginate each group's sorted distinct values into ``page``, ``values`` and ``group_size``."""
    if page_size < 1:
        raise ValueError(f"A page holds at least one value, not {page_size}.")
    numbered_df = with_row_number(
        rows.select(*keys, value_col).distinct(), keys, [value_col]
    )
    page = F.ceil(F.col("position") / page_size).cast("int")
    return numbered_df.groupBy(*keys, page.alias("page")).agg(
        F.sort_array(F.collect_list(value_col)).alias("values"),
        F.max("group_size").alias("group_size"),
    )


def running_totals(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], weight: Column
) -> DataFrame:
    """Add the ``running_total`` of ``weight`` up to each row, and its ``group_total``."""
    num_partitions = get_parallelism(rows.sparkSession)
    partitioned_df = rows.repartitionByRange(num_partitions, *keys, *order)
    # Spark resamples range boundaries on every evaluation, so materialize once for both consumers.
    ranges_df = materialize(
        partitioned_df.withColumn("_range", F.spark_partition_id()), "ranges"
    )
    ranges_df = ranges_df.withColumn("_group", _group(keys))

    # Only the first and last group in a range can span other ranges, which limits the broadcast
    # offsets to two rows per range.
    group_subtotal = F.struct("_group", "_weight")
    boundary_totals = (
        ranges_df.groupBy("_range", "_group")
        .agg(F.sum(weight).alias("_weight"))
        .groupBy("_range")
        .agg(F.array(F.min(group_subtotal), F.max(group_subtotal)).alias("_ends"))
        .select("_range", F.inline(F.array_distinct("_ends")))
    )
    offsets = _with_window_totals(
        boundary_totals, ["_group"], ["_range"], F.col("_weight")
    ).select(
        "_range",
        "_group",
        (F.col("running_total") - F.col("_weight")).alias("_before"),
        (F.col("group_total") - F.col("_weight")).alias("_elsewhere"),
    )

    repartitioned_df = ranges_df.repartitionById(num_partitions, "_range")
    local_totals = _with_window_totals(
        repartitioned_df, ["_range", *keys], order, weight
    )
    return local_totals.join(F.broadcast(offsets), ["_range", "_group"], "left").select(
        *rows.columns,
        (F.col("running_total") + F.zeroifnull("_before")).alias("running_total"),
        (F.col("group_total") + F.zeroifnull("_elsewhere")).alias("group_total"),
    )


def _group(keys: Sequence[str]) -> Column:
    """Combine the keys into a single null-safe join key."""
    return F.struct(*keys) if keys else F.lit(0)


def _with_window_totals(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], weight: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "running_total": F.sum(weight).over(running_window),
            "group_total": F.sum(weight).over(full_window),
        }
    )
