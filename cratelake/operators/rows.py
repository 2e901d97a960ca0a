"""Row-level transformations for any schema. None of them triggers a shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with any null key. Unlike ``dropna``, this is pushed down to the file scan."""
    for key in keys:
        df = df.filter(F.col(key).isNotNull())
    return df


def cast_columns(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Cast columns to the given types. Invalid values become null regardless of ANSI mode."""
    return df.withColumns(
        {name: F.col(name).try_cast(dtype) for name, dtype in types.items()}
    )


def alias_paths(paths: Mapping[str, str]) -> list[Column]:
    """Return aliased columns for dotted ``paths``, for use in a ``select`` or a ``struct``.

    A null at any level of a path yields null.
    """
    return [F.col(path).alias(name) for name, path in paths.items()]


def explode_array(
    df: DataFrame, array_col: str, element_col: str, position_col: str
) -> DataFrame:
    """Replace an array with one row per element, including nulls, and its 0-based position."""
    return df.select(
        "*", F.posexplode(array_col).alias(position_col, element_col)
    ).drop(array_col)


def failed_checks(checks: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true failure conditions in order, or null if none."""
    names = F.concat_ws(",", *(F.when(failed, name) for name, failed in checks.items()))
    return F.nullif(names, F.lit(""))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame of literals, such as report labels, without a Python worker."""
    values = F.array(
        *(F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows)
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(values))
