"""Column profiling for tables of any schema. Each profile scans its table once."""

from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    FractionalType,
    StructType,
)

from cratelake.functions.names import all_columns, quoted
from cratelake.schemas import TEXT

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Path from a column to a nested value: struct field names, with None for array elements.
FieldPath = tuple[str | None, ...]


def count_non_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and non-null count for each top-level column of each table."""

    def count_table(name: str, df: DataFrame) -> DataFrame:
        counts = F.array(*(F.count(quoted(column)) for column in df.columns))
        counts_by_column = F.map_from_arrays(F.lit(df.columns), counts)
        return (
            df.agg(F.count("*").alias("row_count"), counts_by_column.alias("filled"))
            .select(
                "row_count", F.explode("filled").alias("column_name", "filled_count")
            )
            .select(
                F.lit(name).alias("table_name"),
                "column_name",
                "row_count",
                "filled_count",
            )
        )

    return reduce(
        DataFrame.union, (count_table(name, df) for name, df in tables.items())
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return null, blank and exact distinct counts and max string length per scalar column."""
    fields = [field for field in df.schema if isinstance(field.dataType, AtomicType)]
    # Adding zero normalizes -0.0 to 0.0 before the cast to string.
    scalar_df = df.select(*(quoted(field.name) for field in fields)).withColumns(
        {
            field.name: F.col(quoted(field.name)) + 0
            for field in fields
            if isinstance(field.dataType, FractionalType)
        }
    )
    value, count = F.col("value"), F.col("count")
    text = F.when(
        F.lit([field.dataType == TEXT for field in fields])[F.col("position")], value
    )
    return (
        _unpivot_columns(scalar_df)
        .groupBy("position", "value")
        .agg(F.sum(count).alias("count"))
        .groupBy(_column_name(scalar_df))
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count).otherwise(0)).alias("null_count"),
            F.sum(F.when(F.trim(text) == "", count).otherwise(0)).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(text)).alias("max_length"),
        )
    )


def infer_text_column_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each string column, and its numeric range.

    This is stricter than Spark's schema inference, which parses ``12d`` as a number and ``2024-1``
    as a timestamp, and it computes the ranges in the same pass.
    """
    text, number = F.col("value"), F.col("number")
    is_integer = text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()
    is_date = text.rlike(DATE_PATTERN) & text.try_cast("date").isNotNull()
    non_empty_count = F.count_if(text != "")
    all_numeric = F.count(number) == non_empty_count
    inferred_type = (
        F.when(non_empty_count == 0, "string")
        .when(F.count_if(is_integer) == non_empty_count, "integer")
        .when(all_numeric, "number")
        .when(F.count_if(is_date) == non_empty_count, "date")
        .otherwise("string")
    )
    return (
        _unpivot_columns(df)
        .withColumn(
            "number", F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
        )
        .groupBy(_column_name(df), "position")
        .agg(
            inferred_type.alias("kind"),
            non_empty_count.alias("filled_count"),
            F.when(all_numeric, F.min(number)).alias("min_value"),
            F.when(all_numeric, F.max(number)).alias("max_value"),
        )
    )


def profile_leaf_fields(df: DataFrame) -> DataFrame:
    """Return the path, data type and non-empty value count of each leaf field, at any depth."""
    leaf_profiles = []
    for field, column in zip(df.schema, all_columns(df)):
        for field_path, leaf_type in _iter_leaf_fields(field.dataType):
            path = field.name + "".join(
                "[]" if part is None else f".{part}" for part in field_path
            )
            values = _extract_path_values(column, field_path)
            non_empty_values = F.array_compact(
                F.array_remove(values, "") if leaf_type == TEXT else values
            )
            # Spark infers an element type even for arrays that are always empty.
            is_present = (
                F.sum(F.size(values)) > 0 if path.endswith("[]") else F.lit(True)
            )
            profile_cols = (
                F.lit(path),
                F.lit(leaf_type.simpleString()),
                F.sum(F.size(non_empty_values)),
            )
            leaf_profiles.append(F.struct(*profile_cols, is_present))
    report_schema = "array<struct<path string, data_type string, filled_count bigint, occurs boolean>>"
    summary = df.agg(
        F.count("*"), F.array(*leaf_profiles).cast(report_schema).alias("leaves")
    )
    return summary.select(F.inline("leaves")).filter("occurs").drop("occurs")


def _unpivot_columns(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell: column ``position``, string ``value`` and a ``count`` of 1.

    This lets one aggregation handle any number of columns. Each column also gets a null placeholder
    with a count of 0, so the columns of an empty table still appear in reports.
    """
    values = F.array(*(column.cast(TEXT) for column in all_columns(df))).cast(
        "array<string>"
    )
    placeholders = df.sparkSession.range(
        0, len(df.columns), numPartitions=1
    ).selectExpr("int(id) AS position", "string(NULL) AS value", "0 AS count")
    return placeholders.union(df.select(F.posexplode(values), F.lit(1)))


def _column_name(df: DataFrame) -> Column:
    return (
        F.lit(df.columns).cast("array<string>")[F.col("position")].alias("column_name")
    )


def _iter_leaf_fields(
    data_type: DataType, field_path: FieldPath = ()
) -> Iterator[tuple[FieldPath, DataType]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_leaf_fields(field.dataType, (*field_path, field.name))
    elif isinstance(data_type, ArrayType):
        yield from _iter_leaf_fields(data_type.elementType, (*field_path, None))
    else:
        yield field_path, data_type


def _extract_path_values(column: Column, field_path: FieldPath) -> Column:
    """Extract all of a row's values at ``field_path`` as one flat array."""
    values = F.array(column)
    for part in field_path:
        values = (
            F.flatten(F.array_compact(values))
            if part is None
            else values.getField(part)
        )
    return values
