"""Argument validation shared by readers and writers. It runs before any file I/O."""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from cratelake.errors import FormatUnavailableError, summarize_error

Options = Mapping[str, str | int | bool]

BUILT_IN_FORMATS = frozenset({"csv", "json", "orc", "parquet"})


def require_text(value: object, label: str) -> str:
    """Validate that ``value`` is a non-blank string and return it."""
    if not isinstance(value, str) or not value.strip():
        raise ValueError(f"The {label} must be non-empty text, not {value!r}.")
    return value


def normalize_format(file_format: str) -> str:
    """Validate and lowercase a format name, so that callers can pass it in any case."""
    return require_text(file_format, "format").lower()


def merge_options(*option_sets: Options | None) -> Options:
    """Merge options, with later values taking precedence. Keys are case-insensitive, as in Spark."""
    return {
        key.lower(): value
        for options in option_sets
        for key, value in (options or {}).items()
    }


def normalize_partition_columns(partition_by: str | Sequence[str] | None) -> list[str]:
    """Normalize ``None``, a column name or a sequence of column names to a list."""
    if partition_by is None:
        return []
    columns = [partition_by] if isinstance(partition_by, str) else partition_by
    if not isinstance(columns, (list, tuple)):
        raise ValueError(
            f"Partition by a column name or a list of them, not {partition_by!r}."
        )
    return [require_text(column, "partition column") for column in columns]


def require_format(spark: SparkSession, file_format: str) -> None:
    """Raise if the session has no connector for the format. There is no fallback format."""
    format_name = normalize_format(file_format)
    if format_name in BUILT_IN_FORMATS:
        return
    try:
        spark.read.format(format_name).load()
    except Exception as error:
        # This probe also fails for an installed connector, but only because the path is missing.
        if "DATA_SOURCE_NOT_FOUND" in summarize_error(error):
            raise FormatUnavailableError(
                f"The format {format_name!r} is not available: add its connector to the Spark session "
                f"or choose one of {', '.join(sorted(BUILT_IN_FORMATS))}."
            ) from None
