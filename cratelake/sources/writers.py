"""File writers for any format and Spark save mode."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import ArrayType, MapType, StructType

from cratelake.errors import summarize_error
from cratelake.sources import folders
from cratelake.sources.arguments import (
    Options,
    normalize_format,
    merge_options,
    normalize_partition_columns,
    require_format,
    require_text,
)

logger = logging.getLogger(__name__)

# Match the dialect that the CSV reader expects. Spark's defaults would drop the header, escape with
# backslashes and trim every value.
WRITE_DEFAULTS: dict[str, Options] = {
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}

# Read options that are safe to assume for files written here, but not for external files.
ROUND_TRIP_READ_OPTIONS: dict[str, Options] = {
    "csv": {"lineSep": "\n", "dateFormat": "yyyy-MM-dd"},
    "json": {"multiLine": False, "dateFormat": "yyyy-MM-dd"},
}


def write_files(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    mode: str = "overwrite",
    options: Options | None = None,
    partition_by: str | Sequence[str] | None = None,
) -> None:
    """Write ``df`` to a folder. JSON is written as one record per line.

    If the folder exists, ``overwrite`` replaces it, ``append`` adds to it, ``ignore`` skips the
    write and ``error`` fails. Write failures are logged and re-raised.
    """
    writer = build_writer(df, path, file_format, mode, options, partition_by)
    with logged_write(path, file_format, mode):
        writer.save(path)


def build_writer(
    df: DataFrame,
    path: str,
    file_format: str,
    mode: str,
    options: Options | None,
    partition_by: str | Sequence[str] | None,
) -> DataFrameWriter:
    """Validate the arguments and configure a writer, with ``options`` overriding the defaults."""
    require_text(path, "path")
    fmt = normalize_format(file_format)
    partition_columns = normalize_partition_columns(partition_by)
    require_format(df.sparkSession, fmt)
    if fmt == "csv":
        _require_flat_schema(df.schema)
    if mode.lower() == "overwrite":
        require_safe_overwrite(df, path)
    if partition_columns:
        # Rebalance to write one file per small partition and split large partitions across tasks.
        df = df.hint("rebalance", *partition_columns)
    writer = df.write.format(fmt).mode(mode)
    writer = writer.options(
        **merge_options(
            WRITE_DEFAULTS.get(fmt), ROUND_TRIP_READ_OPTIONS.get(fmt), options
        )
    )
    return writer.partitionBy(*partition_columns) if partition_columns else writer


def require_safe_overwrite(df: DataFrame, path: str) -> None:
    """Raise if ``path`` overlaps a source of ``df``, which Spark would delete before reading."""
    spark = df.sparkSession
    if folders.exists(spark, path):
        target = folders.to_absolute_uri(spark, path)
        for source in _iter_source_paths(df):
            if folders.is_within_folder(source, target) or folders.is_within_folder(
                target, source
            ):
                raise ValueError(
                    f"Cannot overwrite {path}, because the new rows are read from it."
                )


@contextmanager
def logged_write(target: str, file_format: str, mode: str) -> Iterator[None]:
    """Log the success or failure of the enclosed write."""
    try:
        yield
    except Exception as error:
        logger.error(
            "Writing %s (%s, %s) failed: %s",
            target,
            file_format,
            mode,
            summarize_error(error),
        )
        raise
    logger.info("Wrote %s (%s, %s)", target, file_format, mode)


def _iter_source_paths(df: DataFrame) -> Iterator[str]:
    """Yield the root paths of the scans in the query plan, without enumerating their files."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName() == "HiveTableRelation":
            yield folders.to_absolute_uri(
                df.sparkSession, leaf.tableMeta().location().toString()
            )
        elif leaf.nodeName() == "LogicalRelation":
            if leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
                yield from leaf.relation().location().rootPaths().mkString("\0").split(
                    "\0"
                )


def _require_flat_schema(schema: StructType) -> None:
    complex_types = (ArrayType, MapType, StructType)
    nested = [
        field.name for field in schema if isinstance(field.dataType, complex_types)
    ]
    if nested:
        raise ValueError(
            f"CSV cannot hold nested columns: flatten or drop {', '.join(nested)}."
        )
