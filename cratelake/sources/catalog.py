"""External tables, which are registered in the catalog but whose files it does not manage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cratelake.functions.names import quoted
from cratelake.sources.arguments import (
    Options,
    normalize_format,
    merge_options,
    normalize_partition_columns,
    require_text,
)
from cratelake.sources.readers import READ_DEFAULTS
from cratelake.sources.writers import (
    WRITE_DEFAULTS,
    ROUND_TRIP_READ_OPTIONS,
    build_writer,
    logged_write,
)

# CSV needs a marker to distinguish null from an empty string. This is the usual one in catalogs.
NULL_MARKERS: dict[str, Options] = {"csv": {"nullValue": r"\N"}}


def publish_table(
    df: DataFrame,
    path: str,
    table_name: str,
    partition_by: str | Sequence[str] | None = None,
    file_format: str = "parquet",
    mode: str = "overwrite",
    options: Options | None = None,
) -> None:
    """Write ``df`` to ``path`` and register it as ``table_name``. Partition columns come last."""
    require_text(table_name, "table name")
    table_options = _build_table_options(file_format, options)
    writer = build_writer(df, path, file_format, mode, table_options, partition_by)
    with logged_write(f"{table_name} at {path}", file_format, mode):
        writer.saveAsTable(table_name, path=path)


def register_table(
    spark: SparkSession,
    path: str,
    table_name: str,
    schema: StructType,
    partition_by: str | Sequence[str] | None = None,
    file_format: str = "parquet",
    options: Options | None = None,
) -> None:
    """Register an external table over files written by this library or described by ``options``."""
    sql_params = {
        "name": require_text(table_name, "table name"),
        "path": require_text(path, "path"),
    }
    partition_columns = ", ".join(
        map(quoted, normalize_partition_columns(partition_by))
    )
    ddl_clauses = f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
    if table_options := _build_table_options(file_format, options):
        sql_params |= {
            f"option{index}": str(table_options[key])
            for index, key in enumerate(table_options)
        }
        options_sql = ", ".join(
            f"{quoted(key)} :option{index}" for index, key in enumerate(table_options)
        )
        ddl_clauses = f"OPTIONS ({options_sql}) {ddl_clauses}"
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({schema.toDDL()}) "
        f"USING {quoted(normalize_format(file_format))} {ddl_clauses} LOCATION :path",
        sql_params,
    )
    if partition_columns:
        spark.catalog.recoverPartitions(table_name)


def unregister_table(spark: SparkSession, table_name: str) -> None:
    """Drop an external table from the catalog without deleting its files."""
    if (
        spark.catalog.getTable(require_text(table_name, "table name")).tableType
        != "EXTERNAL"
    ):
        raise ValueError(
            f"{table_name} is not an external table: dropping it would delete its files."
        )
    spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": table_name})


def _build_table_options(file_format: str, options: Options | None) -> Options:
    """Merge read and write options, because the catalog stores a single set for both."""
    format_name = normalize_format(file_format)
    defaults = (READ_DEFAULTS, WRITE_DEFAULTS, ROUND_TRIP_READ_OPTIONS, NULL_MARKERS)
    return merge_options(
        *(by_format.get(format_name) for by_format in defaults), options
    )
