"""Jobs that publish silver tables to the session catalog for SQL access."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from cratelake.plans.silver import active_clients
from cratelake.schemas import CLIENTS
from cratelake.sources.catalog import publish_table, register_table, unregister_table
from cratelake.sources.tables import load, resolve_output_folder
from cratelake.views import with_numeric_position


def catalog_table_sink(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Publish active clients as an external table and show that dropping it preserves its files.

    The table is dropped and re-registered at the same location, as in a catalog migration.
    """
    path = resolve_output_folder(spark, output, "clients")
    name = _resolve_table_name(table_name, "silver_clients")
    publish_table(active_clients(load(spark, data_dir, "raw_clients")), path, name)
    unregister_table(spark, name)
    register_table(spark, path, name, CLIENTS)
    return spark.table(name)


def partitioned_table_sink(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Publish silver addresses partitioned by country and state to enable partition pruning."""
    path = resolve_output_folder(spark, output, "addresses")
    name = _resolve_table_name(table_name, "silver_addresses")
    addresses = with_numeric_position(load(spark, data_dir, "raw_addresses"))
    publish_table(addresses, path, name, partition_by=["country", "state"])
    return spark.table(name)


def partitioned_sink(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Publish all clients partitioned by status, for follow-up on those excluded from silver."""
    path = resolve_output_folder(spark, output, "clients")
    name = _resolve_table_name(table_name, "clients_by_status")
    publish_table(
        load(spark, data_dir, "raw_clients"), path, name, partition_by="status"
    )
    return spark.table(name)


def _resolve_table_name(table_name: str | None, prefix: str) -> str:
    """Return ``table_name`` if given, or a unique name to avoid overwriting an existing table."""
    return f"{prefix}_{uuid.uuid4().hex}" if table_name is None else table_name
