"""Bronze layer: ingest raw JSON into typed tables without filtering or transforming records.

Values that do not match their column's type become null. A file that is not a JSON object or an
array of objects becomes one all-null row; :mod:`cratelake.quality.landed_json` detects such files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cratelake.operators.profiles import count_non_nulls
from cratelake.plans.lake import LAYER_SCHEMAS, Lake
from cratelake.sources.archive import restore_files
from cratelake.sources.tables import load, resolve_output_folder
from cratelake.workspace import new_folder_path

DATASETS = tuple(LAYER_SCHEMAS["bronze"])


def run_bronze(
    spark: SparkSession, lake: Lake, names: Sequence[str] = DATASETS
) -> None:
    """Overwrite the bronze tables from the raw folders, stopping at the first failure."""
    lake.write_layer(
        spark, "bronze", names, lambda name: lake.table("raw", name).read(spark)
    )


def create_lake_from_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    names: Sequence[str] = DATASETS,
) -> Lake:
    """Create a lake and restore its raw folders from the ``json_files`` archive in ``data_dir``."""
    landing_dir = new_folder_path(spark, "landing")
    folders = {name: f"{landing_dir}/{name}" for name in names}
    locations = {f"raw.{name}": folder for name, folder in folders.items()}
    lake = Lake(resolve_output_folder(spark, output, "lake"), locations)
    restore_files(load(spark, data_dir, "json_files"), folders, "json")
    return lake


def bronze_layer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest all three JSON datasets and report the non-null count of each bronze column."""
    lake = create_lake_from_archive(spark, data_dir, output)
    run_bronze(spark, lake)
    return count_non_nulls(lake.read_layer(spark, "bronze"))


def bronze_clients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the client documents. Unparseable dates become null."""
    return _ingest_dataset(spark, data_dir, output, "clients")


def bronze_addresses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the address documents. Coordinates remain strings until the silver layer."""
    return _ingest_dataset(spark, data_dir, output, "addresses")


def bronze_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the product documents with their nested packages."""
    return _ingest_dataset(spark, data_dir, output, "products")


def _ingest_dataset(
    spark: SparkSession, data_dir: str, output: str | None, name: str
) -> DataFrame:
    lake = create_lake_from_archive(spark, data_dir, output, [name])
    run_bronze(spark, lake, [name])
    return lake.table("bronze", name).read(spark)
