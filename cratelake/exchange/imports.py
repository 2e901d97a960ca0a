"""File ingestion from upstream systems: several CSV dialects, JSON documents and JSON Lines."""

from pyspark.sql import DataFrame, SparkSession

from cratelake.operators.profiles import profile_leaf_fields, infer_text_column_types
from cratelake.schemas import ADDRESSES, CLIENTS, FLOAT, PRODUCTS, TEXT, build_struct
from cratelake.sources import folders
from cratelake.sources.archive import restore_dataset
from cratelake.sources.quarantine import Quarantine
from cratelake.sources.readers import (
    CORRUPT_LINE_COLUMN,
    infer_json_schema,
    read_files,
    read_json_lines,
)
from cratelake.sources.tables import resolve_output_folder

# Schema and CSV dialect of the geocoding service's flat files.
FLAT_ADDRESSES_SCHEMA = build_struct(
    **{name: TEXT for name in ADDRESSES.names if name != "coordinates"}
)
GEOCODER_DIALECT = {"sep": ";", "header": False, "nullValue": "NULL"}


def describe_csv(spark: SparkSession, path: str) -> DataFrame:
    """Profile each CSV column's position, inferred type, populated count and numeric range."""
    # Spark cannot read a header from an empty directory, so treat it as having no columns.
    if folders.is_empty(spark, path):
        return infer_text_column_types(spark.range(0).select())
    return infer_text_column_types(
        read_files(spark, path, "csv", options={"inferSchema": False})
    )


def describe_json(spark: SparkSession, path: str) -> DataFrame:
    """Infer the JSON schema and profile each leaf field's path, type and value count."""
    return profile_leaf_fields(
        read_files(spark, path, "json", infer_json_schema(spark, path))
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read client CSV files by column position, ignoring header names and keeping ragged rows."""
    folder = restore_dataset(spark, data_dir, "csv", "clients")
    return read_files(spark, folder, "csv", CLIENTS)


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of the package CSV files, which have no declared schema."""
    return describe_csv(
        spark, restore_dataset(spark, data_dir, "csv", "product_packages")
    )


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product JSON documents with the declared schema for inspection before ingestion."""
    return read_files(
        spark, restore_dataset(spark, data_dir, "json", "products"), "json", PRODUCTS
    )


def json_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field in the product JSON documents, including undeclared fields."""
    return describe_json(spark, restore_dataset(spark, data_dir, "json", "products"))


def scan_with_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the geocoder's address files: semicolon-delimited, with no header and a null marker."""
    folder = restore_dataset(spark, data_dir, "csv", "addresses")
    return read_files(spark, folder, "CSV", FLAT_ADDRESSES_SCHEMA, GEOCODER_DIALECT)


def permissive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the geocoder's address files, parsing coordinates as floats, or null if malformed."""
    folder = restore_dataset(spark, data_dir, "csv", "addresses")
    schema = build_struct(FLAT_ADDRESSES_SCHEMA, lat=FLOAT, lon=FLOAT)
    return read_files(spark, folder, "csv", schema, GEOCODER_DIALECT)


def json_lines_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest addresses from JSON Lines and quarantine corrupt records."""
    quarantine = Quarantine(
        resolve_output_folder(spark, output, "address-lines"),
        ADDRESSES,
        CORRUPT_LINE_COLUMN,
    )
    folder = restore_dataset(spark, data_dir, "json", "address_lines")
    quarantine.write(read_json_lines(spark, folder, ADDRESSES))
    return quarantine.read_all(spark)
