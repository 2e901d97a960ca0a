"""File exports for downstream systems. Each job reads its output back and returns it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratelake.exchange.imports import FLAT_ADDRESSES_SCHEMA, GEOCODER_DIALECT
from cratelake.operators.ranking import with_row_number
from cratelake.plans.silver import active_clients
from cratelake.schemas import (
    ADDRESSES,
    BIGINT,
    CLIENTS,
    INT,
    PACKAGE_KEY,
    PRODUCT_FEED,
    PRODUCTS,
    TEXT,
    build_struct,
)
from cratelake.session import get_parallelism
from cratelake.sources.tables import Table, load, resolve_output_folder
from cratelake.views import explode_packages

STOCKTAKING_LIST_SCHEMA = build_struct(
    position=BIGINT, package_id=TEXT, subpackage_id=INT
)


def build_stocktaking_list(products: DataFrame, num_files: int) -> DataFrame:
    """Number the distinct package keys and split them into ``num_files`` even, ordered partitions."""
    keys = explode_packages(products, PACKAGE_KEY).select(*PACKAGE_KEY).distinct()
    partition_id = F.floor(
        (F.col("position") - 1) * num_files / F.col("group_size")
    ).cast("int")
    return (
        with_row_number(keys, [], PACKAGE_KEY)
        .repartitionById(num_files, partition_id)
        .sortWithinPartitions("position")
        .select(*STOCKTAKING_LIST_SCHEMA.names)
    )


def packages_sorted_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the numbered package keys, globally sorted when read in filename order."""
    table = Table(
        resolve_output_folder(spark, output, "stocktaking"), STOCKTAKING_LIST_SCHEMA
    )
    return table.replace(
        build_stocktaking_list(load(spark, data_dir, "raw_products"), _files(spark))
    )


def csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export active clients as CSV with headers. All values round-trip except empty strings."""
    table = Table(resolve_output_folder(spark, output, "clients"), CLIENTS, "csv")
    # Multiline CSV is not splittable, so readers need many evenly sized files for parallelism.
    clients = active_clients(load(spark, data_dir, "raw_clients"))
    return table.replace(clients.repartition(_files(spark)))


def csv_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export addresses in the geocoder's CSV dialect, keeping nulls and empty strings distinct."""
    folder = resolve_output_folder(spark, output, "addresses")
    table = Table(folder, FLAT_ADDRESSES_SCHEMA, "csv", GEOCODER_DIALECT)
    return table.replace(load(spark, data_dir, "raw_addresses"))


def json_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export nested products as JSON Lines, which is splittable, unlike multiline JSON."""
    table = Table(resolve_output_folder(spark, output, "products"), PRODUCTS, "json")
    return table.replace(load(spark, data_dir, "raw_products"))


def orc_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export nested products as ORC."""
    table = Table(resolve_output_folder(spark, output, "products"), PRODUCTS, "orc")
    return table.replace(load(spark, data_dir, "raw_products"))


def orc_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    compression: str = "snappy",
) -> DataFrame:
    """Export addresses as ORC with the given compression codec. The round trip is lossless."""
    folder = resolve_output_folder(spark, output, "addresses")
    table = Table(folder, ADDRESSES, "ORC", {"compression": compression})
    return table.replace(load(spark, data_dir, "raw_addresses"))


def parquet_sink(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    compression: str = "zstd",
) -> DataFrame:
    """Archive the product feed as highly compressed Parquet."""
    folder = resolve_output_folder(spark, output, "product-feed")
    table = Table(folder, PRODUCT_FEED, options={"compression": compression})
    return table.replace(load(spark, data_dir, "product_feed"))


def _files(spark: SparkSession) -> int:
    return max(get_parallelism(spark), 2)
