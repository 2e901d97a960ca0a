"""Silver layer: active clients, numeric coordinates and one row per package, with no shuffles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratelake import schemas
from cratelake.functions.keys import random_key
from cratelake.operators.profiles import count_non_nulls
from cratelake.operators.rows import explode_array
from cratelake.plans.lake import LAYER_SCHEMAS, Lake, create_lake_from_bronze
from cratelake.views import is_active, package_struct_array, with_numeric_position

PRODUCT_KEY_PREFIX = "prod-"

TABLES = tuple(LAYER_SCHEMAS["silver"])


def active_clients(clients: DataFrame) -> DataFrame:
    """Return rows whose status is exactly ``active``, including duplicates and older versions."""
    return clients.filter(is_active())


def flatten_products(products: DataFrame) -> DataFrame:
    """Add a surrogate key and explode to one row per package, dropping products without packages.

    The source product number may be duplicated or missing, so each input row gets a random key.
    Materialize the result before using it downstream. Units are dropped, not converted.
    """
    fields = [
        "name",
        "type_name",
        *schemas.MEASUREMENTS.names,
        *schemas.COMPONENT.names,
    ]
    keyed_products = products.withColumns(
        {
            "product_id": random_key(PRODUCT_KEY_PREFIX),
            "packages": package_struct_array(fields),
        }
    )
    return (
        explode_array(keyed_products.drop("name"), "packages", "package", "package_pos")
        .select("*", "package.*", F.col("id").alias("source_id"))
        .withColumn("product_components", F.struct(*schemas.COMPONENT.names))
        .select(*schemas.SILVER_PRODUCTS.names)
    )


SILVER_TRANSFORMS = {
    "addresses": with_numeric_position,
    "clients": active_clients,
    "products": flatten_products,
}


def run_silver(spark: SparkSession, lake: Lake, names: Sequence[str] = TABLES) -> None:
    """Overwrite the silver tables from the stored bronze tables, stopping at the first failure."""

    def transform_table(name: str) -> DataFrame:
        return SILVER_TRANSFORMS[name](lake.table("bronze", name).read(spark))

    lake.write_layer(spark, "silver", names, transform_table)


def silver_layer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all three silver tables from bronze and return non-null counts per column."""
    lake = create_lake_from_bronze(spark, data_dir, output)
    run_silver(spark, lake)
    silver_dfs = lake.read_layer(spark, "silver")
    silver_dfs["products"] = silver_dfs["products"].drop(*schemas.PRODUCT_LINEAGE.names)
    return count_non_nulls(silver_dfs)


def silver_clients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write client rows whose status is exactly ``active``, unchanged and without deduplication."""
    return _build_silver_table(spark, data_dir, output, "clients")


def silver_addresses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all addresses with numeric coordinates, using null for unparseable values."""
    return _build_silver_table(spark, data_dir, output, "addresses")


def silver_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per product and package, with a new surrogate key for each product."""
    return _build_silver_table(spark, data_dir, output, "products")


def _build_silver_table(
    spark: SparkSession, data_dir: str, output: str | None, name: str
) -> DataFrame:
    lake = create_lake_from_bronze(spark, data_dir, output)
    run_silver(spark, lake, [name])
    return lake.table("silver", name).read(spark)
