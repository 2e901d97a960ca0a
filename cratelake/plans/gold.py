"""Gold layer: delivery addresses joined to clients, the product catalog and package inventory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratelake import schemas
from cratelake.operators.grouping import collect_in_order, first_per_key
from cratelake.operators.joins import balanced_join
from cratelake.operators.rows import drop_null_keys
from cratelake.plans.lake import LAYER_SCHEMAS, Lake, create_lake_from_bronze
from cratelake.plans.silver import active_clients, flatten_products, run_silver
from cratelake.schemas import PACKAGE_DESCRIPTION, PACKAGE_KEY, PRODUCT_LINEAGE
from cratelake.views import with_numeric_position

OPENING_STOCK = 1000

TABLES = tuple(LAYER_SCHEMAS["gold"])


def client_addresses(clients: DataFrame, addresses: DataFrame) -> DataFrame:
    """Right join silver clients to addresses on ``client_id``, dropping null join keys.

    Each address appears once per matching client row. Addresses of inactive or unknown clients are
    kept with null client attributes. Clients without an address are excluded.
    """
    join_keys = ["client_id"]
    return balanced_join(
        drop_null_keys(clients, join_keys),
        drop_null_keys(addresses, join_keys),
        join_keys,
        "right",
    )


def build_product_catalog(products: DataFrame) -> DataFrame:
    """Aggregate stored silver rows into one row per product, preserving package array order.

    ``name`` comes from the first package because silver drops the product name. Each group holds
    the packages of a single bronze record, so it always fits in one task.
    """
    attributes = F.struct("name", "category", "url", "price", "currency", "source_id")
    grouped = products.groupBy("product_id").agg(
        F.min_by(attributes, "package_pos").alias("first"),
        collect_in_order("product_components", "package_pos").alias(
            "product_components"
        ),
    )
    return grouped.select("*", "first.*").select(
        *schemas.GOLD_PRODUCTS.names, "source_id"
    )


def build_package_inventory(
    products: DataFrame, stock: int = OPENING_STOCK
) -> DataFrame:
    """Deduplicate and sort silver packages by key, setting ``stock_quantity`` to ``stock``.

    When descriptions conflict, all fields come from the lowest product number, so reruns are
    deterministic. :mod:`cratelake.quality.packages` reports these conflicts.
    """
    packages = products.select("*", "product_components.*").select(
        *PACKAGE_KEY, *PACKAGE_DESCRIPTION, *PRODUCT_LINEAGE.names
    )
    return (
        first_per_key(packages, PACKAGE_KEY, PRODUCT_LINEAGE.names)
        .select(*PACKAGE_KEY, *PACKAGE_DESCRIPTION)
        .withColumn("stock_quantity", F.lit(stock).cast("int"))
        .orderBy(*PACKAGE_KEY)
    )


def run_gold(
    spark: SparkSession,
    lake: Lake,
    names: Sequence[str] = TABLES,
    stock: int = OPENING_STOCK,
) -> None:
    """Overwrite the gold tables from the stored silver tables, stopping at the first failure."""

    def read_silver(name: str) -> DataFrame:
        return lake.table("silver", name).read(spark)

    builders = {
        "clients_address": lambda: client_addresses(
            read_silver("clients"), read_silver("addresses")
        ),
        "products": lambda: build_product_catalog(read_silver("products")),
        "packages": lambda: build_package_inventory(read_silver("products"), stock),
    }
    lake.write_layer(spark, "gold", names, lambda name: builders[name]())


def compute_control_totals(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the row count, distinct key count and control total of each stored gold table."""
    gold_dfs = lake.read_layer(spark, "gold")

    def aggregate_totals(name: str, key: str, amount: Column) -> DataFrame:
        return gold_dfs[name].agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("key_count"),
            F.zeroifnull(F.sum(amount)).alias("control_total"),
        )

    return (
        aggregate_totals(
            "clients_address", "client_id", F.col("status").isNotNull().cast("int")
        )
        .union(
            aggregate_totals(
                "products",
                "product_id",
                F.array_size("product_components.subpackage_id"),
            )
        )
        .union(aggregate_totals("packages", "package_id", F.col("stock_quantity")))
    )


def gold_layer(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_format: str = "parquet",
    stock: int = OPENING_STOCK,
) -> DataFrame:
    """Write the silver layer and all three gold tables, and return the gold control totals."""
    lake = create_lake_from_bronze(spark, data_dir, output).with_catalog_format(
        file_format
    )
    run_silver(spark, lake)
    run_gold(spark, lake, stock=stock)
    return compute_control_totals(spark, lake)


def gold_client_addresses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish delivery addresses joined to their active clients, with nulls where unmatched."""
    lake = create_lake_from_bronze(spark, data_dir, output)
    clients = active_clients(lake.table("bronze", "clients").read(spark))
    addresses = with_numeric_position(lake.table("bronze", "addresses").read(spark))
    return lake.table("gold", "clients_address").replace(
        client_addresses(clients, addresses)
    )


def gold_products(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the product catalog: one row per product with its packages."""
    lake = create_lake_from_bronze(spark, data_dir, output).with_catalog_format(
        file_format
    )
    run_silver(spark, lake, ["products"])
    run_gold(spark, lake, ["products"])
    return lake.table("gold", "products").read(spark)


def gold_packages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_format: str = "parquet",
    stock: int = OPENING_STOCK,
) -> DataFrame:
    """Publish the inventory: each distinct package with its measurements and an opening stock."""
    lake = create_lake_from_bronze(spark, data_dir, output).with_catalog_format(
        file_format
    )
    # The inventory does not use the product keys, so silver need not be materialized first.
    silver_df = flatten_products(lake.table("bronze", "products").read(spark))
    return lake.table("gold", "packages").replace(
        build_package_inventory(silver_df, stock)
    )
