"""Single-step extracts from the nested product table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cratelake.operators.grouping import collect_in_order
from cratelake.operators.ranking import paginate
from cratelake.operators.rows import drop_null_keys, explode_array, alias_paths
from cratelake.plans.silver import flatten_products
from cratelake.schemas import BIGINT, INT, TEXT, build_struct
from cratelake.sources.readers import read_files
from cratelake.sources.tables import get_input_table, load
from cratelake.views import PACKAGE_FIELDS
from cratelake.workspace import materialize

PACKING_LISTS_SCHEMA = build_struct(
    id=BIGINT,
    packages=ArrayType(build_struct(itemNo=TEXT, subitemNo=INT, quantity=INT)),
)


def packing_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each product's packing list, using a narrow schema to prune unused columns."""
    return read_files(
        spark,
        get_input_table(data_dir, "raw_products").path,
        "parquet",
        PACKING_LISTS_SCHEMA,
    )


def product_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode products into one row per raw package, including units and article number."""
    products = load(spark, data_dir, "raw_products").select("id", "packages")
    return explode_array(products, "packages", "package", "package_pos")


def product_package_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each silver product's non-null package types, preserving order and duplicates."""
    silver = materialize(
        flatten_products(load(spark, data_dir, "raw_products")), "products"
    )
    type_names = collect_in_order("type_name", "package_pos").alias("type_names")
    return silver.groupBy("product_id", "source_id").agg(type_names).drop("product_id")


def main_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each product's first package into columns, which are null if it has no packages."""
    products = load(spark, data_dir, "raw_products").withColumn(
        "main", F.get("packages", 0)
    )
    paths = {name: f"main.{path}" for name, path in PACKAGE_FIELDS.items()}
    return products.select("id", *alias_paths(paths))


def price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product prices sorted by category, name and id, with nulls first."""
    columns = ["category", "name", "id", "currency", "price"]
    return load(spark, data_dir, "raw_products").select(*columns).orderBy(*columns)


def category_pages(
    spark: SparkSession, data_dir: str, page_size: int = 50
) -> DataFrame:
    """Paginate the sorted product ids within each category."""
    products = drop_null_keys(load(spark, data_dir, "raw_products"), ["id"])
    pages = paginate(products, ["category"], "id", page_size)
    return pages.withColumnsRenamed({"values": "ids", "group_size": "product_count"})
