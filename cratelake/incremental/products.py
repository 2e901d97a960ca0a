"""Incremental updates to the catalogue and inventory from the product feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratelake.functions.keys import derived_key
from cratelake.incremental.feeds import SENDING_ORDER, FeedBatch, get_last_sent_records
from cratelake.operators.grouping import last_per_key
from cratelake.operators.joins import balanced_join
from cratelake.operators.merging import apply_changes
from cratelake.operators.rows import drop_null_keys
from cratelake.plans.gold import build_package_inventory, build_product_catalog
from cratelake.plans.silver import PRODUCT_KEY_PREFIX, flatten_products
from cratelake.schemas import (
    BIGINT,
    COMPONENT,
    GOLD_PACKAGES,
    GOLD_PRODUCTS,
    PACKAGE_DESCRIPTION,
    PACKAGE_KEY,
    TIMESTAMP,
    build_struct,
)
from cratelake.sources.buckets import NUM_BUCKETS, BucketedTable
from cratelake.sources.tables import load, resolve_output_folder
from cratelake.views import package_struct_array, explode_packages
from cratelake.workspace import materialize

# last_seq and sent_at come from the source feed record and are null for rows from bronze.
MERGED_PRODUCTS_SCHEMA = build_struct(GOLD_PRODUCTS, source_id=BIGINT, last_seq=BIGINT)
MERGED_PACKAGES_SCHEMA = build_struct(GOLD_PACKAGES, last_seq=BIGINT, sent_at=TIMESTAMP)


def merge_products(catalog: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge the ``latest`` feed record for each changed product into the catalogue.

    The record replaces the product's rows, or deletes them if it has no packages. An existing
    product keeps one of its surrogate keys. A new product gets a key derived from its source ID,
    so reruns produce the same result.
    """
    changes = latest.withColumnsRenamed({"id": "source_id"}).withColumns(
        {
            "name": F.get("packages.name", 0),
            "product_components": package_struct_array(COMPONENT.names),
        }
    )
    existing_keys = catalog.groupBy("source_id").agg(
        F.min("product_id").alias("product_id")
    )
    product_id = F.coalesce("product_id", derived_key(PRODUCT_KEY_PREFIX, "source_id"))
    inserts = (
        changes.filter(F.array_size("product_components") > 0)
        .join(existing_keys, "source_id", "left")
        .withColumns({"product_id": product_id, "last_seq": F.col("seq")})
    )
    return apply_changes(catalog, [changes.select("source_id")], inserts)


def get_latest_packages(feed: DataFrame) -> DataFrame:
    """Return each package's first occurrence in the latest feed record that contains it."""
    metadata_cols = ["sent_at", F.col("seq").alias("last_seq")]
    packages = explode_packages(
        feed, [*PACKAGE_KEY, *PACKAGE_DESCRIPTION], metadata_cols
    )
    ranked = packages.withColumn("package_pos", -F.col("package_pos"))
    order = ["sent_at", "last_seq", "package_pos"]
    return last_per_key(ranked, PACKAGE_KEY, order).drop("package_pos")


def find_package_changes(
    inventory: DataFrame, incoming: DataFrame, stock: int
) -> DataFrame:
    """Return incoming rows that are newer than the inventory. New packages start with ``stock``."""
    version = F.struct("sent_at", "last_seq")
    existing = _with_join_key(inventory).select(
        "package", "stock_quantity", version.alias("known")
    )
    stock_quantity = F.coalesce("stock_quantity", F.lit(stock).cast("int"))
    return (
        _with_join_key(incoming)
        .join(existing, "package", "left")
        .filter(F.isnull("known") | (version > F.col("known")))
        .withColumn("stock_quantity", stock_quantity)
        .select(*MERGED_PACKAGES_SCHEMA.names)
    )


def merge_packages(inventory: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the changed packages into the inventory."""
    unchanged = _with_join_key(inventory).join(
        _with_join_key(changes).select("package"), "package", "anti"
    )
    return unchanged.drop("package").union(changes)


def find_extraction_changes(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the differences between each product's latest feed record and each of its bronze rows.

    Packages are compared as a multiset of keys and quantities, so reordering them does not count
    as a change.
    """
    sorted_packages = F.coalesce(
        F.sort_array(package_struct_array(COMPONENT.names)), F.array()
    )
    tracked_fields = F.struct(
        F.struct("price", "currency").alias("offer"), sorted_packages.alias("bag")
    )
    latest = get_last_sent_records(
        feed.select("id", "sent_at", "seq", tracked_fields.alias("new")), "id"
    )
    bronze_rows = drop_null_keys(products, ["id"]).select(
        "id", tracked_fields.alias("old")
    )
    price_changed = F.col("old.offer") != F.col("new.offer")
    packages_changed = F.col("old.bag") != F.col("new.bag")
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(price_changed & packages_changed, "price_and_packages")
        .when(price_changed, "price")
        .when(packages_changed, "packages")
    )
    price_cols = [
        F.col(f"{side}.offer.{field}").alias(f"{side}_{field}")
        for side in ("old", "new")
        for field in ("price", "currency")
    ]
    joined = balanced_join(latest.select("id", "new"), bronze_rows, ["id"], "left")
    return joined.select("id", change_type.alias("change"), *price_cols).filter(
        F.col("change").isNotNull()
    )


def gold_products_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Merge the product feed into the stored catalogue, preserving existing product keys."""
    folder = resolve_output_folder(spark, output, "products")
    table = BucketedTable(
        folder, MERGED_PRODUCTS_SCHEMA, ["source_id"], buckets
    ).opened(spark)
    batch = FeedBatch(load(spark, data_dir, "product_feed"), "id", SENDING_ORDER, table)
    if not table.exists(spark):
        silver = materialize(
            flatten_products(load(spark, data_dir, "raw_products")), "products"
        )
        table.create(
            merge_products(
                build_product_catalog(silver).to(MERGED_PRODUCTS_SCHEMA), batch.changes
            )
        )
        batch.remember()
    elif affected_buckets := table.buckets_of(
        batch.changes.withColumnRenamed("id", "source_id")
    ):
        table.replace_buckets(
            merge_products(table.read(spark, affected_buckets), batch.changes),
            affected_buckets,
        )
        batch.remember()
    return table.read(spark)


def gold_packages_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stock: int = 500,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Merge the product feed into the stored inventory and return the rows that came from it."""
    folder = resolve_output_folder(spark, output, "packages")
    table = BucketedTable(folder, MERGED_PACKAGES_SCHEMA, PACKAGE_KEY, buckets).opened(
        spark
    )
    incoming = get_latest_packages(load(spark, data_dir, "product_feed"))
    if not table.exists(spark):
        silver = flatten_products(load(spark, data_dir, "raw_products"))
        inventory = build_package_inventory(silver).to(MERGED_PACKAGES_SCHEMA)
        changes = materialize(
            find_package_changes(inventory, incoming, stock), "changes"
        )
        table.create(merge_packages(inventory, changes))
    else:
        existing = table.read(spark, table.buckets_of(incoming))
        changes = materialize(
            find_package_changes(existing, incoming, stock), "changes"
        )
        if affected_buckets := table.buckets_of(changes):
            table.replace_buckets(
                merge_packages(table.read(spark, affected_buckets), changes),
                affected_buckets,
            )
    return table.read(spark).filter(F.col("last_seq").isNotNull()).drop("sent_at")


def product_extraction_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products that are new or have price or package changes in the latest extraction."""
    products = load(spark, data_dir, "raw_products")
    feed = load(spark, data_dir, "product_feed")
    return find_extraction_changes(products, feed)


def _with_join_key(packages: DataFrame) -> DataFrame:
    """Add the composite package key as a struct column for null-safe joins."""
    return packages.withColumn("package", F.struct(*PACKAGE_KEY))
