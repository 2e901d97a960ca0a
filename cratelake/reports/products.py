"""Product catalogue reports: shipping totals, prices, shared packages and buildable units.

As in the gold layer, each bronze row is a separate product unless a report states otherwise.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratelake.functions.text import empty_to_null
from cratelake.functions.units import (
    KILOGRAMS_PER_UNIT,
    LITRES_PER_UNIT,
    convert_units,
    is_positive,
)
from cratelake.operators.components import (
    get_group_bounds,
    build_star_edges,
    with_component_totals,
)
from cratelake.operators.grouping import first_per_key
from cratelake.operators.joins import lookup_join
from cratelake.operators.quantiles import exact_quantiles, median
from cratelake.operators.rows import drop_null_keys
from cratelake.plans.gold import OPENING_STOCK, build_package_inventory
from cratelake.plans.silver import flatten_products
from cratelake.schemas import COMPONENT, PACKAGE_KEY
from cratelake.sources.tables import load
from cratelake.views import has_packages, package_struct_array, explode_packages
from cratelake.workspace import materialize


def shipping_totals(products: DataFrame) -> DataFrame:
    """Sum each product's parcel count, weight and volume within its row, avoiding a shuffle.

    ``complete`` is true if both totals include every package; otherwise they are lower bounds.
    """

    def build_package_totals(package: Column) -> Column:
        quantity = F.when(package["package_quantity"] >= 1, package["package_quantity"])
        return F.struct(
            quantity.alias("boxes"),
            (
                quantity
                * convert_units(
                    package["weight"], package["weight_unit"], KILOGRAMS_PER_UNIT
                )
            ).alias("kg"),
            (
                quantity
                * convert_units(
                    package["volume"], package["volume_unit"], LITRES_PER_UNIT
                )
            ).alias("litres"),
        )

    def sum_field(field: str, initial_value: Column) -> Column:
        return F.aggregate(
            f"loads.{field}", initial_value, lambda acc, x: F.coalesce(acc + x, acc, x)
        )

    packages = package_struct_array(
        ["package_quantity", "weight", "weight_unit", "volume", "volume_unit"]
    )
    null_double = F.lit(None).cast("double")
    package_totals_df = products.filter(has_packages()).withColumn(
        "loads", F.transform(packages, build_package_totals)
    )
    return package_totals_df.select(
        F.col("id").alias("source_id"),
        sum_field("boxes", F.lit(0).cast("bigint")).alias("parcel_count"),
        sum_field("kg", null_double).alias("total_weight_kg"),
        sum_field("litres", null_double).alias("total_volume_l"),
        F.forall(
            "loads", lambda totals: (totals["kg"] + totals["litres"]).isNotNull()
        ).alias("complete"),
    )


def package_usage(products: DataFrame) -> DataFrame:
    """Return the product count, category count and total required quantity for each package."""
    sorted_packages = F.col("listed")

    def flag_first_occurrence(package: Column, index: Column) -> Column:
        # Duplicates are adjacent after sorting, so each product counts once without a product key.
        previous = F.get(sorted_packages, index - 1)
        same_package_id, same_subpackage_id = (
            package[key].eqNullSafe(previous[key]) for key in PACKAGE_KEY
        )
        return package.withField("is_first", ~(same_package_id & same_subpackage_id))

    sorted_packages_df = products.withColumn(
        "listed", F.sort_array(package_struct_array(COMPONENT.names))
    )
    occurrences_df = sorted_packages_df.select(
        "category", F.inline(F.transform(sorted_packages, flag_first_occurrence))
    )
    return (
        drop_null_keys(occurrences_df, PACKAGE_KEY)
        .groupBy(*PACKAGE_KEY)
        .agg(
            F.count_if("is_first").alias("product_count"),
            F.sum(F.greatest("package_quantity", F.lit(0))).alias("total_quantity"),
            F.count_distinct(empty_to_null(F.col("category"))).alias("category_count"),
        )
    )


def buildable_units(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the units of each product that can be built from stock, and the limiting package.

    ``products`` must be materialized silver rows. Each product is evaluated independently, and a
    package missing from the inventory has zero stock.
    """
    components_df = products.select("product_id", "source_id", "product_components.*")
    valid_components_df = drop_null_keys(components_df, PACKAGE_KEY).filter(
        F.col("package_quantity") >= 1
    )
    units = F.floor(F.zeroifnull("stock_quantity") / F.col("needed_quantity"))
    requirements_df = (
        lookup_join(
            valid_components_df,
            inventory.select(*PACKAGE_KEY, "stock_quantity"),
            PACKAGE_KEY,
        )
        # Repartition by product so that the next two aggregations share one shuffle.
        .repartition("product_id")
        .groupBy("product_id", "source_id", *PACKAGE_KEY, "stock_quantity")
        .agg(F.sum("package_quantity").alias("needed_quantity"))
        .withColumn("buildable_units", units)
    )
    limiting_packages_df = first_per_key(
        requirements_df, ["product_id"], ["buildable_units", *PACKAGE_KEY]
    )
    return limiting_packages_df.select(
        "source_id", "buildable_units", *PACKAGE_KEY, "needed_quantity"
    )


def summarize_prices(products: DataFrame) -> DataFrame:
    """Compute price statistics per category and currency, ignoring non-positive prices."""
    price = F.when(is_positive(F.col("price")), F.col("price").cast("double"))
    summary_df = exact_quantiles(
        products.select("category", "currency", price.alias("price")),
        ["category", "currency"],
        {"median_price": median("price")},
        [
            F.count("*").alias("product_count"),
            F.count("price").alias("priced_count"),
            F.min("price").alias("min_price"),
            F.avg("price").alias("mean_price"),
            F.max("price").alias("max_price"),
        ],
    )
    price_columns = [
        f"{statistic}_price" for statistic in ("min", "median", "mean", "max")
    ]
    return summary_df.select(
        "category", "currency", "product_count", "priced_count", *price_columns
    )


def assign_product_families(products: DataFrame) -> DataFrame:
    """Group product IDs into connected components by shared package, labelled by minimum ID."""
    valid_products_df = drop_null_keys(products, ["id"])
    exploded_df = explode_packages(valid_products_df, PACKAGE_KEY, keep=["id"]).drop(
        "package_pos"
    )
    usage_df = exploded_df.filter(
        (F.col("package_id") != "") & F.isnotnull("subpackage_id")
    )
    bounds_df = materialize(
        get_group_bounds(usage_df, "id", PACKAGE_KEY), "package-users"
    )
    # Assign each package to its lowest product ID so that it counts once in the family total.
    assigned_packages_df = bounds_df.select(F.col("least").alias("id"), "package_id")
    nodes_df = (
        assigned_packages_df.unionByName(
            valid_products_df.select("id"), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(F.count("package_id").alias("credits"))
    )
    aggregations = {
        "family_id": F.min("id"),
        "family_size": F.count("*"),
        "package_count": F.sum("credits"),
    }
    edges_df = build_star_edges(usage_df, "id", PACKAGE_KEY, bounds_df)
    return with_component_totals(nodes_df, "id", edges_df, aggregations).drop("credits")


def product_shipping_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the parcel count, shipping weight and shipping volume of each product."""
    return shipping_totals(load(spark, data_dir, "raw_products"))


def package_where_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many products and categories depend on each package."""
    return package_usage(load(spark, data_dir, "raw_products"))


def product_buildable_stock(
    spark: SparkSession, data_dir: str, stock: int = OPENING_STOCK
) -> DataFrame:
    """Report each product's buildable units and limiting package, given the opening stock."""
    silver_df = materialize(
        flatten_products(load(spark, data_dir, "raw_products")), "products"
    )
    return buildable_units(silver_df, build_package_inventory(silver_df, stock))


def category_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise prices of catalogue products (those with packages) by category and currency."""
    return summarize_prices(
        load(spark, data_dir, "raw_products").filter(has_packages())
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that share packages, so that their stock can be planned together."""
    return assign_product_families(load(spark, data_dir, "raw_products"))
