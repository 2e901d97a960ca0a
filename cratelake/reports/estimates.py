"""Approximate aggregations using mergeable sketches, which scan once and shuffle only summaries."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from cratelake.functions.units import is_positive
from cratelake.operators.grouping import rollup_level
from cratelake.operators.rows import drop_null_keys, create_literal_df
from cratelake.schemas import BIGINT, TEXT, build_struct
from cratelake.sources.tables import Table, load, resolve_output_folder
from cratelake.views import explode_packages

CLIENT_SKETCH_SCHEMA = build_struct(
    country=TEXT, state=TEXT, address_rows=BIGINT, clients=BinaryType()
)

# A sketch of 2^15 registers takes at most 32 kB and has a standard error of 0.6%.
CLIENT_SKETCH_LG_K = 15

# Inputs with more partitions are coalesced to this limit, keeping a group's sketches under 330 MB.
MAX_SKETCH_PARTITIONS = 10_000

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
WEIGHT_QUANTILES = {"p50_kg": 0.5, "p90_kg": 0.9, "p99_kg": 0.99}


def build_client_sketches(addresses: DataFrame) -> DataFrame:
    """Count address rows and build a HyperLogLog sketch of client ids per country and state."""
    # Hash the ids first because the sketch ignores empty strings.
    client_sketch = F.hll_sketch_agg(F.xxhash64("client_id"), CLIENT_SKETCH_LG_K)
    return (
        _limit_partitions(drop_null_keys(addresses, ["client_id"]))
        .groupBy("country", "state")
        .agg(F.count("*").alias("address_rows"), client_sketch.alias("clients"))
    )


def estimate_distinct_clients(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct clients per state (level 2), country (1) and overall (0).

    An area may have several sketches, such as one per load.
    """
    area_cols = ["country", "state"]
    estimates = sketches.rollup(*area_cols).agg(
        rollup_level(area_cols).alias("level"),
        F.sum("address_rows").alias("address_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("client_estimate"),
    )
    # Ensure the grand total row exists even when the input is empty.
    total_placeholder = create_literal_df(sketches.sparkSession, [(0,)], "level int")
    totals = [
        F.zeroifnull(F.max(name)).alias(name)
        for name in ("address_rows", "client_estimate")
    ]
    combined = estimates.unionByName(total_placeholder, allowMissingColumns=True)
    return combined.groupBy("level", *area_cols).agg(*totals)


def estimate_weight_quantiles(products: DataFrame) -> DataFrame:
    """Estimate weight quantiles per package type, using only positive weights in kilograms."""
    valid_weights = explode_packages(
        products, ["type_name", "weight", "weight_unit"]
    ).filter((F.col("weight_unit") == "kg") & is_positive(F.col("weight")))
    quantiles = F.percentile_approx(
        "weight", list(WEIGHT_QUANTILES.values()), QUANTILE_ACCURACY
    )
    by_type = _limit_partitions(valid_weights).groupBy("type_name")
    return by_type.agg(
        F.count("*").alias("package_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(WEIGHT_QUANTILES)),
    )


def find_frequent_values(df: DataFrame, share: float) -> DataFrame:
    """Find each non-null ``key_value`` with a frequency of at least ``share`` per ``key_name``.

    Values below ``share / 2`` are never reported. The frequent-items sketch is sized to keep the
    frequency error under ``share / 10``, and the threshold is midway between ``share / 2`` and
    ``share``.
    """
    threshold = 0.75 * share
    top_k = F.lit(math.ceil(2 / share))
    max_items_tracked = F.lit(math.ceil(30 / share))
    frequent_items = F.call_function(
        "approx_top_k", F.col("key_value"), top_k, max_items_tracked
    )
    return (
        _limit_partitions(drop_null_keys(df, ["key_value"]))
        .groupBy("key_name")
        .agg(frequent_items.alias("frequent"), F.count("*").alias("total_count"))
        .select("key_name", F.inline("frequent"), "total_count")
        .withColumnsRenamed({"item": "key_value", "count": "estimated_count"})
        .filter(F.col("estimated_count") >= threshold * F.col("total_count"))
    )


def approx_clients_by_area(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a client sketch per state and use them to estimate distinct clients at each level."""
    table = Table(
        resolve_output_folder(spark, output, "client-sketches"), CLIENT_SKETCH_SCHEMA
    )
    return estimate_distinct_clients(
        table.replace(build_client_sketches(load(spark, data_dir, "raw_addresses")))
    )


def approx_package_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 weights per package type, for sizing vehicles and crews."""
    return estimate_weight_quantiles(load(spark, data_dir, "raw_products"))


def approx_dominant_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters among client ids (such as catch-all accounts) and item numbers."""
    addresses = load(spark, data_dir, "raw_addresses")
    products = load(spark, data_dir, "raw_products")
    client_ids = addresses.select(F.lit("client_id"), "client_id")
    item_numbers = products.select(F.lit("item_no"), F.explode("packages.itemNo"))
    return find_frequent_values(
        client_ids.toDF("key_name", "key_value").union(item_numbers), share
    )


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count, since a single task merges all of a group's partial sketches."""
    return df.coalesce(MAX_SKETCH_PARTITIONS)
