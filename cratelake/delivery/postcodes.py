"""Postcode centres and extents, computed with outlier-robust statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratelake.functions.geo import distance_m
from cratelake.operators.joins import lookup_join
from cratelake.operators.quantiles import exact_quantiles, median, percentile
from cratelake.sources.tables import load
from cratelake.views import get_located_addresses
from cratelake.workspace import materialize


def postcode_key() -> Column:
    return F.trim("postcode").alias("postcode")


def postcode_positions(addresses: DataFrame) -> DataFrame:
    """Return the postcode and coordinates of each address that has both."""
    positions = get_located_addresses(addresses).select(postcode_key(), "lat", "lon")
    return positions.filter(F.col("postcode") != "")


def postcode_centres(positions: DataFrame) -> DataFrame:
    """Compute the median latitude and longitude of each postcode."""
    medians = {"centre_lat": median("lat"), "centre_lon": median("lon")}
    return exact_quantiles(positions, ["postcode"], medians)


def compute_extents(addresses: DataFrame, covered_percent: int) -> DataFrame:
    """Compute each postcode's centre, percentile radius and maximum distance from the centre."""
    positions = materialize(postcode_positions(addresses), "postcode-positions")
    centres = materialize(postcode_centres(positions), "postcode-centres")
    distance_expr = distance_m(*map(F.col, ("centre_lat", "centre_lon", "lat", "lon")))
    distances = lookup_join(positions, centres, ["postcode"]).withColumn(
        "distance", distance_expr
    )
    summary = exact_quantiles(
        distances,
        centres.columns,
        {"radius_m": percentile("distance", covered_percent)},
        [F.count("*").alias("address_count"), F.max("distance").alias("farthest_m")],
    )
    return summary.select(
        "postcode",
        "address_count",
        "centre_lat",
        "centre_lon",
        "radius_m",
        "farthest_m",
    )


def postcode_extents(
    spark: SparkSession, data_dir: str, covered_percent: int = 90
) -> DataFrame:
    """Compute each postcode's centre and coverage radius for delivery planning."""
    return compute_extents(load(spark, data_dir, "raw_addresses"), covered_percent)
