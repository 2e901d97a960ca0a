"""Data quality checks for geocoding results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratelake.functions.geo import distance_m, is_in_coordinate_range
from cratelake.sources.tables import load
from cratelake.views import get_located_addresses, geocoder_query_position


def find_misplaced_addresses(addresses: DataFrame, tolerance_m: float) -> DataFrame:
    """Return geocoded addresses more than ``tolerance_m`` from the geocoder query coordinates.

    ``verdict`` is ``swapped`` if swapping the query's latitude and longitude brings it within
    tolerance, and ``apart`` otherwise.
    """
    lat, lon = F.col("lat"), F.col("lon")
    query_lat, query_lon = geocoder_query_position()
    is_swapped = is_in_coordinate_range(query_lon, query_lat) & (
        distance_m(lat, lon, query_lon, query_lat) <= tolerance_m
    )
    return (
        get_located_addresses(addresses)
        .filter(is_in_coordinate_range(query_lat, query_lon))
        .select(
            "client_id",
            "address_id",
            distance_m(lat, lon, query_lat, query_lon).alias("distance_m"),
            F.when(is_swapped, "swapped").otherwise("apart").alias("verdict"),
        )
        .filter(F.col("distance_m") > tolerance_m)
    )


def coordinate_mismatches(
    spark: SparkSession, data_dir: str, tolerance_m: float = 250.0
) -> DataFrame:
    """Find addresses geocoded far from their query coordinates, and flag swapped lat/lon."""
    return find_misplaced_addresses(load(spark, data_dir, "raw_addresses"), tolerance_m)
