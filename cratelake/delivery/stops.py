"""Spatial analysis of delivery stops: nearest neighbours, dense areas and zones.

A stop is a distinct coordinate pair, so addresses in the same building count as one stop.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratelake.functions.geo import grid_cell
from cratelake.operators.components import with_component_totals
from cratelake.operators.kmeans import cluster_groups
from cratelake.operators.neighbors import nearest_neighbors
from cratelake.sources.tables import load
from cratelake.views import get_located_addresses
from cratelake.workspace import materialize

# Cells are about 110 metres from north to south.
CELLS_PER_DEGREE = 1024

# (north, east) offsets to four of a cell's eight neighbours; symmetry covers the other four.
FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def find_dense_areas(addresses: DataFrame, min_addresses: int) -> DataFrame:
    """Return grid cells with at least ``min_addresses`` addresses, labelled by connected area.

    Each area is identified by its southernmost cell, with ties going to the westernmost.
    """
    cell_y, cell_x = (
        grid_cell(F.col(name), CELLS_PER_DEGREE) for name in ("lat", "lon")
    )
    cell_counts = (
        get_located_addresses(addresses)
        .groupBy(cell_y.alias("cell_y"), cell_x.alias("cell_x"))
        .agg(F.count("*").alias("address_count"))
        .filter(F.col("address_count") >= min_addresses)
    )
    cells = materialize(cell_counts.withColumn("cell", _cell_id(0, 0)), "dense-cells")
    adjacent_id = F.explode(
        F.array(*(_cell_id(*offset) for offset in FORWARD_NEIGHBOUR_OFFSETS))
    )
    edges = cells.select(F.col("cell").alias("src"), adjacent_id.alias("dst")).join(
        cells.select(F.col("cell").alias("dst")), "dst", "semi"
    )
    aggregations = {
        "area_y": F.min_by("cell_y", "cell"),
        "area_x": F.min_by("cell_x", "cell"),
        "area_cells": F.count("*"),
        "area_addresses": F.sum("address_count"),
    }
    return with_component_totals(cells, "cell", edges, aggregations).drop("cell")


def assign_stop_zones(addresses: DataFrame, num_zones: int) -> DataFrame:
    """Assign each stop a zone and zone centre using per-state k-means on lat/lon degrees."""
    addresses_with_state = get_located_addresses(addresses).filter(F.col("state") != "")
    stops = addresses_with_state.selectExpr(
        "state", "double(lon) AS x", "double(lat) AS y"
    )
    return cluster_groups(stops, "state", num_zones).select(
        "state",
        F.col("y").cast("float").alias("lat"),
        F.col("x").cast("float").alias("lon"),
        F.col("cluster").alias("zone"),
        F.col("centre.y").alias("centre_lat"),
        F.col("centre.x").alias("centre_lon"),
    )


def nearest_stops(
    spark: SparkSession, data_dir: str, neighbors: int = 3, radius_m: float = 250.0
) -> DataFrame:
    """Find each stop's nearest neighbours within walking distance."""
    addresses = get_located_addresses(load(spark, data_dir, "raw_addresses"))
    return nearest_neighbors(addresses, neighbors, radius_m)


def dense_service_areas(
    spark: SparkSession, data_dir: str, min_addresses: int = 3
) -> DataFrame:
    """Find contiguous areas of high address density, ignoring administrative boundaries."""
    return find_dense_areas(load(spark, data_dir, "raw_addresses"), min_addresses)


def delivery_zones(spark: SparkSession, data_dir: str, zones: int = 8) -> DataFrame:
    """Cluster each state's stops into compact delivery zones."""
    return assign_stop_zones(load(spark, data_dir, "raw_addresses"), zones)


def _cell_id(north_offset: int, east_offset: int) -> Column:
    """Return the numeric id of the cell at the given offset. Ids sort by row, then by column."""
    return (
        (F.col("cell_y").cast("bigint") + north_offset) * 2**32
        + F.col("cell_x")
        + east_offset
    )
