"""Predict city districts from coordinates by majority vote on a hierarchical grid.

With one label per district, there are too many classes for a single-machine classifier. The model
is therefore a table of the most common district in each cell, at resolutions from a few houses to a
few kilometres. A location is assigned the district of the highest-confidence cell containing it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratelake.functions.geo import grid_cell
from cratelake.functions.text import empty_to_null
from cratelake.models.holdout import held_out_by_text, is_training_row
from cratelake.operators.grouping import last_per_key
from cratelake.operators.joins import lookup_join
from cratelake.sources.tables import load
from cratelake.views import get_located_addresses

# The finest cells are about 27 metres high. Each level doubles that, up to 3.5 kilometres.
FINEST_CELLS_PER_DEGREE = 4096
LEVELS = 8

# A coarse cell says less about a single location, so it needs higher confidence to override a
# finer one.
LEVEL_DISCOUNT = 0.8

FINEST_CELL_COLUMNS = ["y", "x"]
CELL_COLUMNS = ["level", "cell_y", "cell_x"]


def fit_districts(training: DataFrame) -> DataFrame:
    """Return the most common ``district`` and its ``confidence`` per cell with training rows."""
    finest_counts = (
        _with_finest_cell(training)
        .groupBy(*FINEST_CELL_COLUMNS, "city_district")
        .count()
    )
    level_counts = _explode_levels(finest_counts)
    votes = level_counts.groupBy(*CELL_COLUMNS, "city_district").agg(
        F.sum("count").alias("votes")
    )
    return votes.groupBy(*CELL_COLUMNS).agg(
        F.max(F.struct("votes", "city_district"))["city_district"].alias("district"),
        # Add one to the denominator so that cells with few rows get lower confidence.
        (F.max("votes") / (F.sum("votes") + 1)).alias("confidence"),
    )


def predict_districts(model: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add each address's ``predicted_district``; null if none of its cells has training rows."""
    with_cell = _with_finest_cell(addresses)
    # Join on distinct finest cells rather than addresses to bound the fan-out of a coarse cell.
    cells = _explode_levels(with_cell.select(*FINEST_CELL_COLUMNS).distinct())
    weight = F.col("confidence") * F.pow(F.lit(LEVEL_DISCOUNT), "level")
    # Force a sort-merge join: Spark would decide on a broadcast from the cells' pre-explode size.
    candidates = cells.join(model.hint("merge"), CELL_COLUMNS).select(
        *FINEST_CELL_COLUMNS,
        weight.alias("weight"),
        F.col("district").alias("predicted_district"),
    )
    best = last_per_key(candidates, FINEST_CELL_COLUMNS, ["weight"])
    return lookup_join(with_cell, best, FINEST_CELL_COLUMNS).select(
        *addresses.columns, "predicted_district"
    )


def address_district_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each geocoded address's district, to impute those the geocoder did not return."""
    addresses = get_located_addresses(load(spark, data_dir, "raw_addresses")).select(
        "address_id",
        "lat",
        "lon",
        empty_to_null(F.col("city_district")).alias("city_district"),
        held_out_by_text("address_id"),
    )
    return predict_districts(
        fit_districts(addresses.filter(is_training_row("city_district"))), addresses
    )


def _with_finest_cell(addresses: DataFrame) -> DataFrame:
    y, x = (
        grid_cell(F.col(coordinate), FINEST_CELLS_PER_DEGREE)
        for coordinate in ("lat", "lon")
    )
    return addresses.withColumns({"y": y, "x": x})


def _explode_levels(cells: DataFrame) -> DataFrame:
    levels = cells.withColumn("level", F.explode(F.lit(list(range(LEVELS)))))
    return levels.withColumns(
        {
            f"cell_{axis}": F.expr(f"shiftright({axis}, level)")
            for axis in FINEST_CELL_COLUMNS
        }
    )
