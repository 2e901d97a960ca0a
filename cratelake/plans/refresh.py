"""Full refresh pipeline: raw JSON through bronze and silver to gold."""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratelake.operators.rows import create_literal_df
from cratelake.plans.bronze import create_lake_from_archive, run_bronze
from cratelake.plans.gold import OPENING_STOCK, run_gold
from cratelake.plans.lake import Lake
from cratelake.plans.silver import run_silver

logger = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")

# The key column used for each table's distinct count.
DISTINCT_COUNT_KEYS: Mapping[tuple[str, str], str] = {
    ("bronze", "addresses"): "address_id",
    ("bronze", "clients"): "client_id",
    ("bronze", "products"): "id",
    ("silver", "addresses"): "address_id",
    ("silver", "clients"): "client_id",
    ("silver", "products"): "product_id",
    ("gold", "clients_address"): "address_id",
    ("gold", "products"): "product_id",
    ("gold", "packages"): "package_id",
}


def refresh(
    spark: SparkSession,
    lake: Lake,
    first: str = "bronze",
    last: str = "gold",
    stock: int = OPENING_STOCK,
) -> None:
    """Overwrite the layers from ``first`` through ``last``, each from its stored upstream layer.

    The first failure raises a :class:`~cratelake.errors.LayerError`. Pass its ``layer`` as
    ``first`` to resume without rerunning completed layers.
    """
    if first not in LAYERS or last not in LAYERS[LAYERS.index(first) :]:
        raise ValueError(
            f"Cannot refresh from {first!r} to {last!r}; the layers are {LAYERS}."
        )
    steps = {
        "bronze": run_bronze,
        "silver": run_silver,
        "gold": partial(run_gold, stock=stock),
    }
    for layer in LAYERS[LAYERS.index(first) : LAYERS.index(last) + 1]:
        steps[layer](spark, lake)
        logger.info("Refreshed the %s layer of %s", layer, lake.root)


def count_rows_and_keys(spark: SparkSession, lake: Lake) -> DataFrame:
    """Count the rows and distinct keys of all nine stored tables in a single aggregation."""
    key_dfs = [
        lake.table(layer, name)
        .read(spark)
        .select(F.lit(layer), F.lit(name), F.col(key).cast("string"), F.lit(1))
        for (layer, name), key in DISTINCT_COUNT_KEYS.items()
    ]
    # Placeholder rows keep empty tables in the report.
    placeholders = create_literal_df(
        spark,
        [(layer, name, None, 0) for layer, name in DISTINCT_COUNT_KEYS],
        "layer string, table_name string, key string, rows int",
    )
    return (
        reduce(DataFrame.union, key_dfs, placeholders)
        .groupBy("layer", "table_name")
        .agg(
            F.sum("rows").alias("row_count"), F.count_distinct("key").alias("key_count")
        )
    )


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Rebuild all nine tables from the archived JSON files and return the gold client addresses.

    To configure each table's name and format, pass a custom lake to :func:`refresh`.
    """
    lake = create_lake_from_archive(spark, data_dir, output).with_catalog_format(
        file_format
    )
    refresh(spark, lake)
    return lake.table("gold", "clients_address").read(spark)
