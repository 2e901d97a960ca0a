"""Checks for package data quality issues that the gold inventory propagates or masks."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratelake.functions.text import empty_to_null
from cratelake.functions.units import is_positive
from cratelake.operators.rows import drop_null_keys, failed_checks
from cratelake.schemas import MEASUREMENTS, PACKAGE_DESCRIPTION, PACKAGE_KEY
from cratelake.sources.tables import load
from cratelake.views import explode_packages

# The inventory has no unit columns, so downstream consumers assume these units.
ASSUMED_UNITS = {"dimension_unit": "cm", "weight_unit": "kg", "volume_unit": "l"}

CUBIC_CM_PER_LITRE = 1000

# Flag a declared volume that differs from width * height * length by more than this factor.
VOLUME_TOLERANCE = 2


def count_measurement_issues(products: DataFrame) -> DataFrame:
    """Count package elements by category and issue type. An element may have multiple issues."""
    fields = [*PACKAGE_KEY, "package_quantity", *MEASUREMENTS.names, *ASSUMED_UNITS]
    has_key = (
        empty_to_null(F.col("package_id")).isNotNull()
        & F.col("subpackage_id").isNotNull()
    )
    has_valid_measurements = reduce(
        Column.__and__, (is_positive(F.col(name)) for name in MEASUREMENTS.names)
    )
    has_expected_units = reduce(
        Column.__and__,
        (F.col(name).eqNullSafe(unit) for name, unit in ASSUMED_UNITS.items()),
    )
    declared_cm3 = F.col("volume").cast("double") * CUBIC_CM_PER_LITRE
    computed_cm3 = F.col("width").cast("double") * F.col("height") * F.col("length")
    volume_mismatch = (declared_cm3 > computed_cm3 * VOLUME_TOLERANCE) | (
        declared_cm3 < computed_cm3 / VOLUME_TOLERANCE
    )
    return (
        explode_packages(products, fields, keep=["category"])
        .groupBy("category")
        .agg(
            F.count("*").alias("package_count"),
            F.count_if(~has_key).alias("no_key_count"),
            F.count_if(~is_positive(F.col("package_quantity"))).alias(
                "bad_quantity_count"
            ),
            F.count_if(~has_valid_measurements).alias("bad_measurement_count"),
            F.count_if(~has_expected_units).alias("other_unit_count"),
            F.count_if(
                has_valid_measurements & has_expected_units & volume_mismatch
            ).alias("volume_mismatch_count"),
        )
    )


def find_conflicting_descriptions(products: DataFrame) -> DataFrame:
    """Return packages with multiple distinct descriptions, listing the conflicting fields."""
    variant_cols = [*PACKAGE_KEY, *PACKAGE_DESCRIPTION]
    variants = (
        drop_null_keys(explode_packages(products, variant_cols), PACKAGE_KEY)
        .groupBy(variant_cols)
        .count()
    )

    def has_conflict(field: str) -> Column:
        is_partially_null = F.count(field).between(1, F.count("*") - 1)
        return is_partially_null | (F.min(field) != F.max(field))

    conflicting_fields = failed_checks(
        {field: has_conflict(field) for field in PACKAGE_DESCRIPTION}
    )
    return (
        variants.groupBy(*PACKAGE_KEY)
        .agg(
            F.sum("count").alias("occurrence_count"),
            F.count("*").alias("variant_count"),
            conflicting_fields.alias("conflicting_fields"),
        )
        .filter(F.col("variant_count") > 1)
    )


def package_measurement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count packages with missing keys, invalid amounts or unexpected units per category."""
    return count_measurement_issues(load(spark, data_dir, "raw_products"))


def package_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find packages with conflicting descriptions, of which the inventory keeps only one."""
    return find_conflicting_descriptions(load(spark, data_dir, "raw_products"))
