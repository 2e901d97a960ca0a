"""Parsing and unit conversion for measurements that the silver layer drops or leaves unitless."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratelake.functions.text import is_blank
from cratelake.functions.units import (
    CENTIMETRES_PER_UNIT,
    KILOGRAMS_PER_UNIT,
    LITRES_PER_UNIT,
    convert_units,
    unit_factor,
)
from cratelake.schemas import MEASUREMENTS, PACKAGE_KEY
from cratelake.sources.tables import load
from cratelake.views import explode_packages

SIZE_TEXT = "measurement_ensembled_text"

# One to three numbers and a unit, e.g. "120x60,5 x 75 cm". The decimal separator is "." or ",".
NUMBER = "[0-9]++(?:[.,][0-9]++)?"
SIZE_PATTERN = rf"(?i)\A *+{NUMBER}(?: *+[x×] *+{NUMBER}){{0,2}} *+({'|'.join(CENTIMETRES_PER_UNIT)}) *+\z"


def metric_packages(products: DataFrame) -> DataFrame:
    """Explode packages and convert measurements to cm, kg and litres, or null if invalid."""
    fields = [
        *PACKAGE_KEY,
        *MEASUREMENTS.names,
        "dimension_unit",
        "weight_unit",
        "volume_unit",
    ]
    return explode_packages(products, fields, keep=["id"]).select(
        F.col("id").alias("source_id"),
        "package_pos",
        *PACKAGE_KEY,
        *(
            convert_units(
                F.col(dim), F.col("dimension_unit"), CENTIMETRES_PER_UNIT
            ).alias(f"{dim}_cm")
            for dim in ("width", "height", "length")
        ),
        convert_units(F.col("weight"), F.col("weight_unit"), KILOGRAMS_PER_UNIT).alias(
            "weight_kg"
        ),
        convert_units(F.col("volume"), F.col("volume_unit"), LITRES_PER_UNIT).alias(
            "volume_l"
        ),
    )


def assembled_sizes(products: DataFrame) -> DataFrame:
    """Parse each product's assembled size into centimetres. Ranges and diameters are not parsed."""
    unit = F.regexp_extract(SIZE_TEXT, SIZE_PATTERN, 1)
    numbers = F.regexp_extract_all(F.translate(SIZE_TEXT, ",", "."), F.lit(NUMBER), 0)
    parsed = products.withColumns(
        {"factor": unit_factor(unit, CENTIMETRES_PER_UNIT), "numbers": numbers}
    )
    parse_status = (
        F.when(is_blank(SIZE_TEXT), "missing")
        .when(F.col("factor").isNotNull(), "parsed")
        .otherwise("unparsed")
    )
    size_cols = [
        (F.get("numbers", index).cast("double") * F.col("factor")).alias(
            f"size_{index + 1}_cm"
        )
        for index in range(3)
    ]
    return parsed.select("id", SIZE_TEXT, parse_status.alias("outcome"), *size_cols)


def package_units_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every package's measurements to centimetres, kilograms and litres."""
    return metric_packages(load(spark, data_dir, "raw_products"))


def assembled_size_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each product's assembled size from its free-text measurement field."""
    return assembled_sizes(load(spark, data_dir, "raw_products"))
