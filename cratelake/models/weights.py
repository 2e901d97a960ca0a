"""Predict package weight as volume times the typical density of the package type.

Densities are medians in log space, so they are robust to a few mistyped weights. Types with few
examples are shrunk towards the overall density, and unseen types fall back to it.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratelake.functions.units import is_positive
from cratelake.models.holdout import held_out_by_number, is_training_row
from cratelake.operators.joins import lookup_join
from cratelake.sources.tables import load
from cratelake.views import explode_packages
from cratelake.workspace import materialize

DIMENSION_COLUMNS = ("width", "height", "length")

# Pseudo-count given to the overall density when smoothing each type's density.
PRIOR_EXAMPLES = 0.5

# The logarithm of 0.3 kg per litre, in kg per cubic centimetre; used only without training data.
DEFAULT_LOG_DENSITY = -8.1


@dataclass(frozen=True)
class WeightModel:
    """A materialized table of log densities by package type, and the overall log density."""

    by_type: DataFrame
    overall: float

    @classmethod
    def fit(cls, training: DataFrame) -> "WeightModel":
        """Fit on packages with a ``type_name``, dimensions in centimetres and a ``weight_kg``."""
        median = F.percentile_approx(F.log("weight_kg") - _log_volume(), 0.5)
        overall = training.agg(F.coalesce(median, F.lit(DEFAULT_LOG_DENSITY))).first()[
            0
        ]
        num_rows = F.count("*")
        smoothed = (num_rows * median + PRIOR_EXAMPLES * overall) / (
            num_rows + PRIOR_EXAMPLES
        )
        by_type = training.groupBy("type_name").agg(smoothed.alias("log_density"))
        return cls(materialize(by_type, "weight-model"), overall)

    def predict(self, packages: DataFrame) -> DataFrame:
        """Add each package's ``predicted_kg``."""
        weight = F.exp(F.coalesce("log_density", F.lit(self.overall)) + _log_volume())
        with_density = lookup_join(packages, self.by_type, ["type_name"])
        return with_density.select(*packages.columns, weight.alias("predicted_kg"))


def get_measured_packages(products: DataFrame) -> DataFrame:
    """Return packages with three valid dimensions in centimetres; invalid weights become null."""
    fields = [
        "type_name",
        *DIMENSION_COLUMNS,
        "dimension_unit",
        "weight",
        "weight_unit",
    ]
    packages = explode_packages(
        products,
        fields,
        keep=[F.col("id").alias("source_id"), held_out_by_number("id")],
    )
    has_dimensions = reduce(
        Column.__and__, (is_positive(F.col(dim)) for dim in DIMENSION_COLUMNS)
    )
    has_weight = (F.col("weight_unit") == "kg") & is_positive(F.col("weight"))
    return (
        packages.filter((F.col("dimension_unit") == "cm") & has_dimensions)
        .withColumn("weight_kg", F.when(has_weight, F.col("weight")))
        .drop("dimension_unit", "weight", "weight_unit")
    )


def package_weight_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each package's weight from its type and dimensions, to impute missing weights."""
    packages = get_measured_packages(load(spark, data_dir, "raw_products"))
    scored = WeightModel.fit(packages.filter(is_training_row("weight_kg"))).predict(
        packages
    )
    return scored.select(
        "source_id", "package_pos", "weight_kg", "held_out", "predicted_kg"
    )


def _log_volume() -> Column:
    return reduce(Column.__add__, map(F.log, DIMENSION_COLUMNS))
