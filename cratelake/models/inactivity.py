"""Logistic regression model that predicts client inactivity.

Occupations are feature-hashed, so the model size is fixed regardless of their cardinality.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratelake.models.holdout import held_out_by_text, is_training_row
from cratelake.sources.tables import load
from cratelake.views import ACTIVE

INACTIVE = "inactive"

DATE_COLUMNS = ("created_at", "date_of_birth")
OCCUPATION_HASH_BUCKETS = 1024

# L2 regularization strength, measured in examples. It shrinks rare occupations towards the mean.
PRIOR_EXAMPLES = 5.0

# The 1st, 50th and 99th percentiles of each date column, in days since the Unix epoch.
DateRanges = dict[str, list[int]]


@dataclass(frozen=True)
class InactivityModel:
    """Training date percentile ranges, and the regression fitted on dates clipped to them."""

    ranges: DateRanges
    regression: PipelineModel | None
    base_rate: float

    @classmethod
    def fit(cls, training: DataFrame) -> "InactivityModel":
        """Fit the model on client rows with a boolean ``inactive`` label."""
        percentiles = [
            F.percentile_approx(F.unix_date(name), [0.01, 0.5, 0.99])
            for name in DATE_COLUMNS
        ]
        summary = training.agg(F.count("*"), F.count_if("inactive"), *percentiles)
        num_rows, num_inactive, *date_percentiles = summary.first()
        ranges = {
            name: days or [0, 0, 0]
            for name, days in zip(DATE_COLUMNS, date_percentiles)
        }
        base_rate = (num_inactive + 1) / (num_rows + 2)
        if num_inactive in (0, num_rows):
            return cls(ranges, None, base_rate)
        features = _numeric_features(ranges)
        stages = [
            FeatureHasher(
                inputCols=["occupation"],
                outputCol="job",
                numFeatures=OCCUPATION_HASH_BUCKETS,
            ),
            VectorAssembler(inputCols=[*features, "job"], outputCol="features"),
            LogisticRegression(
                regParam=PRIOR_EXAMPLES / num_rows,
                standardization=False,
                maxIter=30,
                tol=1e-4,
            ),
        ]
        examples = training.withColumns(
            features | {"label": F.col("inactive").cast("double")}
        )
        return cls(ranges, Pipeline(stages=stages).fit(examples), base_rate)

    def predict(self, clients: DataFrame) -> DataFrame:
        """Add each client's ``risk``, the probability of being inactive."""
        if self.regression is None:
            return clients.withColumn("risk", F.lit(self.base_rate))
        scored = self.regression.transform(
            clients.withColumns(_numeric_features(self.ranges))
        )
        return scored.select(
            *clients.columns, vector_to_array("probability")[1].alias("risk")
        )


def client_inactivity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the risk that a client becomes inactive and so drops out of the silver table."""
    clients = (
        load(spark, data_dir, "raw_clients")
        .filter(F.col("client_id").isNotNull() & F.col("status").isin(ACTIVE, INACTIVE))
        .select(
            "*",
            (F.col("status") == INACTIVE).alias("inactive"),
            held_out_by_text("client_id"),
        )
    )
    scored = InactivityModel.fit(clients.filter(is_training_row("inactive"))).predict(
        clients
    )
    return scored.select("client_id", "inactive", "held_out", "risk")


def _numeric_features(ranges: DateRanges) -> dict[str, Column]:
    """Build scaled date offsets from the median, plus missing-value indicators.

    Dates are clipped to their percentile range, so outliers such as a birth date in the next
    century do not distort the model.
    """
    features = {"no_email": F.col("email").isNull().cast("double")}
    for name, (low, median, high) in ranges.items():
        day = F.coalesce(F.unix_date(name), F.lit(median))
        clipped_day = F.least(F.greatest(day, F.lit(low)), F.lit(high))
        features[f"{name}_offset"] = 4 * (clipped_day - median) / max(high - low, 1)
        features[f"no_{name}"] = F.col(name).isNull().cast("double")
    return features
