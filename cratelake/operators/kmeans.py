"""Two-dimensional k-means for many groups at once.

MLlib fits one model per call, and one task per group would not scale to large groups. Here each
Lloyd iteration is one aggregation over the points of all groups that have not yet converged. Good
initial centres, fitted on a summary of bounded size, keep the number of iterations low.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cratelake.operators.grouping import collect_in_order
from cratelake.operators.joins import lookup_join
from cratelake.operators.skew import hot_keys
from cratelake.schemas import DOUBLE, build_struct
from cratelake.workspace import materialize

# A group's initial centres are fitted on at most this many weighted points.
SUMMARY_POINTS = 4096
SUMMARY_STEPS = 30


def cluster_groups(
    points: DataFrame, group: str, k: int, tolerance: float = 0.005
) -> DataFrame:
    """Split the distinct points (``x``, ``y``) of each non-null ``group`` into ``k`` clusters.

    Adds a zero-based ``cluster`` and its ``centre``. Every point is assigned to its nearest centre
    and no cluster is empty; a group with fewer than ``k`` points gets one cluster per point. At
    convergence, moving the centres to their cluster means would reduce a group's squared error by
    a fraction of at most ``tolerance``.
    """
    if k < 1 or tolerance <= 0:
        raise ValueError(f"Cannot settle {k} clusters to a tolerance of {tolerance}.")
    points = materialize(points.select(group, "x", "y").distinct(), "points")
    [hot] = hot_keys([points], [group])

    def assign(centres: DataFrame) -> DataFrame:
        return _with_nearest_centre(
            lookup_join(points, centres, [group], "inner", hot), group, k
        )

    active = materialize(_initialize_centres(points, group, k), "centres")
    converged = active.limit(0)
    # The loop terminates because each iteration fills an empty cluster or reduces the error by
    # more than the tolerance.
    while not active.isEmpty():
        updated = materialize(
            _run_lloyd_iteration(assign(active), group, k, tolerance), "centres"
        )
        converged = converged.union(updated.where("settled").drop("settled"))
        active = updated.where("NOT settled").drop("settled")
    return assign(converged).drop("error")


def _with_nearest_centre(points: DataFrame, group: str, k: int) -> DataFrame:
    """Assign each point to the nearest of its ``centres``; ``error`` is the squared distance."""
    errors = {
        f"error_{index}": _squared_distance("x", "y", f"get(centres, {index})")
        for index in range(k)
    }
    nearest = F.array_position(F.array(*errors), F.col("error")).cast("int") - 1
    return (
        points.withColumns(errors)
        .withColumn("error", F.array_min(F.array(*errors)))
        .withColumn("cluster", nearest)
        .select(
            group,
            "x",
            "y",
            "cluster",
            F.get("centres", "cluster").alias("centre"),
            "error",
        )
    )


def _run_lloyd_iteration(
    assigned: DataFrame, group: str, k: int, tolerance: float
) -> DataFrame:
    """Return each group's convergence flag (``settled``) and its final or updated ``centres``."""
    # Aggregate numeric columns rather than a struct to avoid sorting the points.
    farthest = [F.max_by(name, "error").alias(name) for name in ("error", "x", "y")]
    clusters = assigned.groupBy(group, "cluster", "centre").agg(
        F.count("*").alias("size"),
        F.sum("error").alias("error"),
        F.struct(F.avg("x").alias("x"), F.avg("y").alias("y")).alias("mean"),
        F.struct(*farthest).alias("farthest"),
    )
    error_reduction = F.col("size") * _squared_distance("mean.x", "mean.y", "centre")
    groups = clusters.groupBy(group).agg(
        (F.sum(error_reduction) <= tolerance * F.sum("error")).alias("steady"),
        collect_in_order("centre", "cluster").alias("centres"),
        collect_in_order("mean", "cluster").alias("means"),
        F.collect_list(F.when(F.col("size") > 1, F.col("farthest"))).alias("spare"),
    )
    # Reseed empty clusters at the points farthest from their centres.
    seeds = F.transform(
        F.sort_array("spare", asc=False), lambda point: point.dropFields("error")
    )
    next_centres = F.slice(F.concat("means", seeds), 1, k)
    has_converged = F.col("steady") & ((F.size("means") == k) | (F.size("spare") == 0))
    centres = F.when(has_converged, F.col("centres")).otherwise(next_centres)
    return groups.select(
        group, centres.alias("centres"), has_converged.alias("settled")
    )


def _initialize_centres(points: DataFrame, group: str, k: int) -> DataFrame:
    """Fit initial centres on a summary with one point per hash bucket, weighted by bucket size."""
    bucket = F.pmod(F.hash("x", "y"), F.lit(SUMMARY_POINTS)).alias("slot")
    point_hash = F.xxhash64("x", "y")
    summary = points.groupBy(group, bucket).agg(
        F.min_by("x", point_hash).alias("x"),
        F.min_by("y", point_hash).alias("y"),
        F.count("*").alias("weight"),
    )

    def fit_centres(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("slot")
        fitted = _fit_weighted_kmeans(
            (pdf.x + 1j * pdf.y).to_numpy(), pdf.weight.to_numpy(), k
        )
        centres = [{"x": centre.real, "y": centre.imag} for centre in np.sort(fitted)]
        return pd.DataFrame({group: [pdf[group].iloc[0]], "centres": [centres]})

    schema = build_struct(
        points.select(group).schema, centres=ArrayType(build_struct(x=DOUBLE, y=DOUBLE))
    )
    return summary.groupBy(group).applyInPandas(fit_centres, schema)


def _fit_weighted_kmeans(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Run weighted k-means++ and Lloyd iterations on distinct points encoded as complex numbers."""
    rng = np.random.default_rng(0)
    centres = np.empty(0, complex)
    sampling_weights = weights.astype(float)
    while len(centres) < k and sampling_weights.any():
        centres = np.append(
            centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * np.abs(points[:, None] - centres).min(axis=1) ** 2
    for _ in range(SUMMARY_STEPS):
        nearest = np.abs(points[:, None] - centres).argmin(axis=1)
        member_weights = (nearest == np.unique(nearest)[:, None]) * weights
        previous = centres
        centres = (member_weights * points).sum(axis=1) / member_weights.sum(axis=1)
        if np.array_equal(previous, centres):
            break
    return centres


def _squared_distance(x: str, y: str, centre: str) -> Column:
    return F.expr(f"pow({x} - {centre}.x, 2) + pow({y} - {centre}.y, 2)")
