"""Approximate nearest neighbours with a vantage-point tree per shard (Yianilos, 1993).

Vectors are hash-partitioned by ID into shards, and queries into blocks, so dense clusters do not
cause skew. Each task builds the tree for one shard and searches it for a whole block of queries.
Only each shard's top k results per query are shuffled for the final merge.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratelake.llm.batches import run_offsets
from cratelake.llm.vectors import (
    as_matrix,
    is_valid_vector,
    squared_distances,
    squared_lengths,
)
from cratelake.workspace import materialize

# Target number of vector components per shard or query block: 32 MB in double precision.
SHARD_VALUES = 1 << 22
MIN_SHARDS = 8
QUERY_BATCH_SIZE = 1024

# Relative tolerance on the bounds, so floating-point error never prunes a true neighbour.
ROUNDING_TOLERANCE = 1e-9


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    relaxation: float = 2.0,
    key: str = "vec_id",
    vector: str = "embedding",
    leaf_size: int = 64,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours by Euclidean distance.

    Returns the columns ``query_id``, ``rank``, ``key`` and ``score``.

    A branch is pruned when its triangle-inequality lower bound exceeds the current k-th best
    distance divided by ``relaxation``. At 1 the search is exact; otherwise the distance at each
    rank is within that factor of the true one. Scores are always exact, and ties are broken by the
    smaller key.

    Both inputs need an integer ``key`` column and a ``vector`` column; other columns are ignored.
    A query never matches its own key, and returns fewer than ``k`` rows if there are too few
    candidates. Null keys, and vectors that are null, zero or contain null or non-finite components,
    are filtered out. Vectors of different dimensions are never compared. Duplicate keys are
    deduplicated, keeping the lexicographically smallest vector.
    """
    if k < 1 or leaf_size < 1 or relaxation < 1:
        raise ValueError(
            "The neighbours, the leaf size and the relaxation must be at least 1."
        )
    index_df, n_shards = _partition_vectors(
        vectors, key, vector, shard_values, MIN_SHARDS
    )
    query_df, n_blocks = _partition_vectors(queries, key, vector, shard_values, 1)
    index_df = index_df.withColumnRenamed("part", "shard").withColumn(
        "block", _explode_partition_ids(n_blocks)
    )
    query_df = query_df.withColumnRenamed("part", "block").withColumn(
        "shard", _explode_partition_ids(n_shards)
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_ids = block["id"].to_numpy()
        ids = np.zeros((len(block), k), np.int64)
        scores = np.full((len(block), k), np.inf)
        if len(shard) and len(block):
            shard = shard.sort_by("id")
            tree = build_tree(
                shard["id"].to_numpy(), as_matrix(shard["vector"]), leaf_size
            )
            for start in range(0, len(block), QUERY_BATCH_SIZE):
                rows = slice(start, start + QUERY_BATCH_SIZE)
                points = as_matrix(block["vector"][rows])
                TreeSearch(query_ids[rows], points, ids[rows], scores[rows]).run(
                    tree, relaxation
                )
        found = np.isfinite(scores)
        matched_query_ids = query_ids[np.nonzero(found)[0]]
        return pa.table(
            {"query_id": matched_query_ids, "id": ids[found], "score": scores[found]}
        )

    group_keys = ["length", "shard", "block"]
    cogrouped = index_df.groupBy(*group_keys).cogroup(query_df.groupBy(*group_keys))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return (
        cogrouped.applyInArrow(search_shard, "query_id long, id long, score double")
        .select("query_id", rank.alias("rank"), F.col("id").alias(key), "score")
        .filter(F.col("rank") <= k)
    )


@dataclass(frozen=True)
class Leaf:
    ids: np.ndarray
    points: np.ndarray


@dataclass(frozen=True)
class Branch:
    """A split on distance to ``vantage``: ``inner`` points <= ``radius`` <= ``outer`` points."""

    vantage: np.ndarray
    radius: float
    inner: "Branch | Leaf"
    outer: "Branch | Leaf"


def build_tree(ids: np.ndarray, points: np.ndarray, leaf_size: int) -> Branch | Leaf:
    """Build a tree by splitting at the median distance rank, so duplicates cannot unbalance it."""
    if len(ids) <= leaf_size:
        return Leaf(ids, points)
    # Choose an outlying vantage point: its distances vary the most, which improves pruning.
    vantage = points[np.argmax(_distances(points, points[0]))].copy()
    distances = _distances(points, vantage)
    halves = np.array_split(np.argsort(distances, kind="stable"), 2)
    inner, outer = (build_tree(ids[half], points[half], leaf_size) for half in halves)
    return Branch(vantage, distances[halves[0][-1]], inner, outer)


@dataclass(frozen=True)
class TreeSearch:
    """A batched tree search that updates each query's row of ``ids`` and ``scores`` in place."""

    query_ids: np.ndarray
    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def run(self, tree: Branch | Leaf, relaxation: float) -> int:
        """Run the search and return the total number of points scanned across all queries.

        The first pass scans the leaf that contains each query to get an initial pruning bound.
        """
        query_idx = np.arange(len(self.queries))
        root_args = (
            tree,
            query_idx,
            np.zeros(len(query_idx)),
            np.ones(len(query_idx), bool),
        )
        return sum(
            self._walk(*root_args, relaxation, first_pass)
            for first_pass in (True, False)
        )

    def _walk(
        self,
        node: Branch | Leaf,
        active: np.ndarray,
        bound: np.ndarray,
        in_node: np.ndarray,
        relaxation: float,
        first_pass: bool,
    ) -> int:
        """Traverse ``node`` for the ``active`` queries, given a lower ``bound`` on the distance."""
        should_visit = (
            in_node if first_pass else bound * relaxation <= self.scores[active, -1]
        )
        active = active[should_visit]
        bound = bound[should_visit]
        in_node = in_node[should_visit]
        if not len(active):
            return 0
        if isinstance(node, Leaf):
            return self._scan(node, active[in_node == first_pass])
        margin = _distances(self.queries[active], node.vantage) - node.radius
        tol = ROUNDING_TOLERANCE * (np.abs(margin) + node.radius)
        inside, scanned = margin <= 0, 0
        for child, gap, mask in (node.inner, margin, inside), (
            node.outer,
            -margin,
            ~inside,
        ):
            new_bound = np.maximum(bound, gap - tol)
            scanned += self._walk(
                child, active, new_bound, in_node & mask, relaxation, first_pass
            )
        return scanned

    def _scan(self, leaf: Leaf, active: np.ndarray) -> int:
        """Prefilter a leaf with a matrix product, then compute exact distances for candidates."""
        queries = self.queries[active]
        tol = ROUNDING_TOLERANCE * (
            squared_lengths(queries) + squared_lengths(leaf.points).max()
        )
        threshold = self.scores[active, -1] ** 2 + tol
        is_candidate = squared_distances(queries, leaf.points) <= threshold[:, None]
        rows, columns = np.nonzero(
            is_candidate & (self.query_ids[active, None] != leaf.ids)
        )
        exact_distances = _distances(queries[rows], leaf.points[columns])
        self._offer(active[rows], leaf.ids[columns], exact_distances)
        return is_candidate.size

    def _offer(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        affected = np.unique(query_idx)
        k = self.ids.shape[1]
        query_idx = np.concatenate([np.repeat(affected, k), query_idx])
        ids = np.concatenate([self.ids[affected].ravel(), ids])
        scores = np.concatenate([self.scores[affected].ravel(), scores])
        order = np.lexsort((ids, scores, query_idx))
        top_k = order[run_offsets(query_idx[order])[:-1, None] + np.arange(k)]
        self.ids[affected], self.scores[affected] = ids[top_k], scores[top_k]


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - others).sum(1))


def _partition_vectors(
    df: DataFrame, key: str, vector: str, values_per_partition: int, min_partitions: int
) -> tuple[DataFrame, int]:
    """Return valid, deduplicated vectors with ``length`` and ``part``, and the partition count."""
    valid_df = df.filter(F.col(key).isNotNull() & is_valid_vector(vector))
    projected = valid_df.select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    deduped = projected.groupBy("id").agg(F.min("vector").alias("vector"))
    deduped = materialize(deduped.withColumn("length", F.size("vector")), "vectors")
    [n_values] = deduped.select(F.zeroifnull(F.sum("length"))).first()
    n_parts = max(math.ceil(n_values / values_per_partition), min_partitions)
    return (
        deduped.withColumn(
            "part", F.pmod(F.xxhash64("id"), F.lit(n_parts)).cast("int")
        ),
        n_parts,
    )


def _explode_partition_ids(n_parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1)))
