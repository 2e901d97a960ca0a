"""Connected components by iterative graph contraction.

Each pass range-partitions the edges into partitions of bounded size, which also splits the edges of
high-degree nodes. Every task contracts its subgraph to one root per local component. A node that
appears in several partitions links its local roots, and those links are the edges of the next pass.
The edge count never grows, and because roots are chosen by a new hash in each pass, long chains
shrink by a constant fraction each time. Every pass is materialized, so losing an executor never
recomputes an earlier one.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratelake.operators.joins import lookup_join
from cratelake.schemas import build_struct
from cratelake.session import get_parallelism
from cratelake.workspace import materialize

# The maximum number of edges per task, and the minimum that justifies a task's overhead.
EDGES_PER_TASK = 1_000_000
MIN_EDGES_PER_TASK = 25_000


def get_group_bounds(members: DataFrame, node: str, group: Sequence[str]) -> DataFrame:
    """Return the minimum (``least``) and maximum (``greatest``) node of each group."""
    return members.groupBy(*group).agg(
        F.min(node).alias("least"), F.max(node).alias("greatest")
    )


def build_star_edges(
    members: DataFrame, node: str, group: Sequence[str], bounds: DataFrame | None = None
) -> DataFrame:
    """Connect each node to the minimum node of its group, avoiding all-pairs edges.

    Pass ``bounds`` to reuse an existing result of :func:`get_group_bounds`.
    """
    bounds = get_group_bounds(members, node, group) if bounds is None else bounds
    multi_node_groups = bounds.filter(F.col("least") != F.col("greatest"))
    edges = (
        lookup_join(members, multi_node_groups, group, "inner")
        .select("least", node)
        .toDF("src", "dst")
    )
    return edges.filter(F.col("src") != F.col("dst"))


def label_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` that has an edge with the representative node of its ``component``."""
    if passes := list(_contract(edges, edges_per_task)):
        # Go from the smallest graph to the largest, so each pass is joined once at its own size.
        return reduce(_propagate_labels, reversed(passes))
    return edges.select("src", "dst").toDF("node", "component").limit(0)


def with_component_totals(
    nodes: DataFrame,
    node: str,
    edges: DataFrame,
    aggs: Mapping[str, Column],
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add aggregates computed over each node's connected component. ``nodes`` must be distinct.

    ``edges`` has the columns ``src`` and ``dst``. Edges are undirected and may contain duplicates.
    """
    labels = label_components(edges, edges_per_task).withColumnRenamed("node", node)
    component = F.coalesce("component", node)
    labelled = nodes.join(labels, node, "left").withColumn("component", component)
    labelled = materialize(labelled, "components")
    summary = labelled.groupBy("component").agg(
        *(aggs[name].alias(name) for name in aggs)
    )
    return lookup_join(labelled, summary, ["component"]).select(*nodes.columns, *aggs)


def _contract(edges: DataFrame, edges_per_task: int) -> Iterator[DataFrame]:
    """Yield the node-to-root mapping of each contraction pass."""
    node_type = edges.schema["src"].dataType
    parallelism = get_parallelism(edges.sparkSession)
    for iteration in count():
        edges = materialize(edges.select("src", "dst").distinct(), "edges")
        edge_count = edges.count()
        if edge_count == 0:
            return
        min_tasks = min(parallelism, edge_count // MIN_EDGES_PER_TASK)
        num_tasks = max(math.ceil(edge_count / edges_per_task), min_tasks)
        hashes = [
            F.xxhash64(F.lit(iteration), name).alias(f"{name}_draw")
            for name in ("src", "dst")
        ]
        partitioned = (
            edges.repartitionByRange(num_tasks, "src", "dst")
            if num_tasks > 1
            else edges.coalesce(1)
        )
        local_roots = partitioned.select("src", "dst", *hashes).mapInArrow(
            _contract_locally, build_struct(node=node_type, root=node_type)
        )
        if num_tasks == 1:
            yield materialize(local_roots.toDF("node", "component"), "roots")
            return
        # A node has at most one root per task.
        root_sets = local_roots.groupBy("node").agg(
            F.collect_set("root").alias("roots")
        )
        roots = materialize(
            root_sets.withColumn("component", F.array_min("roots")), "roots"
        )
        yield roots.select("node", "component")
        root_edges = roots.select(
            F.col("component").alias("src"), F.explode("roots").alias("dst")
        )
        edges = root_edges.filter(F.col("src") != F.col("dst"))
        parallelism = 1


def _propagate_labels(later: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each root with its label from later passes, if it has one."""
    joined = lookup_join(roots, later.toDF("component", "later"), ["component"])
    return joined.select("node", F.coalesce("later", "component").alias("component"))


def _contract_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the node with the lowest hash in its local component."""
    batch_list = list(batches)
    if not batch_list:
        return
    edges = pa.Table.from_batches(batch_list)
    endpoints = pa.concat_arrays(
        edges["src"].chunks + edges["dst"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[codes] = np.concatenate(
        [edges["src_draw"].to_numpy(), edges["dst_draw"].to_numpy()]
    )
    hash_order = np.argsort(hashes, kind="stable")
    src, dst = np.split(np.argsort(hash_order)[codes], 2)
    nodes = endpoints.dictionary.take(hash_order)
    roots = nodes.take(find_component_roots(src, dst, len(nodes)))
    yield pa.record_batch({"node": nodes, "root": roots})


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Run vectorized union-find: link each root to its smallest neighbour, then compress paths."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return parent
