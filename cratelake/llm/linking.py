"""Link the members of each group using a pairwise predicate, without materializing the pairs.

The returned links give the same connected components as all matching pairs would, but each task
emits fewer links than it has members. A pair is skipped only if it is already connected.

A group that is too large for one task is split into blocks. Each block is linked independently,
along with a few members replicated to every block, which connects a large cluster of
near-duplicates in linear time. Members outside the largest component are then compared against
every block, one pair of blocks per task.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratelake.llm.batches import map_groups
from cratelake.operators.components import label_components
from cratelake.operators.joins import lookup_join
from cratelake.workspace import materialize

# Takes a task's rows and returns a predicate that compares one row against others, by row index.
Matcher = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]

# Members replicated to every block of their group increase the block size by 1 / SHARED_PART.
SHARED_PART = 32


def find_spanning_links(
    members: DataFrame, matcher: Matcher, load: Column
) -> DataFrame:
    """Return ``src``, ``dst`` links that connect the matching members of each group.

    ``members`` must have ``group`` and ``node`` columns, plus any that ``matcher`` reads.
    ``load`` is the fraction of a block that a member occupies, and bounds the data per task.
    """
    members = materialize(
        members.withColumn("load", F.least(load, F.lit(1.0))), "members"
    )
    block_counts = members.groupBy("group").agg(F.ceil(F.sum("load")).alias("blocks"))
    oversized_groups = materialize(block_counts.filter(F.col("blocks") > 1), "groups")
    if oversized_groups.isEmpty():
        return _link_tiles(
            _diagonal_tiles(members.withColumn("blocks", F.lit(1))), matcher
        )
    with_block_counts = lookup_join(members, oversized_groups, ["group"]).fillna(
        {"blocks": 1}
    )
    links = _link_tiles(_diagonal_tiles(with_block_counts), matcher)
    labelled = with_block_counts.filter(F.col("blocks") > 1).join(
        label_components(links), "node", "left"
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    return links.union(
        _link_tiles(_remaining_tiles(materialize(labelled, "members")), matcher)
    )


def _diagonal_tiles(members: DataFrame) -> DataFrame:
    """Pair each block with itself, replicating a sample of members to every block."""
    is_replicated = _draw("shared", F.col("blocks") * SHARED_PART) == 0
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    assigned_blocks = F.when(is_replicated, all_blocks).otherwise(
        F.array(_draw("block", F.col("blocks")))
    )
    tile_cols = {
        "low": F.col("block"),
        "high": F.col("block"),
        "component": F.col("node"),
    }
    return members.withColumn("block", F.explode(assigned_blocks)).withColumns(
        tile_cols
    )


def _remaining_tiles(members: DataFrame) -> DataFrame:
    """Pair each block of members outside a group's largest component with every block."""
    component_loads = members.groupBy("group", "component").agg(
        F.sum("load").alias("load")
    )
    disconnected_groups = (
        component_loads.groupBy("group")
        .agg(
            F.max(F.struct("load", "component"))["component"].alias("crowd"),
            F.ceil(F.max("load")).alias("crowd_blocks"),
            F.ceil(F.sum("load") - F.max("load")).alias("stray_blocks"),
        )
        .filter(F.col("stray_blocks") > 0)
    )
    blocks_in_rest = F.col("stray_blocks")
    blocks_in_largest = F.col("crowd_blocks")
    in_largest = F.col("component") == F.col("crowd")
    block = F.when(
        in_largest, blocks_in_rest + _draw("block", blocks_in_largest)
    ).otherwise(_draw("block", blocks_in_rest))
    num_partners = F.when(in_largest, blocks_in_rest).otherwise(
        blocks_in_rest + blocks_in_largest
    )
    return (
        lookup_join(
            members, materialize(disconnected_groups, "groups"), ["group"], "inner"
        )
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )


def _draw(salt: str, num_buckets: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "node"), num_buckets)


def _link_tiles(tiles: DataFrame, matcher: Matcher) -> DataFrame:
    link_tile = partial(_link_tile, matcher=matcher)
    links = map_groups(tiles, ["group", "low", "high"], link_tile, "src long, dst long")
    return materialize(links, "links")


def _link_tile(tile: pa.RecordBatch, matcher: Matcher) -> Iterator[pa.RecordBatch]:
    """Compare members of the ``low`` block against the ``high`` block and yield spanning links."""
    nodes = tile["node"].to_numpy()
    component_ids = tile["component"].to_numpy().copy()
    block_ids = tile["block"].to_numpy()
    is_unvisited = block_ids == tile["high"][0].as_py()
    is_match, src, dst = matcher(tile), [], []
    for member in np.flatnonzero(block_ids == tile["low"][0].as_py()):
        is_unvisited[member] = False
        candidates = np.flatnonzero(
            is_unvisited & (component_ids != component_ids[member])
        )
        if len(candidates) and len(matches := candidates[is_match(member, candidates)]):
            matched_components, first_indices = np.unique(
                component_ids[matches], return_index=True
            )
            component_ids[np.isin(component_ids, matched_components)] = component_ids[
                member
            ]
            src += [member] * len(first_indices)
            dst += matches[first_indices].tolist()
    if src:
        yield pa.record_batch({"src": nodes[src], "dst": nodes[dst]})
