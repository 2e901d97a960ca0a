"""Near-duplicate embedding detection using product quantization and exact cosine reranking.

Identical vectors are deduplicated first. Each vector is then assigned to its nearest inverted list,
with its residual encoded as byte codes. It queries its own list and any others it probes: table
lookups estimate its distance to every member, and the few remaining candidates are compared exactly.

Neither step loses recall. Two vectors in different lists lie on opposite sides of the boundary
between those lists, so one of them is within half their distance of it and probes the other list.
The threshold on the estimated distance is also widened by each member's own quantization error.

Oversized lists are split into blocks. Each task counts its links and returns one row per vector
instead of one per pair, so a large cluster of near-duplicates increases run time but not memory
use or shuffle size.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratelake.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    lists,
    map_groups,
    broadcast_with_worker_cache,
    to_bytes_and_offsets,
    to_struct_array,
)
from cratelake.llm.quantizer import POINT_BATCH_SIZE, ROUNDING_TOLERANCE, Quantizer
from cratelake.llm.vectors import as_matrix, is_valid_vector, squared_lengths
from cratelake.operators.components import find_component_roots, with_component_totals
from cratelake.operators.joins import lookup_join
from cratelake.workspace import materialize

MIN_LISTS = 4
TRAINING_ROWS_PER_LIST = 8
QUERY_BATCH_SIZE = 256


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    *,
    within: str | None = None,
    key: str = "vec_id",
    vector: str = "embedding",
    list_rows: int = 512,
    subspaces: int = 8,
    training_rows: int = 32_768,
    probe_factor: float = 1.0,
    block_rows: int = 4096,
) -> DataFrame:
    """Return ``key``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Rows are linked when their double-precision cosine similarity is at least ``threshold`` and they
    share a non-null value in the ``within`` column. A connected component's ID is its minimum key,
    and a row is kept if its key equals that ID.

    The quantizer is fitted on at most ``training_rows`` distinct vectors, the only ones collected
    to the driver, and targets ``list_rows`` comparable vectors per inverted list. All rows are
    indexed, and neither setting changes the result. A ``probe_factor`` of 1 probes enough lists to
    find every link; lower values trade recall for speed.

    Null vectors, zero vectors and vectors with null or non-finite elements are never linked, nor
    are vectors of different dimensions. Duplicate rows link to each other regardless of their keys.
    A component's ID is null only if all its keys are null. Other columns are ignored.
    """
    if (
        not -1 <= threshold <= 1
        or min(list_rows, subspaces, training_rows, block_rows) < 1
    ):
        raise ValueError("The threshold must be a cosine, and all sizes at least 1.")
    scope = F.col(within) if within else F.lit(0)
    digest = F.array(*(F.xxhash64(F.lit(seed), scope, vector) for seed in range(2)))
    rows = vectors.select(
        F.col(key).alias("key"),
        F.when(is_valid_vector(vector) & scope.isNotNull(), digest).alias("digest"),
        F.xxhash64(scope, F.size(vector)).alias("space"),
        F.col(vector).alias("vector"),
    )
    valid_rows = rows.filter(F.col("digest").isNotNull())
    distinct_vectors = valid_rows.groupBy("digest", "space", "vector").agg(
        F.count("*").alias("copies"), F.min("key").alias("least")
    )
    points = materialize(
        distinct_vectors.withColumn("node", F.monotonically_increasing_id()), "points"
    )

    results = rows.filter(F.isnull("digest")).select(
        "key", F.lit(0).cast("long"), "key"
    )
    if not points.isEmpty():
        quantizer = _fit_and_broadcast_quantizer(
            points, list_rows, subspaces, training_rows
        )
        radius = math.sqrt(2 - 2 * threshold)
        tiles = _build_tiles(
            _index(points, quantizer, probe_factor * radius / 2), block_rows
        )
        search = partial(_search_tile, quantizer=quantizer, threshold=threshold)
        tile_keys = ["space", "list", "member_block", "searcher_block"]
        tile_links = map_groups(
            tiles, tile_keys, search, "src long, dst long, links long"
        )
        totals = _aggregate_links(points, materialize(tile_links, "links"))
        joined = lookup_join(valid_rows.select("key", "digest"), totals, ["digest"])
        results = results.union(joined.select("key", "n_links", "component_id"))
    results = results.toDF(key, "n_links", "component_id")
    return results.withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))


def _fit_and_broadcast_quantizer(
    points: DataFrame, list_rows: int, subspaces: int, training_rows: int
) -> Callable[[], Quantizer]:
    space_sizes = points.groupBy("space").count()
    max_space_size, num_points = space_sizes.select(
        F.max("count"), F.sum("count")
    ).first()
    # Downsample by hash first so that each task does not send a full-size sample to the limit.
    downsampled = points.filter(
        F.pmod(F.col("digest")[0], F.lit(num_points)) < training_rows + 100
    )
    training_points = downsampled.orderBy(F.col("digest")[1]).limit(training_rows)
    sample = training_points.select("vector").toArrow()["vector"].combine_chunks()
    num_lists = min(
        math.ceil(max_space_size / list_rows), len(sample) // TRAINING_ROWS_PER_LIST
    )
    quantizer = Quantizer.fit(sample, max(num_lists, MIN_LISTS), subspaces)
    return broadcast_with_worker_cache(
        points.sparkSession, lambda fields: Quantizer(**fields), vars(quantizer)
    )


def _index(
    points: DataFrame, quantizer: Callable[[], Quantizer], probe_radius: float
) -> DataFrame:
    """Add each point's ``home`` list, ``codes``, quantization ``error`` and ``probes``."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), POINT_BATCH_SIZE):
                directions = quantizer().directions(
                    batch.slice(start, POINT_BATCH_SIZE)
                )
                list_ids, probe_mask = quantizer().assign(directions, probe_radius)
                codes, errors = quantizer().encode(directions, list_ids)
                yield to_struct_array(
                    home=list_ids.astype(np.int32),
                    codes=to_binary_array(
                        codes, np.arange(len(codes) + 1) * codes.shape[1]
                    ),
                    error=errors,
                    probes=lists(
                        np.nonzero(probe_mask)[1].astype(np.int32),
                        sizes_to_offsets(probe_mask.sum(1)),
                    ),
                )

    return_type = "struct<home: int, codes: binary, error: double, probes: array<int>>"
    encoded = points.withColumn("entry", F.arrow_udf(encode, return_type)("vector"))
    return materialize(
        encoded.select("node", "copies", "space", "vector", "entry.*"), "index"
    )


def _build_tiles(index: DataFrame, block_rows: int) -> DataFrame:
    """Pair each block of a list's members with each block of its queries (``searcher`` rows)."""
    members = index.withColumns({"list": F.col("home"), "is_member": F.lit(True)})
    queries = index.withColumn("list", F.explode("probes")).drop(
        "codes", "error", "probes"
    )
    entries = members.unionByName(queries.withColumn("is_member", F.lit(False)), True)

    roles = {"member": F.col("is_member"), "searcher": ~F.col("is_member")}
    block_counts = [
        F.greatest(F.ceil(F.count_if(has_role) / block_rows), F.lit(1)).alias(role)
        for role, has_role in roles.items()
    ]
    oversized_lists = (
        entries.groupBy("space", "list")
        .agg(*block_counts)
        .filter("member * searcher > 1")
    )
    tiles = lookup_join(
        entries, materialize(oversized_lists, "lists"), ["space", "list"]
    )
    for role, has_role in roles.items():
        tiles = tiles.withColumn(
            f"{role}_block", _assign_blocks(has_role, F.coalesce(role, F.lit(1)))
        )
    return tiles.drop(*roles)


def _assign_blocks(is_partitioned: Column, num_blocks: Column) -> Column:
    """Hash each row matching ``is_partitioned`` to one block and replicate the rest to all blocks."""
    hash_block = F.array(F.pmod(F.xxhash64("node"), num_blocks))
    return F.explode(
        F.when(is_partitioned, hash_block).otherwise(
            F.sequence(F.lit(0), num_blocks - 1)
        )
    )


def _search_tile(
    tile: pa.RecordBatch, quantizer: Callable[[], Quantizer], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each linked node ``src`` with its local component root ``dst`` and ``links`` count."""
    members = tile.filter(tile["is_member"])
    queries = tile.filter(pc.invert(tile["is_member"]))
    if not len(members):
        return
    nodes, first_indices = np.unique(tile["node"].to_numpy(), return_index=True)
    copies = tile["copies"].to_numpy()[first_indices]
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    member_indices = np.searchsorted(nodes, members["node"].to_numpy())
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        query_batch = queries.slice(start, QUERY_BATCH_SIZE)
        candidate_mask = _find_candidates(
            members, query_batch, quantizer(), math.sqrt(2 - 2 * threshold)
        )
        candidate_mask &= _canonical_pair_mask(members, query_batch)
        matched_members, matched_queries = _rerank(
            members, query_batch, candidate_mask, threshold
        )
        query_indices = np.searchsorted(nodes, query_batch["node"].to_numpy())
        src = member_indices[matched_members]
        dst = query_indices[matched_queries]
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        roots = find_component_roots(roots[src], roots[dst], len(nodes))[roots]
    yield pa.record_batch(
        {"src": nodes, "dst": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _find_candidates(
    members: pa.RecordBatch,
    queries: pa.RecordBatch,
    quantizer: Quantizer,
    radius: float,
) -> np.ndarray:
    """Return a members-by-queries mask of the pairs not ruled out by their estimated distance."""
    codes = to_bytes_and_offsets(members["codes"])[0].reshape(len(members), -1)
    directions = quantizer.directions(queries["vector"])
    approx_distances = quantizer.asymmetric_distances(
        directions, members["list"][0].as_py(), codes
    )
    return (
        approx_distances
        <= (np.square(radius + members["error"].to_numpy()) + ROUNDING_TOLERANCE)[
            :, None
        ]
    )


def _canonical_pair_mask(
    members: pa.RecordBatch, queries: pa.RecordBatch
) -> np.ndarray:
    """Deduplicate pairs that probe each other's lists, keeping the lower node ID as the query."""
    list_ids, query_list_indices = np.unique(
        queries["home"].to_numpy(), return_inverse=True
    )
    probes = members["probes"].flatten().to_numpy()
    is_query_list = np.isin(probes, list_ids)
    member_indices = pc.list_parent_indices(members["probes"]).to_numpy()[is_query_list]
    reverse_probe_mask = np.zeros((len(members), len(list_ids)), bool)
    reverse_probe_mask[
        member_indices, np.searchsorted(list_ids, probes[is_query_list])
    ] = True
    query_has_lower_id = (
        queries["node"].to_numpy() < members["node"].to_numpy()[:, None]
    )
    return query_has_lower_id | ~reverse_probe_mask[:, query_list_indices]


def _rerank(
    members: pa.RecordBatch,
    queries: pa.RecordBatch,
    candidate_mask: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return member and query indices of candidates whose exact cosine meets the threshold."""
    rows = np.flatnonzero(candidate_mask.any(1))
    columns = np.flatnonzero(candidate_mask.any(0))
    if not len(rows):
        return rows, columns
    left = as_matrix(members["vector"].take(rows))
    right = as_matrix(queries["vector"].take(columns))
    cosines = (
        left
        @ right.T
        / np.sqrt(np.outer(squared_lengths(left), squared_lengths(right)))
    )
    matched_rows, matched_columns = np.nonzero(
        candidate_mask[np.ix_(rows, columns)] & (cosines >= threshold)
    )
    return rows[matched_rows], columns[matched_columns]


def _aggregate_links(points: DataFrame, tile_links: DataFrame) -> DataFrame:
    """Return the per-row link count and component ID for each distinct vector's ``digest``."""
    link_counts = tile_links.groupBy(F.col("src").alias("node")).agg(
        F.sum("links").alias("links")
    )
    nodes = points.select("node", "digest", "copies", "least").join(
        link_counts, "node", "left"
    )
    edges = tile_links.filter(F.col("src") != F.col("dst"))
    totals = with_component_totals(
        nodes, "node", edges, {"component_id": F.min("least")}
    )
    n_links = F.zeroifnull("links") + F.col("copies") - 1
    return totals.select("digest", n_links.alias("n_links"), "component_id")
