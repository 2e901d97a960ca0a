"""Exact geospatial k-nearest-neighbour (kNN) search for any point density.

A fixed grid would compare all pairs in a dense cell. Instead, each point's search radius is first
bounded using adjacent points on a space-filling curve, and the point then queries the grid level
that matches that radius. Dense areas use small cells and sparse areas use large cells, so the
number of comparisons grows linearly with the number of points rather than quadratically.

The search explodes each point into many rows, so it runs after the shuffle: each partition holds
whole map tiles, each with a buffer of surrounding points. Only tiles that are too large for one
task are distributed across tasks, by shuffling their cells.
"""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratelake.functions.geo import cartesian_m, distance_m
from cratelake.operators.joins import lookup_join
from cratelake.operators.skew import transform_by_group_size
from cratelake.session import get_parallelism
from cratelake.workspace import materialize

AXES = ("x", "y", "z")

# Cells at each grid level are 2^LEVEL_BITS times narrower than at the previous level. Every level
# in use replicates the points, which is far more expensive than a comparison.
LEVEL_BITS = 3
FINEST_LEVEL = 7

# Narrower tiles have more buffer overhead, while wider tiles are more prone to skew.
TILE_WIDTH_IN_RADII = 16

# A task holds its tiles' query points in memory, so the task count scales with the point count.
POINTS_PER_TASK = 50_000

# Added to every search radius so floating-point error cannot exclude a neighbour on the boundary.
DISTANCE_EPSILON_M = 1e-6

# Shifts and masks that move the bits of a 32-bit number to the even positions of a 64-bit one.
BIT_INTERLEAVE_STEPS = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def nearest_neighbors(points: DataFrame, k: int, radius_m: float) -> DataFrame:
    """Find the ``k`` nearest other points within ``radius_m`` of each distinct (lat, lon).

    Returns lat, lon, neighbor_rank, neighbor_lat, neighbor_lon and distance_m. Distance ties are
    broken by the neighbour's coordinates.
    """
    if k < 1 or radius_m <= 0:
        raise ValueError(f"Cannot look for {k} neighbours within {radius_m} metres.")
    distinct_points = materialize(points.select("lat", "lon").distinct(), "points")
    num_partitions = max(
        get_parallelism(points.sparkSession),
        math.ceil(distinct_points.count() / POINTS_PER_TASK),
    )
    return transform_by_group_size(
        _assign_tiles(distinct_points, radius_m),
        ["tile"],
        small=lambda tiles: _search_small_tiles(
            tiles.repartitionById(num_partitions, "tile"), k, radius_m
        ),
        large=lambda tiles: _search_large_tiles(tiles, k, radius_m),
    )


def _assign_tiles(points: DataFrame, radius_m: float) -> DataFrame:
    """Assign each point to its own ``tile``, flagged ``inside``, and all others within the radius.

    Tiles whose hashes collide are treated as one tile.
    """
    buffer_m = radius_m + DISTANCE_EPSILON_M

    def get_tile_id(offsets: Sequence[int]) -> Column:
        shifted = (
            F.col(axis) + offset * buffer_m for axis, offset in zip(AXES, offsets)
        )
        return F.hash(
            *(F.floor(coord / (TILE_WIDTH_IN_RADII * buffer_m)) for coord in shifted)
        )

    tile_ids = F.array_distinct(
        F.array(*map(get_tile_id, product((-1, 1), repeat=len(AXES))))
    )
    tiled_df = _with_cartesian_coordinates(points).withColumn(
        "tile", F.explode(tile_ids)
    )
    return tiled_df.select(
        "tile", "lat", "lon", (F.col("tile") == get_tile_id((0, 0, 0))).alias("inside")
    )


def _search_small_tiles(tiles: DataFrame, k: int, radius_m: float) -> DataFrame:
    """Search tiles that each sit in one partition. Every key includes the tile to avoid shuffles."""
    bounded_df = _with_search_radius(tiles.filter("inside"), "tile", k, radius_m)
    queries = _assign_query_cells(bounded_df, radius_m, ["tile"]).hint("shuffle_hash")
    # Candidates are the streamed side of the hash join, so an unused level costs only a lookup.
    # Sorting by latitude makes consecutive rows probe the same cells, which is much faster.
    levels = list(range(FINEST_LEVEL + 1))
    candidates = _assign_candidate_cells(
        tiles.sortWithinPartitions("lat", "lon"), levels, radius_m, ["tile"]
    )
    pairs = lookup_join(candidates, queries, ["tile", "cell"], "inner", hot=None)
    return _select_k_nearest(pairs, k, radius_m, ["tile"])


def _search_large_tiles(tiles: DataFrame, k: int, radius_m: float) -> DataFrame:
    """Search tiles of any size together: range-partition by Z-order, then join on grid cell."""
    points = tiles.groupBy("lat", "lon").agg(F.bool_or("inside").alias("inside"))
    bounded_df = materialize(
        _with_search_radius(_range_partition_by_z_order(points), "range", k, radius_m),
        "reach",
    )
    levels = bounded_df.agg(F.collect_set("level")).first()[0] or [0]

    # Force a sort-merge join: Spark would base a broadcast on the size before the cell explode.
    queries = _assign_query_cells(bounded_df.filter("inside"), radius_m).hint("merge")
    # A cell may have many candidates but has few query points, since dense areas query finer cells.
    pairs = lookup_join(
        _assign_candidate_cells(bounded_df, levels, radius_m),
        queries,
        ["cell"],
        "inner",
    )
    return _select_k_nearest(pairs, k, radius_m)


def _select_k_nearest(
    pairs: DataFrame, k: int, radius_m: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Select the ``k`` nearest candidates for each query point."""
    lat, lon, neighbor_lat, neighbor_lon = map(
        F.col, ("lat", "lon", "neighbor_lat", "neighbor_lon")
    )
    in_search_radius = _chord_distance(
        [F.col(f"neighbor_{axis}") for axis in AXES]
    ) <= F.col("reach")
    candidates = pairs.filter(
        in_search_radius & ((lat != neighbor_lat) | (lon != neighbor_lon))
    )
    # If this window needs a shuffle, Spark also applies the rank filter on the map side.
    distance_window = Window.partitionBy(lat, lon, *keys).orderBy(
        "distance_m", neighbor_lat, neighbor_lon
    )
    return (
        candidates.withColumn(
            "distance_m", distance_m(lat, lon, neighbor_lat, neighbor_lon)
        )
        .withColumn("neighbor_rank", F.row_number().over(distance_window))
        .filter((F.col("neighbor_rank") <= k) & (F.col("distance_m") <= radius_m))
        .select(lat, lon, "neighbor_rank", neighbor_lat, neighbor_lon, "distance_m")
    )


def _range_partition_by_z_order(points: DataFrame) -> DataFrame:
    """Split points into roughly equal partitions, each holding one Z-order ``range``."""
    num_partitions = get_parallelism(points.sparkSession)
    partitioned_df = (
        _with_z_order(points).repartitionByRange(num_partitions, "curve").drop("curve")
    )
    return partitioned_df.withColumn("range", F.spark_partition_id()).repartitionById(
        num_partitions, "range"
    )


def _with_search_radius(
    points: DataFrame, partition_col: str, k: int, radius_m: float
) -> DataFrame:
    """Add ``reach``, a Euclidean radius covering the point's neighbours, and its grid ``level``.

    The k-th nearest distance in any subset of other points is an upper bound on the true one.
    Z-order only tightens the bound, so ``partition_col`` boundaries add a little work but do not
    affect correctness.
    """
    coords_df = _with_cartesian_coordinates(_with_z_order(points))
    z_order_window = Window.partitionBy(partition_col).orderBy("curve", "lat", "lon")
    offsets = [offset for offset in range(-k, k + 1) if offset]
    chords = [
        _chord_distance([F.lag(axis, offset).over(z_order_window) for axis in AXES])
        for offset in offsets
    ]
    max_radius = F.lit(float(radius_m))
    kth_distance = F.sort_array(
        F.array(*(F.coalesce(chord, max_radius) for chord in chords))
    )[k - 1]
    # Capping last makes the result non-nullable, so a join need not recompute it for a null check.
    search_radius = F.least(kth_distance, max_radius) + DISTANCE_EPSILON_M
    level = F.floor(F.log2(radius_m / F.col("reach")) / LEVEL_BITS).cast("int")
    return coords_df.select(*points.columns, search_radius.alias("reach")).withColumn(
        "level", F.greatest(F.least(level, F.lit(FINEST_LEVEL)), F.lit(0))
    )


def _with_z_order(points: DataFrame) -> DataFrame:
    """Add each point's Z-order index as ``curve``, at a resolution of about two centimetres."""
    steps_per_degree = (2**31 - 1) / 360
    bit_cols = {
        f"{coord}_bits": ((F.col(coord).cast("double") + 180) * steps_per_degree).cast(
            "bigint"
        )
        for coord in ("lat", "lon")
    }
    bits_df = points.withColumns(bit_cols)
    for shift, mask in BIT_INTERLEAVE_STEPS:
        unmasked = {
            name: F.shiftleft(name, shift).bitwiseOR(F.col(name)) for name in bit_cols
        }
        bits_df = bits_df.withColumns(
            {name: unmasked[name].bitwiseAND(mask) for name in bit_cols}
        )
    z_index = F.shiftleft("lat_bits", 1).bitwiseOR(F.col("lon_bits"))
    return bits_df.select(*points.columns, z_index.alias("curve"))


def _assign_candidate_cells(
    points: DataFrame, levels: list[int], radius_m: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Assign each candidate point to its containing cell at each of the grid ``levels``."""
    exploded_df = _with_cartesian_coordinates(points).withColumn(
        "level", F.explode(F.lit(levels))
    )
    width = _cell_width(radius_m)
    cell_id = F.xxhash64("level", *(F.floor(F.col(axis) / width) for axis in AXES))
    neighbor_cols = [
        F.col(name).alias(f"neighbor_{name}") for name in ("lat", "lon", *AXES)
    ]
    return exploded_df.select(*keys, cell_id.alias("cell"), *neighbor_cols)


def _assign_query_cells(
    points: DataFrame, radius_m: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Assign each query point to the cells its radius overlaps at its level: one or two per axis."""
    queries = _with_cartesian_coordinates(points)
    width = _cell_width(radius_m)
    search_radius = F.col("reach")
    for axis in AXES:
        first = F.floor((F.col(axis) - search_radius) / width)
        last = F.floor((F.col(axis) + search_radius) / width)
        queries = queries.withColumn(f"cell_{axis}", F.explode(F.sequence(first, last)))
    cell_id = F.xxhash64("level", *(f"cell_{axis}" for axis in AXES))
    return queries.select(*keys, cell_id.alias("cell"), "lat", "lon", *AXES, "reach")


def _with_cartesian_coordinates(points: DataFrame) -> DataFrame:
    return points.withColumns(dict(zip(AXES, cartesian_m(F.col("lat"), F.col("lon")))))


def _cell_width(radius_m: float) -> Column:
    return 2.0 * radius_m / F.expr(f"shiftleft(1, level * {LEVEL_BITS})")


def _chord_distance(other_coords: list[Column]) -> Column:
    """Return the Euclidean distance to another point, which preserves great-circle ordering."""
    dx, dy, dz = (F.col(axis) - coord for axis, coord in zip(AXES, other_coords))
    return F.sqrt(dx * dx + dy * dy + dz * dz)
