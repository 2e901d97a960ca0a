"""Exact similarity join for strings within edit distance 2, without comparing all pairs.

Two edits leave at least one third of a string unchanged, so only strings of similar length that
share a third are compared. If many strings share one, such as road names with a common prefix,
their group uses finer signatures: each string is split into short segments and gets one signature
per pair of omitted segments. This produces many more rows, but very few false-positive candidates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratelake.operators.joins import lookup_join
from cratelake.session import get_parallelism
from cratelake.workspace import materialize

MAX_EDITS = 2

# A group switches to segment signatures if more than this many of its strings share a third.
CROWDED_THIRD = 200

# Shorter segments mean more signatures, but far fewer false positives in a large group.
SEGMENT_LENGTH = 2

# Bounds on the segment count. Beyond them, segments are resized to still cover the whole string.
MIN_SEGMENTS = 4
MAX_SEGMENTS = 24

# Each spec is (own length minus match length, index of the third, shift). At least one unchanged
# third has no more edits than thirds before it, and likewise after it (Li et al., 2011).
BASE_THIRD_SPECS = [(0, third_index, 0) for third_index in range(3)]
CANDIDATE_THIRD_SPECS = [
    (length_diff, third_index, shift)
    for length_diff in range(-MAX_EDITS, MAX_EDITS + 1)
    for third_index in range(3)
    for shift in range(-third_index, third_index + 1)
    if abs(length_diff - shift) <= MAX_EDITS - third_index
]


def join_within_two_edits(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_col: str,
    right_col: str,
) -> DataFrame:
    """Join rows with equal ``keys`` whose strings have a Levenshtein ``distance`` of at most 2.

    Each side must be unique by key and string, with no nulls in either. The right side generates up
    to nine times as many signatures and should be the smaller one.
    """

    def join_on_signature(
        left_signatures: DataFrame, right_signatures: DataFrame
    ) -> DataFrame:
        # Force a sort-merge join: Spark would base a broadcast on the size before the explode.
        return left_signatures.join(
            right_signatures.hint("merge"), ["_signature", *keys]
        )

    def join_by_thirds(left: DataFrame, right: DataFrame) -> DataFrame:
        left_signatures = _explode_third_signatures(left, left_col, BASE_THIRD_SPECS)
        return join_on_signature(
            left_signatures,
            _explode_third_signatures(right, right_col, CANDIDATE_THIRD_SPECS),
        )

    def join_by_segments(left: DataFrame, right: DataFrame) -> DataFrame:
        left_signatures = _explode_segment_signatures(left, keys, left_col, shifts=[0])
        return join_on_signature(
            left_signatures,
            _explode_segment_signatures(right, keys, right_col, shifts=[-1, 0, 1]),
        )

    signature_counts = (
        _explode_third_signatures(left, left_col, BASE_THIRD_SPECS)
        .groupBy("_signature", *keys)
        .count()
    )
    skewed_keys = (
        signature_counts.filter(F.col("count") > CROWDED_THIRD).select(*keys).distinct()
    )
    skewed_keys = materialize(skewed_keys, "crowded-groups")
    if skewed_keys.isEmpty():
        pairs = join_by_thirds(left, right)
    else:
        regular_dfs, skewed_dfs = (
            [lookup_join(side, skewed_keys, keys, how) for side in (left, right)]
            for how in ("anti", "semi")
        )
        pairs = join_by_thirds(*regular_dfs).union(join_by_segments(*skewed_dfs))
    # The explode blocks predicate pushdown, which would compute distances before deduplication.
    distance = F.explode_outer(F.array(F.levenshtein(left_col, right_col, MAX_EDITS)))
    scored_pairs = pairs.drop("_signature").distinct().withColumn("distance", distance)
    return scored_pairs.filter(F.col("distance") >= 0)


def _explode_third_signatures(
    df: DataFrame, text_col: str, specs: list[tuple[int, int, int]]
) -> DataFrame:
    """Emit one signature row per spec, splitting into thirds by the matching string's length."""
    length_diff, third_index, shift = (F.col("_third")[i] for i in range(3))
    length = F.length(text_col).cast("bigint") - length_diff
    start, end = (
        F.floor((third_index + offset) * length / 3).cast("int") for offset in range(2)
    )
    signature = F.xxhash64(
        length, third_index, F.substr(text_col, start + shift + 1, end - start)
    )
    exploded_df = df.withColumn("_third", F.explode(F.lit(list(map(list, specs)))))
    return exploded_df.select(*df.columns, signature.alias("_signature"))


def _explode_segment_signatures(
    df: DataFrame, keys: Sequence[str], text_col: str, shifts: list[int]
) -> DataFrame:
    """Emit one row per segment signature.

    Each of the two omitted segments may differ in length from the matching string's by any of
    ``shifts``. Boundaries use the matching string's length, so both sides split at the same places.
    """
    length = F.col("_length")
    num_segments = F.col("_segments")
    first, second = F.col("_first"), F.col("_second")
    first_shift = F.col("_first_shift")
    second_shift = F.col("_second_shift")
    target_segments = F.greatest(
        F.ceil(length / SEGMENT_LENGTH).cast("int"), F.lit(MIN_SEGMENTS)
    )
    exploded_df = (
        df.repartition(get_parallelism(df.sparkSession), *keys, text_col)
        .withColumn("_first_shift", F.explode(F.lit(shifts)))
        .withColumn("_second_shift", F.explode(F.lit(shifts)))
        .withColumn(
            "_length", F.length(text_col).cast("bigint") - first_shift - second_shift
        )
        .withColumn("_segments", F.least(target_segments, F.lit(MAX_SEGMENTS)))
        .withColumn("_first", F.explode(F.sequence(F.lit(0), num_segments - 2)))
        .withColumn("_second", F.explode(F.sequence(first + 1, num_segments - 1)))
        # For adjacent segments, only the sum of their shifts matters.
        .filter((second > first + 1) | (first_shift - second_shift).between(0, 1))
    )

    def get_start(segment: Column) -> Column:
        return F.floor(segment * length / num_segments).cast("int")

    prefix = F.left(F.col(text_col), get_start(first))
    middle = F.substr(
        text_col,
        get_start(first + 1) + first_shift + 1,
        get_start(second) - get_start(first + 1),
    )
    suffix = F.substr(text_col, get_start(second + 1) + first_shift + second_shift + 1)
    signature = F.xxhash64(length, first, second, prefix, middle, suffix)
    return exploded_df.select(*df.columns, signature.alias("_signature"))
