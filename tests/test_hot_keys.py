"""Joins, ranking and quantiles stay correct and evenly partitioned under key skew."""

import math
import statistics
from random import Random

import pytest
from pyspark.sql import functions as F

from cratelake.operators import skew
from cratelake.operators.joins import balanced_join, lookup_join
from cratelake.operators.quantiles import exact_quantiles, median, percentile
from cratelake.operators.ranking import with_row_number, paginate, with_previous_value
from tests.support import assert_same_rows, list_data_files, make_df, session_settings

KEYS = ["key", "part"]

# Covers keys that are hot on the left, on the right or on both sides, unmatched keys and null keys.
LEFT_KEY_COUNTS = {
    ("a", 1): 9,
    ("b", 1): 1,
    ("c", 1): 5,
    ("d", 1): 4,
    ("e", 1): 1,
    ("f", 1): 1,
}
RIGHT_KEY_COUNTS = {
    ("a", 1): 1,
    ("b", 1): 9,
    ("c", 1): 7,
    ("e", 1): 2,
    ("g", 1): 6,
    ("h", 1): 1,
}
NULL_KEY_COUNTS = {(None, 1): 5, ("a", None): 1, (None, None): 4}


def make_keyed_df(spark, counts, value_col):
    rows = [
        (*key, i % 3)
        for key, size in (counts | NULL_KEY_COUNTS).items()
        for i in range(size)
    ]
    return make_df(spark, rows, f"key string, part int, {value_col} int")


def generate_grouped_values() -> dict[str | None, list[int]]:
    rng = Random(1)
    sizes = {"hot": 120, None: 30, "ten": 10, "two": 2, "one": 1, "": 3}
    return {group: rng.sample(range(-500, 500), size) for group, size in sizes.items()}


def create_key_value_df(spark, groups):
    rows = [(group, value) for group, values in groups.items() for value in values]
    return make_df(spark, rows, "key string, value int")


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_balanced_join_matches_standard_join(spark, any_size, how):
    left = make_keyed_df(spark, LEFT_KEY_COUNTS, "x")
    right = make_keyed_df(spark, RIGHT_KEY_COUNTS, "y")
    joined_df = balanced_join(left, right, KEYS, how)
    assert joined_df.columns == [*KEYS, "x", "y"]
    assert_same_rows(joined_df, left.join(right, KEYS, how))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_standard_join(spark, any_size, how):
    df = make_keyed_df(spark, LEFT_KEY_COUNTS, "x").withColumn(
        "tags", F.create_map(F.lit("x"), "x")
    )
    lookup_df = make_keyed_df(spark, RIGHT_KEY_COUNTS, "y").groupBy(*KEYS).count()
    assert_same_rows(
        lookup_join(df, lookup_df, KEYS, how), df.join(lookup_df, KEYS, how)
    )


def test_lookup_join_is_correct_with_hot_keys_from_another_table(spark, as_if_large):
    left = make_keyed_df(spark, LEFT_KEY_COUNTS, "x")
    right = make_keyed_df(spark, RIGHT_KEY_COUNTS, "y")
    [hot_keys_df] = skew.hot_keys([right], KEYS)
    assert_same_rows(
        lookup_join(left, right, KEYS, hot=hot_keys_df), left.join(right, KEYS, "left")
    )


@pytest.mark.parametrize("join", [balanced_join, lookup_join])
def test_skew_joins_reject_unsupported_join_types(spark, join):
    with pytest.raises(ValueError, match="not 'full'"):
        join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize("how", ["left", "right"])
def test_duplicate_rows_of_hot_key_are_spread_across_partitions(
    spark, as_if_large, how
):
    key = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).alias("key")
    skewed_df = spark.range(0, 30_000, numPartitions=40).select(key)
    lookup_df = spark.range(30_000).select(
        F.col("id").alias("key"), F.lit("x").alias("name")
    )
    settings = {
        skew.HOT_KEY_ROWS_SETTING: "200",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "20",
    }
    with session_settings(spark, settings):
        joined_df = balanced_join(skewed_df, lookup_df, ["key"], how)
        sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(sizes) < 0.12 * sum(sizes)


def test_all_hot_keys_on_both_sides_are_split(spark, as_if_large):
    def make_hot_df(num_keys, value_col):
        return (
            spark.range(3 * num_keys + 1)
            .select(F.floor(F.col("id") / 3), "id")
            .toDF("key", value_col)
        )

    left = make_hot_df(1500, "x")
    right = make_hot_df(10, "y")
    assert [
        hot_keys_df.count() for hot_keys_df in skew.hot_keys([left, right], ["key"])
    ] == [1500, 10]
    assert_same_rows(
        balanced_join(left, right, ["key"], "left"), left.join(right, "key", "left")
    )
    large_groups_df = skew.transform_by_group_size(
        left, ["key"], lambda df: df.limit(0), lambda df: df
    )
    assert large_groups_df.count() == 3 * 1500


def test_hot_key_is_detected_in_highly_compressed_input(spark, tmp_path):
    key = F.when(F.col("id") < 1000, F.col("id")).otherwise(-1).alias("key")
    spark.range(2_000_000).select(key).write.parquet(str(tmp_path / "rows"))
    assert sum(file.stat().st_size for file in list_data_files(tmp_path)) < 100_000
    [hot_keys_df] = skew.hot_keys([spark.read.parquet(str(tmp_path / "rows"))], ["key"])
    assert_same_rows(
        hot_keys_df.select("key"), spark.range(-1, 0).select(F.xxhash64("id"))
    )


def test_with_row_number_numbers_rows_per_group(spark, any_size):
    groups = generate_grouped_values()
    expected = [
        (group, value, position, len(values))
        for group, values in groups.items()
        for position, value in enumerate(sorted(values), start=1)
    ]
    assert_same_rows(
        with_row_number(create_key_value_df(spark, groups), ["key"], ["value"]),
        expected,
    )


def test_with_row_number_numbers_rows_globally_without_keys(spark):
    values = [None, *sorted(generate_grouped_values()["hot"])]
    df = make_df(spark, [(value,) for value in reversed(values)], "value int")
    expected = [
        (value, position, len(values)) for position, value in enumerate(values, start=1)
    ]
    assert_same_rows(with_row_number(df, [], ["value"]), expected)


def test_with_previous_value_returns_lag_per_group(spark, any_size):
    groups = generate_grouped_values()
    expected = [
        (group, value, previous)
        for group, values in groups.items()
        for value, previous in zip(sorted(values), [None, *sorted(values)])
    ]
    actual = with_previous_value(
        create_key_value_df(spark, groups), ["key"], ["value"], F.col("value")
    )
    assert_same_rows(actual, expected)


def test_paginate_includes_each_distinct_value_once(spark, any_size):
    groups = generate_grouped_values()
    expected = [
        (group, start // 7 + 1, sorted(values)[start : start + 7], len(values))
        for group, values in groups.items()
        for start in range(0, len(values), 7)
    ]
    df = create_key_value_df(spark, groups)
    assert_same_rows(paginate(df.union(df), ["key"], "value", 7), expected)


def test_quantiles_are_exact_with_duplicates_and_nulls(spark, any_size):
    groups = generate_grouped_values() | {"unknown": [None] * 4, "lone unknown": [None]}
    groups["hot"] += [7] * 50 + [None] * 5

    def compute_quantiles(values):
        non_null = sorted(float(value) for value in values if value is not None)
        if not non_null:
            return None, None
        return (
            statistics.median(non_null),
            non_null[math.ceil(len(non_null) * 9 / 10) - 1],
        )

    quantiles = {"middle": median("value"), "high": percentile("value", 90)}
    actual = exact_quantiles(
        create_key_value_df(spark, groups),
        ["key"],
        quantiles,
        [F.count("*").alias("n")],
    )
    assert actual.columns == ["key", "n", "middle", "high"]
    expected = [
        (key, len(values), *compute_quantiles(values)) for key, values in groups.items()
    ]
    assert_same_rows(actual, expected)
