"""Tests that sketch estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cratelake.reports import estimates
from tests.plain_python import get_nested_field, is_usable
from tests.support import input_rows, collect_tuples


def read_package_elements(data_dir: str) -> list[dict]:
    products = input_rows(data_dir, "raw_products")
    return [
        package
        for product in products
        for package in product["packages"] or []
        if package
    ]


def test_estimates_distinct_clients_at_every_rollup_level(spark, data_dir):
    clients_by_area = defaultdict(list, {(0, None, None): []})
    for row in input_rows(data_dir, "raw_addresses"):
        areas = [
            (0, None, None),
            (1, row["country"], None),
            (2, row["country"], row["state"]),
        ]
        if row["client_id"] is not None:
            for area in areas:
                clients_by_area[area].append(row["client_id"])

    actual = collect_tuples(estimates.approx_clients_by_area(spark, data_dir))
    assert Counter(row[:3] for row in actual) == Counter(clients_by_area.keys())
    for level, country, state, row_count, estimate in actual:
        ids = clients_by_area[level, country, state]
        assert row_count == len(ids)
        assert estimate == pytest.approx(len(set(ids)), rel=0.02)


def test_sketches_from_separate_loads_are_mergeable_and_bounded_in_size(spark):
    def build_sketch(start):
        ids_df = spark.range(start, start + 200_000).select(F.col("id").cast("string"))
        area = {"country": F.lit("Velm"), "state": F.lit("East")}
        return estimates.build_client_sketches(
            ids_df.toDF("client_id").withColumns(area)
        )

    sketches_df = build_sketch(0).union(build_sketch(100_000))
    assert all(len(row.clients) < 2**15 + 100 for row in sketches_df.collect())
    merged = estimates.estimate_distinct_clients(sketches_df).collect()
    assert [row.client_estimate for row in merged] == pytest.approx(
        [300_000] * 3, rel=0.02
    )


def test_weight_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    weights_by_type = defaultdict(list)
    for package in read_package_elements(data_dir):
        weight = get_nested_field(package, "measurements.weight")
        if weight and weight["unit"] == "kg" and is_usable(weight["value"]):
            weights_by_type[package["typeName"]].append(weight["value"])

    actual = collect_tuples(estimates.approx_package_quantiles(spark, data_dir))
    assert Counter(row[0] for row in actual) == Counter(weights_by_type.keys())
    for type_name, count, *quantiles in actual:
        weights = sorted(weights_by_type[type_name])
        assert count == len(weights)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(weights, value) + 1
            max_rank = bisect_right(weights, value)
            tolerance = 0.001 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_reports_all_heavy_hitters_and_no_rare_keys(spark, data_dir):
    values_by_column = {
        "client_id": [
            row["client_id"] for row in input_rows(data_dir, "raw_addresses")
        ],
        "item_no": [package["itemNo"] for package in read_package_elements(data_dir)],
    }
    actual = collect_tuples(estimates.approx_dominant_keys(spark, data_dir))
    for column, values in values_by_column.items():
        counts = Counter(value for value in values if value is not None)
        reported = {row[1]: row[2:] for row in actual if row[0] == column}
        assert {
            key for key in counts if counts[key] >= 0.01 * counts.total()
        } <= reported.keys()
        for key, (estimate, total) in reported.items():
            assert total == counts.total()
            assert counts[key] >= 0.005 * total
            assert abs(estimate - counts[key]) <= 0.001 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    repeated = F.when(row_id % 100 == 0, "").when(row_id % 250 == 1, "rare")
    value = F.coalesce(repeated, row_id.cast("string"))
    values_df = (
        spark.range(400_000).select(F.lit("key"), value).toDF("key_name", "key_value")
    )
    [(_, key, estimate, total)] = collect_tuples(
        estimates.find_frequent_values(values_df, 0.01)
    )
    assert (key, total) == ("", 400_000)
    assert abs(estimate - 4000) <= 400
