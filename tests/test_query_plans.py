"""Tests for physical plan properties that determine whether a job scales."""

import re

import pytest

from cratelake.cleaning.measurements import assembled_sizes, metric_packages
from cratelake.delivery.stops import nearest_stops
from cratelake.operators.neighbors import nearest_neighbors
from cratelake.plans.gold import client_addresses, build_package_inventory
from cratelake.plans.silver import active_clients, flatten_products
from cratelake.quality.quarantine import check_addresses
from cratelake.quality.reconciliation import find_client_key_issues
from cratelake.reports.clients import compute_area_coverage
from cratelake.reports.products import package_usage, shipping_totals
from cratelake.sources.tables import load
from cratelake.views import with_numeric_position
from tests.support import get_physical_plan


@pytest.fixture
def bronze(spark, sample_dir):
    return lambda name: load(spark, sample_dir, f"raw_{name}")


@pytest.mark.parametrize(
    "transform, table",
    [
        (active_clients, "clients"),
        (with_numeric_position, "addresses"),
        (check_addresses, "addresses"),
        (flatten_products, "products"),
        (metric_packages, "products"),
        (assembled_sizes, "products"),
        (shipping_totals, "products"),
    ],
)
def test_row_transforms_avoid_shuffles_and_python_udfs(bronze, transform, table):
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(transform(bronze(table)))
    )


def test_gold_join_pushes_down_filters(bronze):
    plan = get_physical_plan(
        client_addresses(active_clients(bronze("clients")), bronze("addresses"))
    )
    address_filters, client_filters = re.findall(r"PushedFilters: \[(.*?)\]", plan)
    assert "IsNotNull(client_id)" in address_filters
    assert "EqualTo(status,active)" in client_filters


@pytest.mark.parametrize(
    "transform, unread",
    [
        (package_usage, "measurements"),
        (shipping_totals, "dimensions"),
        (flatten_products, "unit"),
    ],
)
def test_unused_package_fields_are_pruned(bronze, transform, unread):
    [read_schema] = re.findall(
        "ReadSchema: (.*)", get_physical_plan(transform(bronze("products")))
    )
    assert "quantity" in read_schema
    assert unread not in read_schema


def test_inventory_uses_partial_aggregation_before_shuffle(bronze):
    plan = get_physical_plan(
        build_package_inventory(flatten_products(bronze("products")))
    )
    assert "partial_min" in plan
    assert not re.search("Window|SinglePartition", plan)


def test_key_check_uses_one_shuffle_and_no_join(bronze):
    plan = get_physical_plan(
        find_client_key_issues(bronze("clients"), bronze("addresses"))
    )
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


def test_area_subtotals_do_not_group_by_id_columns(bronze, any_size):
    plan = get_physical_plan(
        compute_area_coverage(bronze("clients"), bronze("addresses"))
    )
    grouping_keys = re.findall(r"Aggregate\(keys?=\[(.*?)\]", plan)
    subtotal_keys = [keys for keys in grouping_keys if "spark_grouping_id" in keys]
    assert subtotal_keys
    assert not any(
        re.search(r"\b(address_|client_|active_)?id#", keys) for keys in subtotal_keys
    )


def test_nearest_stops_shuffles_only_by_tile(spark, sample_dir):
    shuffles = re.findall(
        "Exchange (.*)", get_physical_plan(nearest_stops(spark, sample_dir))
    )
    assert len(shuffles) == 2
    assert all(re.findall(r"(\w+)#", shuffle) == ["tile"] for shuffle in shuffles)


def test_nearest_neighbors_partition_count_scales_with_input(spark, monkeypatch):
    monkeypatch.setattr("cratelake.operators.neighbors.POINTS_PER_TASK", 10)
    points_df = spark.range(300).selectExpr("id / 10 AS lat", "id / 5 AS lon")
    assert nearest_neighbors(points_df, 3, 250.0).rdd.getNumPartitions() == 30
