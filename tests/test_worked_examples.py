"""Test jobs on small inputs against hand-computed expected results."""

import math
from datetime import UTC, date, datetime

import pytest

from cratelake.cleaning.addresses import address_coordinate_backfill
from cratelake.cleaning.clients import client_latest_version
from cratelake.incremental.clients import client_status_history
from cratelake.incremental.products import product_extraction_diff
from cratelake.quality.packages import package_conflicts
from cratelake.quality.positions import coordinate_mismatches
from cratelake.quality.reconciliation import layer_reconciliation
from cratelake.reports.clients import area_coverage_rollup, client_signup_cohorts
from cratelake.reports.products import product_buildable_stock
from tests.support import assert_same_rows, write_data_folder

METRES_PER_DEGREE = math.radians(6_371_000)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_data_folder(tmp_path, **tables))


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


def boxes(*values: tuple) -> list[dict]:
    return rows("itemNo subitemNo quantity name measurements", *values)


def make_date(day: int, month: int = 1) -> date:
    return date(2024, month, day)


def test_status_history(run):
    feed = rows(
        "seq client_id updated_at status",
        (5, "a", make_date(9), "active"),
        (1, "a", make_date(1), "pending"),
        (2, "a", make_date(1), "active"),
        (3, "a", make_date(3), "active"),
        (6, "a", make_date(5), None),
        (7, "a", make_date(6), None),
        (8, "a", None, "inactive"),
        (9, None, make_date(1), "active"),
        (4, "b", make_date(2), None),
    )
    expected = [
        ("a", 1, "active", make_date(1), make_date(5), False),
        ("a", 2, None, make_date(5), make_date(9), False),
        ("a", 3, "active", make_date(9), None, True),
        ("b", 1, None, make_date(2), None, True),
    ]
    assert_same_rows(run(client_status_history, client_feed=feed), expected)


def test_extraction_diff(run):
    package_1 = ("1", 1, 1)
    package_2 = ("2", 1, 1)
    sent_at = datetime(2025, 1, 1, tzinfo=UTC)
    products = rows(
        "id price currency packages",
        (1, 5.0, "EUR", boxes(package_1, package_2)),
        (1, 6.0, "EUR", boxes(package_1, package_2)),
        (2, 5.0, "EUR", boxes(package_1)),
        (3, None, None, None),
        (4, 5.0, "eur", [None]),
        (6, 1.0, "EUR", []),
    )
    feed = rows(
        "seq sent_at id price currency packages",
        (1, sent_at, 1, 5.0, "EUR", boxes(package_2, package_1)),
        (9, None, 1, 9.0, "EUR", []),
        (2, sent_at, 2, 5.0, "EUR", boxes(package_1, package_1)),
        (3, sent_at, 3, None, None, []),
        (4, sent_at, 4, 5.0, "EUR", []),
        (5, sent_at, 5, 2.0, "USD", []),
    )
    expected = [
        (1, "price", 6.0, "EUR", 5.0, "EUR"),
        (2, "packages", 5.0, "EUR", 5.0, "EUR"),
        (4, "price_and_packages", 5.0, "eur", 5.0, "EUR"),
        (5, "added", None, None, 2.0, "USD"),
    ]
    assert_same_rows(
        run(product_extraction_diff, raw_products=products, product_feed=feed), expected
    )


def test_layer_reconciliation(run):
    active_clients = [
        (client_id, "active")
        for client_id in ("twice", "twice", "once", "homeless", None)
    ]
    address_client_ids = ["twice"] * 3 + ["once", "left", "unknown", None]
    result_df = run(
        layer_reconciliation,
        raw_clients=rows(
            "client_id status", *active_clients, ("left", "Active"), (None, None)
        ),
        raw_addresses=[{"client_id": client_id} for client_id in address_client_ids],
        raw_products=rows("packages", (None,), ([],), ([None, None],)),
    )
    expected = [
        ("clients", "not_active", 2, 0),
        ("clients", "no_key", 1, 0),
        ("clients", "no_address", 1, 0),
        ("clients", "published", 3, 7),
        ("addresses", "no_key", 1, 0),
        ("addresses", "no_active_client", 2, 2),
        ("addresses", "one_client", 1, 1),
        ("addresses", "multiplied", 3, 6),
        ("products", "no_packages", 2, 0),
        ("products", "published", 1, 1),
    ]
    assert_same_rows(result_df, expected)


def test_package_conflicts(run):
    valid_weight = {"weight": {"value": 2.0}}
    nan_weight = {"weight": {"value": math.nan}}
    packages_a = boxes(
        ("1", 1, 1, "Top", valid_weight),
        ("1", 2, 1, "Leg", nan_weight),
        (None, 1, 1, "x"),
    )
    packages_b = boxes(
        ("1", 1, 3, "Top", valid_weight),
        ("1", 1, 1, "top"),
        ("1", 2, 4, "Leg", nan_weight),
    )
    products = rows("packages", (packages_a,), (packages_b + boxes((None, 1, 1, "y")),))
    assert_same_rows(
        run(package_conflicts, raw_products=products), [("1", 1, 3, 2, "name,weight")]
    )


def test_area_coverage(run):
    clients = rows(
        "client_id status", ("a", "active"), ("a", "inactive"), ("b", "pending")
    )
    addresses = rows(
        "client_id address_id country state city_district",
        ("a", "1", "ES", "North", "Port"),
        ("a", "1", "ES", "North", "Port"),
        ("a", "2", "ES", "North", None),
        ("b", "2", "ES", "South", "Port"),
        ("b", None, "ES", "South", "Port"),
        (None, "3", "PT", "West", "Hill"),
    )
    expected = [
        (3, "ES", "North", "Port", 1, 1, 0),
        (3, "ES", "North", None, 1, 1, 0),
        (3, "ES", "South", "Port", 1, 0, 1),
        (2, "ES", "North", None, 2, 1, 0),
        (2, "ES", "South", None, 1, 0, 1),
        (1, "ES", None, None, 2, 1, 1),
        (0, None, None, None, 2, 1, 1),
    ]
    result_df = run(area_coverage_rollup, raw_clients=clients, raw_addresses=addresses)
    assert_same_rows(result_df, expected)


def test_area_coverage_with_duplicate_ids_and_null_or_empty_area_names(run, any_size):
    clients = rows(
        "client_id status", ("a", "active"), ("a", "active"), (None, "active")
    )
    addresses = rows(
        "client_id address_id country state city_district",
        *[("a", "1", None, None, None)] * 4,
        ("a", "1", None, "", None),
        ("b", "1", None, "", "Port"),
        ("b", "1", "", "", "Port"),
        ("a", "a", "", "", "Port"),
        *[("c", "2", "", "", "Port")] * 2,
        *[("b", None, "PT", "West", "Hill")] * 3,
    )
    expected = [
        (3, None, None, None, 1, 1, 0),
        (3, None, "", None, 1, 1, 0),
        (3, None, "", "Port", 1, 0, 1),
        (3, "", "", "Port", 3, 1, 2),
        (3, "PT", "West", "Hill", 0, 0, 0),
        (2, None, None, None, 1, 1, 0),
        (2, None, "", None, 1, 1, 1),
        (2, "", "", None, 3, 1, 2),
        (2, "PT", "West", None, 0, 0, 0),
        (1, None, None, None, 1, 1, 1),
        (1, "", None, None, 3, 1, 2),
        (1, "PT", None, None, 0, 0, 0),
        (0, None, None, None, 3, 1, 2),
    ]
    result_df = run(area_coverage_rollup, raw_clients=clients, raw_addresses=addresses)
    assert_same_rows(result_df, expected)


def test_signup_cohorts(run):
    clients = rows(
        "client_id created_at status",
        ("a", make_date(31), "inactive"),
        ("a", make_date(1, 3), "active"),
        ("b", make_date(2), "inactive"),
        ("c", make_date(9, 3), "active"),
        ("d", None, "active"),
        (None, make_date(1, 2), "active"),
    )
    addresses = [{"client_id": client_id} for client_id in "aabd"]
    expected = [
        (make_date(1), 2, 1, 1, 0.5, 2),
        (make_date(1, 3), 1, 1, 0, 1.0, 3),
        (None, 1, 1, 1, 1.0, None),
    ]
    result_df = run(client_signup_cohorts, raw_clients=clients, raw_addresses=addresses)
    assert_same_rows(result_df, expected)


def test_buildable_stock(run):
    products = rows(
        "id packages",
        (1, boxes(("1", 1, 2), ("2", 1, 2), ("2", 1, 1))),
        # 1000 // 334 and 1000 // 500 tie, and "10" sorts before "9".
        (2, boxes(("9", 1, 500), ("10", 2, 334))),
        (None, boxes(("1", 1, 1001))),
        (3, boxes(("1", 1, 0), (None, 1, 5), ("1", None, 5))),
    )
    expected = [(1, 333, "2", 1, 3), (2, 2, "10", 2, 334), (None, 0, "1", 1, 1001)]
    assert_same_rows(run(product_buildable_stock, raw_products=products), expected)


def test_coordinate_backfill(run):
    addresses = rows(
        "address_id postcode lat lon coordinates",
        ("a", "01", " 1.5", "10", [7.0, 7.0]),
        ("b", "01 ", "2.5", "30", None),
        ("c", "01", "0.0", "0.0", [5.0, 6.0, 0.0]),
        ("d", " 01", "91", "1", [0.0, 0.0]),
        ("e", "02", "n/a", "1", [95.0, 1.0]),
    )
    expected = [
        ("a", "own", 1.5, 10.0),
        ("b", "own", 2.5, 30.0),
        ("c", "coordinates", 5.0, 6.0),
        ("d", "postcode", 2.0, 20.0),
        ("e", "none", None, None),
    ]
    result_df = run(address_coordinate_backfill, raw_addresses=addresses)
    assert_same_rows(result_df.drop("client_id"), expected)


def test_coordinate_mismatches(run):
    addresses = rows(
        "address_id lat lon coordinates",
        ("near", "1", "5", [1.002, 5.0]),
        ("north", "1", "5", [2.0, 5.0, 9.0]),
        ("pole", "0", "90", [90.0, 0.0]),
        ("unlocated", "0", "0", [2.0, 5.0]),
        ("off the map", "1", "95", [95.0, 1.0]),
    )
    expected = [
        ("north", METRES_PER_DEGREE, "apart"),
        ("pole", 90 * METRES_PER_DEGREE, "swapped"),
    ]
    result_df = run(coordinate_mismatches, raw_addresses=addresses)
    assert_same_rows(result_df.drop("client_id"), expected)


def test_latest_version(run):
    clients = rows(
        "client_id updated_at first_name email",
        ("a", make_date(1), "Zoe", "old"),
        ("a", make_date(1), "Zoe", "old"),
        ("a", make_date(2), "Zoe", "new"),
        ("a", make_date(2), "ana", None),
        ("a", None, "zed", "undated"),
        ("A", None, None, None),
        (None, make_date(3), "Nobody", None),
    )
    result_df = run(client_latest_version, raw_clients=clients)
    expected = [("a", "ana", None, 4), ("A", None, None, 1)]
    assert_same_rows(
        result_df.select("client_id", "first_name", "email", "version_count"), expected
    )
