"""Edge-case tests for basic operators and column functions."""

import math
import re

import pytest
from pyspark.sql import functions as F

from cratelake.extracts.clients import client_version_keys
from cratelake.extracts.products import price_list
from cratelake.functions.geo import distance_m
from cratelake.functions.text import normalized
from cratelake.operators.grouping import collect_in_order, first_per_key, last_per_key
from cratelake.operators.rows import cast_columns, drop_null_keys, explode_array
from tests.support import (
    UUID_PATTERN,
    assert_same_rows,
    make_df,
    input_rows,
    session_settings,
    collect_tuples,
)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cast_columns_returns_null_for_invalid_values(spark, ansi):
    cases = {" 1.5\t": 1.5, "-2e1": -20.0, "NaN": math.nan, "-Infinity": -math.inf}
    cases |= dict.fromkeys([None, "", "1,5", "3°", "n/a"])
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = make_df(
            spark, [(text, text) for text in cases], "text string, number string"
        )
        assert_same_rows(cast_columns(df, {"number": "float"}), cases.items())


def test_only_null_keys_are_dropped(spark):
    valid_rows = [("", math.nan), ("a", 0.0)]
    df = make_df(
        spark, [*valid_rows, (None, 1.0), ("b", None)], "name string, size double"
    )
    assert_same_rows(drop_null_keys(df, ["name", "size"]), valid_rows)


def test_explode_array_keeps_null_elements_and_drops_null_or_empty_arrays(spark):
    df = make_df(
        spark, [(1, ["a", None]), (2, []), (3, None)], "id int, parts array<string>"
    )
    assert_same_rows(
        explode_array(df, "parts", "part", "position"), [(1, 0, "a"), (1, 1, None)]
    )


def test_first_and_last_per_key_return_whole_rows_including_nulls(spark):
    rows = [
        ("a", None, 1),
        ("a", "x", 2),
        ("a", "w", 2),
        (None, "y", None),
        (None, "z", 0),
    ]
    df = make_df(spark, rows, "key string, value string, turn int")
    assert_same_rows(first_per_key(df, ["key"], ["turn"]), [rows[0], rows[3]])
    assert_same_rows(last_per_key(df, ["key"], ["turn"]), [rows[1], rows[4]])


def test_collect_in_order_keeps_order_and_duplicates_and_drops_nulls(spark):
    df = make_df(
        spark, [(3, "a"), (1, "b"), (2, None), (0, "b")], "turn int, value string"
    )
    assert_same_rows(df.agg(collect_in_order("value", "turn")), [(["b", "b", "a"],)])


def test_normalized_changes_only_case_spacing_and_unicode_composition(spark):
    cases = {
        " Vi\N{COMBINING ACUTE ACCENT}a  MAYOR ": "vía mayor",
        "Via\t1": "via\t1",
        "  ": None,
    }
    df = make_df(spark, [(text,) for text in [*cases, None]], "text string")
    assert_same_rows(
        df.select("text", normalized("text")), [*cases.items(), (None, None)]
    )


def test_distance_handles_identical_antimeridian_antipodal_and_null_points(spark):
    points = [
        (5.0, 5.0, 5.0, 5.0),
        (0.0, 179.5, 0.0, -179.5),
        (8.0, 0.0, -8.0, 180.0),
        (None,) * 4,
    ]
    df = make_df(spark, points, "a double, b double, c double, d double")
    expected = [(math.radians(degrees) * 6_371_000,) for degrees in (0, 1, 180)]
    assert_same_rows(df.select(distance_m(*map(F.col, "abcd"))), [*expected, (None,)])


def test_version_keys_are_deterministic_and_unique_per_distinct_row(spark, data_dir):
    keyed_rows = collect_tuples(client_version_keys(spark, data_dir))
    assert_same_rows(
        [row[1:] for row in keyed_rows], input_rows(data_dir, "raw_clients")
    )
    assert all(re.fullmatch(f"ver-{UUID_PATTERN}", row[0]) for row in keyed_rows)
    assert (
        len({row[0] for row in keyed_rows})
        == len({row[1:] for row in keyed_rows})
        == len(set(keyed_rows))
    )
    assert_same_rows(client_version_keys(spark, data_dir), keyed_rows)


def test_price_list_returns_all_rows_sorted(spark, data_dir):
    sort_cols = ["category", "name", "id"]
    expected = [
        tuple(row[name] for name in sort_cols)
        for row in input_rows(data_dir, "raw_products")
    ]
    expected.sort(key=lambda row: [(value is not None, value) for value in row])
    assert collect_tuples(price_list(spark, data_dir).select(sort_cols)) == expected
