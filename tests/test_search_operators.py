"""Test connected components, nearest neighbors and fuzzy joins against brute-force results."""

import math
from itertools import pairwise, product
from random import Random

import pytest
from pyspark.sql import functions as F

from cratelake.operators.components import build_star_edges, with_component_totals
from cratelake.operators.neighbors import nearest_neighbors
from cratelake.operators.similarity import join_within_two_edits
from cratelake.operators.skew import HOT_KEY_ROWS_SETTING
from tests.support import assert_same_rows, make_df, session_settings, collect_tuples


def find_connected_components(nodes, edges) -> dict[int, set[int]]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def haversine_distance_m(point_a, point_b) -> float:
    lat_a = math.radians(point_a[0])
    lat_b = math.radians(point_b[0])
    dlat = math.radians(point_b[0] - point_a[0])
    dlon = math.radians(point_b[1] - point_a[1])
    hav = (
        math.sin(dlat / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin(dlon / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(hav)))


def brute_force_knn(points, k, radius_m) -> list[tuple]:
    expected = []
    for point in points:
        candidates = sorted(
            (haversine_distance_m(point, other), other)
            for other in points
            if other != point
        )
        for rank, (distance_m, neighbor) in enumerate(candidates[:k], start=1):
            if distance_m <= radius_m:
                expected.append((*point, rank, *neighbor, distance_m))
    return expected


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("edges_per_task", [60, 1_000_000])
def test_connected_components_of_chain_star_and_random_graphs(spark, edges_per_task):
    rng = Random(2)
    nodes = rng.sample(range(-5000, 5000), 800)
    chain_nodes = nodes[:400]
    star_nodes = nodes[400:600]
    random_nodes = nodes[600:]
    edges = [
        *pairwise(chain_nodes),
        *((star_nodes[0], node) for node in star_nodes),
        *(tuple(rng.choices(random_nodes, k=2)) for _ in range(120)),
    ]
    result_df = with_component_totals(
        make_df(spark, [(node,) for node in nodes], "id bigint"),
        "id",
        make_df(spark, edges + edges[:50], "src bigint, dst bigint"),
        {"least": F.min("id"), "size": F.count("*")},
        edges_per_task,
    )
    components = find_connected_components(nodes, edges).items()
    assert_same_rows(
        result_df, [(node, min(members), len(members)) for node, members in components]
    )


def test_shared_key_produces_star_edges_instead_of_all_pairs(spark, any_size):
    members = [
        *((name, "shop") for name in "dcbad"),
        ("e", "own"),
        ("f", None),
        ("g", None),
    ]
    edges_df = build_star_edges(
        make_df(spark, members, "id string, phone string"), "id", ["phone"]
    )
    assert set(collect_tuples(edges_df)) == {("a", "b"), ("a", "c"), ("a", "d")}


@pytest.mark.parametrize("k, radius_m", [(3, 250.0), (1, 40.0)])
def test_knn_handles_varying_density_antimeridian_and_pole(spark, k, radius_m):
    rng = Random(3)

    def sample_points(lat, lon, stddev, count):
        return [(rng.gauss(lat, stddev), rng.gauss(lon, stddev)) for _ in range(count)]

    points = [
        *sample_points(40, -3, 0.004, 150),
        *sample_points(40, -3, 0.00002, 150),
        *sample_points(40.001, -3, 0.00000002, 60),
        *(
            (lat, (lon + 180) % 360 - 180)
            for lat, lon in sample_points(-10, 180, 0.001, 30)
        ),
        *((90 - rng.random() / 500, rng.uniform(-180, 180)) for _ in range(30)),
        *[(5.0, 5.0), (-5.0, -175.0), (20.0, 20.0), (20.0, 20.0003)],
    ]
    expected = brute_force_knn(points, k, radius_m)
    df = make_df(spark, points + points[:9], "lat double, lon double")
    assert_same_rows(nearest_neighbors(df, k, radius_m), expected)


@pytest.mark.parametrize("crowded_from", ["2", "32", "50000"])
def test_knn_searches_across_dense_and_sparse_tile_boundaries(spark, crowded_from):
    rng = Random(5)
    # The equator and prime meridian are boundaries at every tile size. The road spans several tiles.
    cluster = [(rng.gauss(0, 0.001), rng.gauss(0, 0.001)) for _ in range(80)]
    road = [
        (rng.gauss(0, 0.0001), (step + rng.random() / 9) / 530) for step in range(90)
    ]
    df = make_df(spark, cluster + road + road, "lat double, lon double")
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: crowded_from}):
        assert_same_rows(
            nearest_neighbors(df, 3, 250.0), brute_force_knn(cluster + road, 3, 250.0)
        )


def test_knn_ignores_null_and_duplicate_coordinates(spark, any_size):
    points = [(40.0, -3.0), (40.001, -3.0), (50.0, 8.0)]
    null_points = [(None, None), (40.0, None), (None, -3.0)]
    df = make_df(spark, 4 * (points + null_points), "lat double, lon double")
    assert_same_rows(nearest_neighbors(df, 3, 250.0), brute_force_knn(points, 3, 250.0))
    assert_same_rows(nearest_neighbors(df.limit(0), 3, 250.0), [])


@pytest.mark.parametrize("crowded_third", [0, 5, 200])
def test_finds_all_pairs_within_two_edits_at_any_length(
    spark, monkeypatch, crowded_third
):
    monkeypatch.setattr("cratelake.operators.similarity.CROWDED_THIRD", crowded_third)
    rng = Random(4)

    def apply_random_edit(text):
        pos = rng.randrange(len(text) + 1)
        return text[:pos] + rng.choice(["", "a", "𝒵"]) + text[pos + rng.randrange(2) :]

    short_texts = {
        "".join(letters) for size in range(5) for letters in product("ab", repeat=size)
    }
    groups = {0: short_texts}
    for length in (5, 8, 9, 12, 13, 19, 40, 47, 49, 71, 73, 150):
        texts = ["".join(rng.choices("abc𝒵", k=length))]
        for _ in range(14):
            texts.append(apply_random_edit(rng.choice(texts)))
        groups[length] = set(texts)

    expected = {
        (key, first, second, distance)
        for key, texts in groups.items()
        for first, second in product(texts, texts)
        if (distance := edit_distance(first, second)) <= 2
    }
    rows = [(key, text) for key, texts in groups.items() for text in texts]
    left_df, right_df = (
        make_df(spark, rows, f"key int, {name} string") for name in ("first", "second")
    )
    pairs_df = join_within_two_edits(left_df, right_df, ["key"], "first", "second")
    assert sorted(collect_tuples(pairs_df)) == sorted(expected)
