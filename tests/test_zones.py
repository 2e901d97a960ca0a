"""Test that delivery zones satisfy k-means convergence invariants, whichever clustering is found."""

from collections import defaultdict

import numpy as np

from cratelake.delivery.stops import delivery_zones
from cratelake.operators import kmeans
from tests.plain_python import position_of
from tests.support import input_rows, collect_tuples, write_data_folder


def assert_converged(spark, data_dir: str) -> None:
    assignments = collect_tuples(delivery_zones(spark, data_dir))
    addresses = input_rows(data_dir, "raw_addresses")
    stops = {
        (row["state"], *coords)
        for row in addresses
        if row["state"] and (coords := position_of(row))
    }
    assert sorted(row[:3] for row in assignments) == sorted(stops)

    rows_by_state = defaultdict(list)
    for state, *values in assignments:
        rows_by_state[state].append(values)
    for rows in map(np.array, rows_by_state.values()):
        points, zones, assigned_centroids = rows[:, :2], rows[:, 2], rows[:, 3:]
        centroids = np.unique(rows[:, 2:], axis=0)
        assert centroids[:, 0].tolist() == list(range(min(8, len(points))))

        assigned_distances = np.linalg.norm(points - assigned_centroids, axis=1)
        min_distances = np.linalg.norm(points[:, None] - centroids[:, 1:], axis=2).min(
            axis=1
        )
        assert (assigned_distances <= min_distances + 1e-12).all()

        clusters = (points[zones == zone] for zone in centroids[:, 0])
        min_inertia = sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )
        assert min_inertia >= 0.99 * (assigned_distances**2).sum()


def test_zones_converge(spark, data_dir):
    assert_converged(spark, data_dir)


def test_states_with_few_stops_get_one_zone_per_stop(spark, tmp_path):
    addresses = [
        {"state": f"size {size}", "lat": str(10 + step * step / 7), "lon": "20.1"}
        for size in (1, 2, 7, 8, 9)
        for step in [*range(size), 0]
    ]
    assert_converged(spark, write_data_folder(tmp_path, raw_addresses=addresses))


def test_zones_converge_from_poor_initialization(
    spark, awkward_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(kmeans, "SUMMARY_POINTS", 2)
    assert_converged(spark, awkward_dir)
