"""Tests for model accuracy on held-out rows and behaviour with edge-case or empty training data."""

import math
from collections import Counter, defaultdict
from random import Random
from statistics import fmean, median

import numpy as np
import pytest

from cratelake.models.categories import SMOOTHING, product_category_model
from cratelake.models.districts import address_district_model
from cratelake.models.inactivity import client_inactivity_model
from cratelake.models.weights import package_weight_model
from tests.awkward_data import make_edge_case_tables
from tests.plain_python import get_nested_field, is_usable, position_of
from tests.support import assert_same_rows, input_rows, collect_dicts, write_data_folder


def load_package_dimensions(data_dir: str) -> list[dict]:
    rows = []
    for product in input_rows(data_dir, "raw_products"):
        for package in product["packages"] or []:
            *dims, unit = (
                get_nested_field(package, "measurements.dimensions") or {"unit": ""}
            ).values()
            weight = get_nested_field(package, "measurements.weight") or {"unit": ""}
            if unit == "cm" and all(map(is_usable, dims)):
                has_valid_weight = weight["unit"] == "kg" and is_usable(weight["value"])
                held_out = product["id"] is not None and product["id"] % 5 == 0
                weight_kg = weight["value"] if has_valid_weight else None
                rows.append(
                    {"kg": weight_kg, "held_out": held_out, "volume": math.prod(dims)}
                )
    return rows


def test_weight_model_beats_constant_density_baseline(spark, sample_dir):
    labelled = [row for row in load_package_dimensions(sample_dir) if row["kg"]]
    density = median(
        row["kg"] / row["volume"] for row in labelled if not row["held_out"]
    )
    baseline = fmean(
        abs(math.log(density * row["volume"] / row["kg"]))
        for row in labelled
        if row["held_out"]
    )
    test_rows = collect_dicts(
        package_weight_model(spark, sample_dir).filter("held_out AND weight_kg > 0")
    )
    error = fmean(
        abs(math.log(row["predicted_kg"] / row["weight_kg"])) for row in test_rows
    )
    assert error <= 0.6 * baseline


def test_weight_model_predicts_valid_weight_for_every_measured_package(spark, data_dir):
    scored_df = package_weight_model(spark, data_dir)
    expected = [
        (row["kg"], row["held_out"]) for row in load_package_dimensions(data_dir)
    ]
    assert_same_rows(scored_df.select("weight_kg", "held_out"), expected)
    assert all(is_usable(row["predicted_kg"]) for row in collect_dicts(scored_df))


def test_category_model_beats_majority_class_baseline(spark, sample_dir):
    labelled = collect_dicts(
        product_category_model(spark, sample_dir).filter("category IS NOT NULL")
    )
    train_counts = Counter(row["category"] for row in labelled if not row["held_out"])
    test_rows = [row for row in labelled if row["held_out"]]
    baseline = fmean(
        row["category"] == train_counts.most_common(1)[0][0] for row in test_rows
    )
    assert (
        fmean(row["category"] == row["predicted_category"] for row in test_rows)
        >= baseline + 0.35
    )


def test_category_model_predicts_a_training_label_for_every_product(spark, data_dir):
    scored_rows = collect_dicts(product_category_model(spark, data_dir))
    train_labels = {row["category"] for row in scored_rows if not row["held_out"]} - {
        None
    }
    assert len(scored_rows) == len(input_rows(data_dir, "raw_products"))
    assert {row["predicted_category"] for row in scored_rows} <= train_labels


@pytest.mark.parametrize("category", [None, "Beds"])
def test_category_model_handles_zero_or_one_training_label(spark, tmp_path, category):
    products = [{"id": 1, "category": category}, {"id": 5, "category": "Held out"}, {}]
    scored_df = product_category_model(
        spark, write_data_folder(tmp_path, raw_products=products)
    )
    assert_same_rows(scored_df.select("predicted_category"), [(category,)] * 3)


def test_category_model_supports_thousands_of_classes(spark, tmp_path):
    def make_name(i):
        """Return a name identified by one unique term (odd `i`) or two common terms (even `i`)."""
        return f"kind{i} shelf" if i % 2 else f"row{i // 80} column{i % 80}"

    products = [
        {"id": 5 * i + offset, "name": make_name(i), "category": f"Category {i}"}
        for i in range(3200)
        for offset in range(3)
    ]
    scored_df = product_category_model(
        spark, write_data_folder(tmp_path, raw_products=products)
    )
    expected = [(product["id"], product["category"]) for product in products]
    assert_same_rows(scored_df.select("id", "predicted_category"), expected)


def predict_categories_reference(
    labelled: list[tuple[str, str]], names: list[str]
) -> list[str]:
    """Classify name-only products with a reference Naive Bayes that scores every category."""
    class_counts = Counter(category for _, category in labelled)
    term_counts = defaultdict(Counter)
    for name, category in labelled:
        term_counts[category].update({*name.split(), "price"})
    vocabulary = set().union(*term_counts.values())

    def score(category, terms):
        unseen_log_prob = math.log(
            SMOOTHING / (term_counts[category].total() + SMOOTHING * len(vocabulary))
        )
        weight = sum(
            round(1e6 * math.log1p(term_counts[category][term] / SMOOTHING))
            for term in terms
        )
        return (
            math.log(class_counts[category])
            + len(terms) * unseen_log_prob
            + weight / 1e6
        )

    term_sets = [{*name.split(), "price"} & vocabulary for name in names]
    return [
        max((score(category, terms), category) for category in class_counts)[1]
        for terms in term_sets
    ]


def predict_categories_with_spark(spark, data_dir, labelled, names) -> list[str]:
    rows = [*labelled, *((name, None) for name in names)]
    products = [
        {"id": 1, "name": name, "category": category} for name, category in rows
    ]
    scored_df = product_category_model(
        spark, write_data_folder(data_dir, raw_products=products)
    )
    predictions = dict(
        scored_df.filter("category IS NULL")
        .select("name", "predicted_category")
        .collect()
    )
    return [predictions[name] for name in names]


def test_rare_term_does_not_exclude_categories_matching_common_terms(spark, tmp_path):
    names = [
        f"kind{i} shelf" if i % 2 else f"row{i // 80} column{i % 80}"
        for i in range(3200)
    ]
    labelled = [(name, f"Category {i}") for i, name in enumerate(names)] * 2
    # The second name ties across 41 categories, so the last in sort order is selected.
    predictions = predict_categories_with_spark(
        spark, tmp_path, labelled, ["row3 column4 kind7", "row3 kind1"]
    )
    assert predictions == ["Category 244", "Category 318"]


def test_category_can_be_predicted_without_matching_terms(spark, tmp_path):
    long_name = " ".join(f"word{i}" for i in range(300))
    products = [
        {"id": 1, "name": long_name, "price": 1.0, "category": "Wordy"},
        *[{"id": 2, "price": 1.0, "category": "Plain"}] * 10,
        {"id": 3, "name": "word0"},
    ]
    scored_df = product_category_model(
        spark, write_data_folder(tmp_path, raw_products=products)
    )
    assert scored_df.filter("id = 3").first()["predicted_category"] == "Plain"


def test_category_model_matches_exhaustive_scoring(spark, tmp_path, any_size):
    rng = Random(1)

    def make_name():
        common_terms = [f"broad{i}" for i in rng.sample(range(20), rng.randint(0, 5))]
        return " ".join(
            common_terms + [f"rare{rng.randrange(300)}"] * rng.randint(0, 1)
        )

    labelled = [
        row
        for i in range(150)
        for _ in range(rng.randint(1, 6))
        for row in [(make_name(), f"Category {i}")] * rng.randint(1, 4)
    ]
    names = [make_name() for _ in range(400)]
    predictions = predict_categories_with_spark(spark, tmp_path, labelled, names)
    comparisons = zip(names, predictions, predict_categories_reference(labelled, names))
    assert [name for name, actual, expected in comparisons if actual != expected] == []


def test_district_model_meets_accuracy_threshold(spark, sample_dir):
    scored_df = address_district_model(spark, sample_dir)
    test_rows = collect_dicts(
        scored_df.filter("held_out AND city_district IS NOT NULL")
    )
    assert (
        fmean(row["city_district"] == row["predicted_district"] for row in test_rows)
        >= 0.9
    )


def test_district_predictions_depend_only_on_coordinates(spark, data_dir):
    scored_rows = collect_dicts(address_district_model(spark, data_dir))
    coordinates = list(
        filter(None, map(position_of, input_rows(data_dir, "raw_addresses")))
    )
    assert sorted((row["lat"], row["lon"]) for row in scored_rows) == sorted(
        coordinates
    )
    predictions = {
        (row["lat"], row["lon"], row["predicted_district"]) for row in scored_rows
    }
    assert len(predictions) == len(set(coordinates))


def test_inactivity_model_meets_auc_and_calibration_thresholds(spark, sample_dir):
    test_rows = collect_dicts(
        client_inactivity_model(spark, sample_dir).filter("held_out")
    )
    risk, inactive = (
        np.array([row[name] for row in test_rows]) for name in ("risk", "inactive")
    )
    auc = (1 + np.sign(risk[inactive, None] - risk[~inactive]).mean()) / 2
    assert auc >= 0.65
    assert abs(risk.mean() - inactive.mean()) <= 0.08


def test_inactivity_model_returns_probability_for_every_eligible_client(
    spark, data_dir
):
    scored_rows = collect_dicts(client_inactivity_model(spark, data_dir))
    clients = [
        row
        for row in input_rows(data_dir, "raw_clients")
        if row["client_id"] is not None
    ]
    assert len(scored_rows) == sum(
        row["status"] in ("active", "inactive") for row in clients
    )
    assert all(0 <= row["risk"] <= 1 for row in scored_rows)


@pytest.mark.parametrize("statuses", [["active", "active"], ["active", "inactive"]])
def test_inactivity_model_handles_all_features_missing(spark, tmp_path, statuses):
    clients = [{"client_id": "c9", "status": status} for status in statuses]
    scored_df = client_inactivity_model(
        spark, write_data_folder(tmp_path, raw_clients=clients)
    )
    assert [0 < row["risk"] < 1 for row in collect_dicts(scored_df)] == [True, True]


@pytest.fixture(scope="module")
def relabelled_dir(tmp_path_factory):
    """Write the edge-case tables with altered labels on the held-out rows."""
    tables = make_edge_case_tables()
    for row in tables["raw_clients"]:
        if (row.get("client_id") or "").endswith(("0", "1", "2")) and row[
            "status"
        ] == "active":
            row["status"] = "inactive"
    for row in tables["raw_addresses"]:
        if (row.get("address_id") or "").endswith(("0", "1", "2")):
            row["city_district"] = "Leaked"
    for row in tables["raw_products"]:
        if row.get("id") is not None and row["id"] % 5 == 0:
            row["category"] = "Leaked"
            for package in row["packages"] or []:
                if get_nested_field(package, "measurements"):
                    package["measurements"]["weight"] = {"value": 1e9, "unit": "kg"}
    return write_data_folder(tmp_path_factory.mktemp("relabelled"), **tables)


@pytest.mark.parametrize(
    "job",
    [
        package_weight_model,
        product_category_model,
        address_district_model,
        client_inactivity_model,
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, awkward_dir, relabelled_dir, job
):
    original_df = job(spark, awkward_dir)
    relabelled_df = job(spark, relabelled_dir)
    key_and_prediction = [original_df.columns[0], original_df.columns[-1]]
    assert_same_rows(
        relabelled_df.select(key_and_prediction), original_df.select(key_and_prediction)
    )
