"""Tests for the layer jobs and the refresh pipeline, from raw files to gold."""

import json
import logging
import re
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cratelake import schemas
from cratelake.errors import FormatUnavailableError, LayerError
from cratelake.plans import bronze, gold, silver
from cratelake.plans.drills import full_refresh_restart
from cratelake.plans.lake import LAYER_SCHEMAS, Lake
from cratelake.plans.refresh import LAYERS, full_refresh, refresh, count_rows_and_keys
from cratelake.sources.arguments import require_format
from tests.plain_python import (
    catalog_entry,
    extract_components,
    expected_bronze_dataset,
    expected_silver_rows,
    to_float,
)
from tests.support import (
    UUID_PATTERN,
    assert_same_rows,
    list_data_files,
    input_rows,
    collect_dicts,
    collect_tuples,
)

# Synthetic shop data, small enough to compute the expected output of every layer by hand.
SAMPLE_DATASETS = {
    "clients": [
        {"client_id": "c1", "first_name": "Ana", "status": "active"},
        {"client_id": "c2", "first_name": "Bo", "status": "inactive"},
        {"client_id": "c3", "first_name": "Cy", "status": "Active"},
        {
            "client_id": "c5",
            "first_name": "Ed",
            "date_of_birth": "01/05/1990",
            "status": "active",
        },
        {"first_name": "Keyless", "status": "active"},
    ],
    "addresses": [
        {"client_id": "c1", "address_id": "a1", "lat": "40.5", "lon": "-3.75"},
        {"client_id": "c1", "address_id": "a2", "lat": " 41.25 ", "lon": ""},
        {"client_id": "c2", "address_id": "a3", "lat": "n/a", "lon": "999"},
        {"client_id": "c9", "address_id": "a4", "lat": "40,4"},
        {"address_id": "a5", "lat": "1", "lon": "2"},
    ],
    "products": [
        {
            "id": 2,
            "name": "Desk",
            "packages": [{"name": "top v2", "itemNo": "9", "subitemNo": 1}],
        },
        {
            "id": 1,
            "name": "Table",
            "packages": [
                {"name": "top", "itemNo": "9", "subitemNo": 1, "quantity": 1},
                {"name": "leg", "itemNo": "10", "subitemNo": 1, "quantity": 4},
            ],
        },
        {"id": 3, "name": "Empty", "packages": []},
        {"id": 4, "name": "Missing"},
        {"id": 5, "name": "Hole", "packages": [None]},
    ],
}

SAMPLE_ROW_COUNTS = [
    ("bronze", "clients", 5, 4),
    ("bronze", "addresses", 5, 5),
    ("bronze", "products", 5, 5),
    ("silver", "clients", 3, 2),
    ("silver", "addresses", 5, 5),
    ("silver", "products", 4, 3),
    ("gold", "clients_address", 4, 4),
    ("gold", "products", 3, 3),
    ("gold", "packages", 3, 2),
]


@pytest.fixture
def lake(tmp_path):
    for name, records in SAMPLE_DATASETS.items():
        (tmp_path / "raw" / name).mkdir(parents=True)
        (tmp_path / "raw" / name / "export.json").write_text(
            json.dumps(records, indent=1)
        )
    return Lake(str(tmp_path))


def expected_layers(data_dir: str) -> dict[str, list]:
    """Compute the expected bronze tables, active clients and gold client addresses in pure Python."""
    raw_schemas = LAYER_SCHEMAS["raw"]
    tables = {
        name: expected_bronze_dataset(data_dir, name, schema)
        for name, schema in raw_schemas.items()
    }
    active_clients = [
        client for client in tables["clients"] if client["status"] == "active"
    ]
    clients_by_id = defaultdict(list)
    for client in active_clients:
        clients_by_id[client["client_id"]].append(client)
    null_client = dict.fromkeys(schemas.CLIENTS.names)
    joined_rows = [
        client
        | address
        | {"lat": to_float(address["lat"]), "lon": to_float(address["lon"])}
        for address in tables["addresses"]
        if address["client_id"] is not None
        for client in clients_by_id.get(address["client_id"], [null_client])
    ]
    return tables | {"active": active_clients, "joined": joined_rows}


def test_refresh_builds_expected_gold_tables(spark, lake, caplog):
    with caplog.at_level(logging.INFO, "cratelake"):
        refresh(spark, lake, stock=7)

    gold_tables = lake.read_layer(spark, "gold")
    assert_same_rows(
        gold_tables["clients_address"].select(
            "client_id", "first_name", "address_id", "lat", "lon"
        ),
        [
            ("c1", "Ana", "a1", 40.5, -3.75),
            ("c1", "Ana", "a2", 41.25, None),
            ("c2", None, "a3", None, 999.0),
            ("c9", None, "a4", None, None),
        ],
    )
    assert_same_rows(
        gold_tables["products"].select("name", "product_components"),
        [
            ("top", [("9", 1, 1), ("10", 1, 4)]),
            ("top v2", [("9", 1, None)]),
            (None, [(None, None, None)]),
        ],
    )
    assert_same_rows(
        gold_tables["packages"].select("package_id", "name", "stock_quantity"),
        [(None, None, 7), ("10", "leg", 7), ("9", "top", 7)],
    )
    assert sum(message.startswith("Wrote") for message in caplog.messages) == 9


def test_second_refresh_overwrites_tables(spark, lake):
    refresh(spark, lake)
    refresh(spark, lake)
    assert_same_rows(count_rows_and_keys(spark, lake), SAMPLE_ROW_COUNTS)


def test_refresh_stops_on_failure_and_resumes_without_raw_files(spark, lake):
    broken_lake = replace(
        lake, options={"silver.clients": {"compression": "odd"}}, parallel_writes=1
    )
    with pytest.raises(LayerError, match="silver layer stopped at clients") as exc_info:
        refresh(spark, broken_lake)

    assert lake.table("silver", "addresses").read(spark).count() == 5
    assert not Path(lake.table("silver", "products").path).exists()
    assert not Path(lake.root, "gold").exists()

    lake_without_raw = replace(
        lake, locations={f"raw.{name}": f"gone/{name}" for name in SAMPLE_DATASETS}
    )
    refresh(spark, lake_without_raw, first=exc_info.value.layer)
    assert_same_rows(count_rows_and_keys(spark, lake), SAMPLE_ROW_COUNTS)


def test_parallel_write_failure_stops_refresh(spark, lake):
    with pytest.raises(LayerError, match="bronze layer stopped at products"):
        refresh(
            spark, replace(lake, options={"bronze.products": {"compression": "odd"}})
        )
    assert not Path(lake.root, "silver").exists()
    # Writes that were already in progress still produce complete tables.
    assert lake.table("bronze", "addresses").read(spark).count() == len(
        SAMPLE_DATASETS["addresses"]
    )


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_refresh_in_other_formats_matches_parquet(spark, awkward_dir, file_format):
    parquet_lake = bronze.create_lake_from_archive(spark, awkward_dir, None)
    tables = [(layer, name) for layer in LAYERS for name in parquet_lake.tables(layer)]
    formats = dict.fromkeys(map(".".join, tables), file_format)
    other_lake = replace(
        parquet_lake, root=f"{parquet_lake.root}-{file_format}", formats=formats
    )
    for lake in parquet_lake, other_lake:
        refresh(spark, lake)
    for table in tables:
        actual, expected = (
            lake.table(*table).read(spark) for lake in (other_lake, parquet_lake)
        )
        assert_same_rows(actual.drop("product_id"), expected.drop("product_id"))


def test_atomic_table_keeps_existing_data_after_failed_write(spark, lake):
    lake = replace(lake, atomic={"silver.clients"})
    refresh(spark, lake, last="silver")
    # Inject a corrupt file so that a task fails during the silver write.
    Path(lake.table("bronze", "clients").path, "spoilt.parquet").write_bytes(
        b"not Parquet"
    )
    with pytest.raises(
        LayerError, match="silver layer stopped at clients.*spoilt.parquet"
    ):
        refresh(spark, lake, first="silver")
    assert lake.table("silver", "clients").read(spark).count() == 3

    refresh(spark, lake)
    assert_same_rows(count_rows_and_keys(spark, lake), SAMPLE_ROW_COUNTS)


def test_missing_input_is_reported_before_any_write(spark, lake):
    with pytest.raises(LayerError, match="bronze layer.*nowhere"):
        refresh(spark, replace(lake, locations={"raw.products": "nowhere"}))
    assert not Path(lake.root, "bronze").exists()


def test_unavailable_format_fails_before_any_gold_write(spark, lake):
    with pytest.raises(
        LayerError, match="gold layer stopped at packages.*'vellum' is not avail"
    ):
        refresh(spark, replace(lake, formats={"gold.packages": "vellum"}))
    assert not Path(lake.root, "gold").exists()


@pytest.mark.parametrize("file_format", ["orc", "delta"])
def test_gold_locations_and_formats_are_configurable(spark, lake, file_format):
    try:
        require_format(spark, file_format)
    except FormatUnavailableError as error:
        pytest.skip(str(error))
    formats = {"gold.products": file_format, "gold.packages": file_format}
    refresh(
        spark, replace(lake, locations={"gold.packages": "shop/boxes"}, formats=formats)
    )
    assert spark.read.load(f"{lake.root}/shop/boxes", file_format).count() == 3


@pytest.mark.parametrize(
    "arguments",
    [
        {"root": ""},
        {"root": None},
        {"root": "lake", "locations": {"raw.clients": ""}},
        {"root": "lake", "formats": {"gold.orders": "orc"}},
        {"root": "lake", "parallel_writes": 0},
    ],
)
def test_lake_rejects_invalid_configuration(arguments):
    with pytest.raises(ValueError):
        Lake(**arguments)


@pytest.mark.parametrize(
    "path", ["raw", "gold/../bronze/clients/", "file://{root}/silver/clients"]
)
def test_refresh_rejects_overlapping_table_paths(spark, lake, path):
    with pytest.raises(ValueError, match="lies within"):
        refresh(
            spark,
            replace(lake, locations={"gold.packages": path.format(root=lake.root)}),
        )
    assert not Path(lake.root, "bronze").exists()


@pytest.mark.parametrize(
    "first, last", [("gold", "silver"), ("raw", "gold"), ("bronze", "")]
)
def test_refresh_rejects_unknown_or_reversed_layers(spark, lake, first, last):
    with pytest.raises(ValueError, match="Cannot refresh"):
        refresh(spark, lake, first, last)


@pytest.mark.parametrize("name", bronze.DATASETS)
def test_bronze_table_contains_all_raw_records(spark, data_dir, name):
    bronze_df = getattr(bronze, f"bronze_{name}")(spark, data_dir)
    assert_same_rows(
        bronze_df,
        expected_bronze_dataset(data_dir, name, LAYER_SCHEMAS["bronze"][name]),
    )


def test_bronze_layer_reports_non_null_counts(spark, data_dir):
    tables = expected_layers(data_dir)
    expected = [
        (
            name,
            column,
            len(tables[name]),
            sum(row[column] is not None for row in tables[name]),
        )
        for name, schema in LAYER_SCHEMAS["bronze"].items()
        for column in schema.names
    ]
    assert_same_rows(bronze.bronze_layer(spark, data_dir), expected)


def test_full_refresh_publishes_client_addresses(spark, data_dir):
    assert_same_rows(full_refresh(spark, data_dir), expected_layers(data_dir)["joined"])


def test_restarted_refresh_matches_uninterrupted_run(spark, data_dir, caplog):
    def get_counts(rows, key):
        return len(rows), len({row[key] for row in rows} - {None})

    tables = expected_layers(data_dir)
    components = [
        extract_components(product)
        for product in tables["products"]
        if product["packages"]
    ]
    package_keys = {
        component[:2] for component_list in components for component in component_list
    }
    expected = [
        ("bronze", "clients", *get_counts(tables["clients"], "client_id")),
        ("bronze", "addresses", *get_counts(tables["addresses"], "address_id")),
        ("bronze", "products", *get_counts(tables["products"], "id")),
        ("silver", "clients", *get_counts(tables["active"], "client_id")),
        ("silver", "addresses", *get_counts(tables["addresses"], "address_id")),
        ("silver", "products", sum(map(len, components)), len(components)),
        ("gold", "clients_address", *get_counts(tables["joined"], "address_id")),
        ("gold", "products", len(components), len(components)),
        ("gold", "packages", *get_counts(package_keys, 0)),
    ]
    assert_same_rows(full_refresh_restart(spark, data_dir), expected)
    assert "Restarting the refresh at the silver layer" in caplog.messages


def test_silver_products_has_one_row_per_package_and_one_key_per_product(
    spark, data_dir
):
    products = [
        product
        for product in input_rows(data_dir, "raw_products")
        if product["packages"]
    ]
    silver_df = silver.silver_products(spark, data_dir)
    expected = [row for product in products for row in expected_silver_rows(product)]
    assert_same_rows(silver_df.drop("product_id"), expected)

    key_counts = Counter(
        key for (key,) in collect_tuples(silver_df.select("product_id"))
    )
    assert sorted(key_counts.values()) == sorted(
        len(product["packages"]) for product in products
    )
    assert all(re.fullmatch(f"prod-{UUID_PATTERN}", key) for key in key_counts)


def test_gold_products_aggregates_silver_and_preserves_keys(spark, data_dir, tmp_path):
    catalog_df = gold.gold_products(spark, data_dir, str(tmp_path))
    products = [
        product
        for product in input_rows(data_dir, "raw_products")
        if product["packages"]
    ]
    assert_same_rows(catalog_df.drop("product_id"), map(catalog_entry, products))

    silver_df = Lake(str(tmp_path)).table("silver", "products").read(spark)
    assert_same_rows(
        catalog_df.select("product_id"), silver_df.select("product_id").distinct()
    )


def test_gold_results_do_not_depend_on_partitioning(spark, awkward_dir):
    silver_df = silver.silver_products(spark, awkward_dir)
    shuffled_df = silver_df.repartition(5, "weight").sortWithinPartitions(
        "package_pos", ascending=False
    )
    assert_same_rows(
        gold.build_product_catalog(shuffled_df), gold.build_product_catalog(silver_df)
    )
    assert_same_rows(
        gold.build_package_inventory(shuffled_df),
        gold.build_package_inventory(silver_df),
    )


def test_gold_packages_are_stored_in_key_order(spark, awkward_dir, tmp_path):
    inventory = collect_dicts(gold.gold_packages(spark, awkward_dir, str(tmp_path)))
    files = list_data_files(tmp_path / "gold" / "packages")
    stored_keys = [
        key for file in files for key in pq.read_table(file)["package_id"].to_pylist()
    ]
    assert len(stored_keys) == len(inventory)
    assert stored_keys == sorted(
        stored_keys, key=lambda key: (key is not None, key or "")
    )
