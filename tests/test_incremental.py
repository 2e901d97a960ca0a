"""Incremental merges are idempotent and preserve keys and unchanged rows."""

import re
from collections import defaultdict
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from cratelake.incremental import addresses, clients, products
from cratelake.schemas import ADDRESS_FEED, PACKAGE_KEY
from cratelake.sources import folders
from tests.awkward_data import make_edge_case_tables
from tests.plain_python import catalog_entry, extract_components
from tests.support import (
    UUID_PATTERN,
    assert_same_rows,
    list_data_files,
    make_df,
    input_rows,
    collect_dicts,
    write_data_folder,
)

MIN_TIMESTAMP = datetime.min.replace(tzinfo=UTC)

MERGE_JOBS = [
    clients.silver_clients_upsert,
    addresses.gold_client_addresses_incremental,
    addresses.address_partition_reload,
    products.gold_products_upsert,
    products.gold_packages_merge,
]


def unfed(data_dir: str, base_dir: Path) -> str:
    """Write a data directory with the products from `data_dir` and no change feeds."""
    return write_data_folder(
        base_dir / "unfed", raw_products=input_rows(data_dir, "raw_products")
    )


@pytest.mark.parametrize("job", MERGE_JOBS)
def test_merge_rewrites_only_changed_partitions(spark, awkward_dir, tmp_path, job):
    table_path = tmp_path / "table"
    initial_rows = collect_dicts(job(spark, awkward_dir, str(table_path)))
    initial_files = list_data_files(table_path)
    assert not (table_path / "_staged").exists()
    assert_same_rows(job(spark, awkward_dir, str(table_path)), initial_rows)
    assert list_data_files(table_path) == initial_files

    record = {
        "seq": 10**9,
        "arrived_at": datetime(2025, 2, 1, tzinfo=UTC),
        "status": "active",
    }
    record |= {
        "client_id": "new",
        "address_id": "new",
        "id": 10**9,
        "packages": [{"itemNo": "9"}],
    }
    feeds = dict.fromkeys(("client_feed", "address_feed", "product_feed"), [record])
    batch_dir = write_data_folder(
        tmp_path / "portion", **make_edge_case_tables() | feeds
    )
    assert job(spark, batch_dir, str(table_path)).count() == len(initial_rows) + 1
    rewritten_dirs = {
        file.parent for file in set(initial_files) ^ set(list_data_files(table_path))
    }
    assert len([path for path in rewritten_dirs if path.parent == table_path]) == 1


def test_upsert_can_empty_a_bucket_and_keeps_original_bucket_count(spark, tmp_path):
    raw_clients = [{"client_id": client_id, "status": "active"} for client_id in "ab"]
    for num_buckets, inactive_id, expected in (50, "a", [("b",)]), (3, "b", []):
        feed = [{"seq": 1, "client_id": inactive_id, "status": "inactive"}]
        batch_dir = write_data_folder(
            tmp_path / inactive_id, raw_clients=raw_clients, client_feed=feed
        )
        merged_df = clients.silver_clients_upsert(
            spark, batch_dir, str(tmp_path / "table"), num_buckets
        )
        assert_same_rows(merged_df.select("client_id"), expected)


@pytest.mark.parametrize("job", MERGE_JOBS)
def test_out_of_order_batches_match_single_merge(spark, awkward_dir, tmp_path, job):
    tables = make_edge_case_tables()
    for batch_id in (0, 1):
        feeds = {
            name: rows[batch_id::2]
            for name, rows in tables.items()
            if name.endswith("_feed")
        }
        batch_dir = write_data_folder(
            tmp_path / f"portion-{batch_id}", **tables | feeds
        )
        merged_df = job(spark, batch_dir, str(tmp_path / "table"))
    assert_same_rows(
        merged_df.drop("product_id"), job(spark, awkward_dir).drop("product_id")
    )


@pytest.mark.parametrize("step", ["table", "_staged", "_published"])
def test_interrupted_merge_can_be_retried(
    spark, awkward_dir, tmp_path, monkeypatch, step
):
    mark_complete = folders.mark_complete
    table_path = str(tmp_path / "table")

    def fail_at_step(session, folder):
        if folder.endswith(step):
            raise ConnectionError("made up for the test")
        mark_complete(session, folder)

    if step != "table":
        no_feed_dir = write_data_folder(
            tmp_path / "unfed", raw_clients=make_edge_case_tables()["raw_clients"]
        )
        clients.silver_clients_upsert(spark, no_feed_dir, table_path)
    monkeypatch.setattr(folders, "mark_complete", fail_at_step)
    with pytest.raises(ConnectionError):
        clients.silver_clients_upsert(spark, awkward_dir, table_path)
    monkeypatch.undo()

    assert folders.is_complete(spark, table_path) == (step != "table")
    merged_df = spark.read.parquet(table_path).filter("last_seq IS NOT NULL")
    assert merged_df.isEmpty() == (step == "_staged")
    retried_df = clients.silver_clients_upsert(spark, awkward_dir, table_path)
    assert_same_rows(retried_df, clients.silver_clients_upsert(spark, awkward_dir))


def test_product_upsert_replaces_rows_and_preserves_surrogate_keys(
    spark, data_dir, tmp_path
):
    feed = input_rows(data_dir, "product_feed")
    feed.sort(key=lambda record: (record["sent_at"] or MIN_TIMESTAMP, record["seq"]))
    latest_by_id = {record["id"]: record for record in feed if record["id"] is not None}
    unchanged_rows = [
        row
        for row in input_rows(data_dir, "raw_products")
        if row["id"] not in latest_by_id
    ]
    expected = [
        (*catalog_entry(row), row["id"], row.get("seq"))
        for row in [*unchanged_rows, *latest_by_id.values()]
        if row["packages"]
    ]
    table_path = str(tmp_path / "table")
    old_keys = defaultdict(set)
    for row in collect_dicts(
        products.gold_products_upsert(spark, unfed(data_dir, tmp_path), table_path)
    ):
        old_keys[row["source_id"]].add(row["product_id"])
    merged_df = products.gold_products_upsert(spark, data_dir, table_path)
    assert_same_rows(merged_df.drop("product_id"), expected)

    new_keys = {row["product_id"]: row["source_id"] for row in collect_dicts(merged_df)}
    assert len(new_keys) == len(expected)
    for key, source_id in new_keys.items():
        assert re.fullmatch(f"prod-{UUID_PATTERN}", key)
        assert key in old_keys[source_id] or not old_keys[source_id]


def test_package_merge_preserves_unchanged_packages(spark, awkward_dir, tmp_path):
    table_path = str(tmp_path / "table")
    products.gold_packages_merge(spark, unfed(awkward_dir, tmp_path), table_path)
    before_df = spark.createDataFrame(spark.read.parquet(table_path).toArrow())
    products.gold_packages_merge(spark, awkward_dir, table_path)
    records = input_rows(awkward_dir, "raw_products") + input_rows(
        awkward_dir, "product_feed"
    )
    expected_keys = {
        component[:2] for record in records for component in extract_components(record)
    }
    after_df = spark.read.parquet(table_path)
    assert_same_rows(after_df.select(PACKAGE_KEY), expected_keys)
    assert after_df.filter("last_seq IS NULL").exceptAll(before_df).isEmpty()


def test_late_records_are_appended_to_date_partition_without_rewriting_files(
    spark, tmp_path
):
    def make_record(seq, sent_day, arrived_day):
        sent_at = sent_day and datetime(2025, 1, sent_day, 23, 59, tzinfo=UTC)
        return seq, sent_at, datetime(2025, 1, arrived_day, 23, 59, tzinfo=UTC)

    table = addresses.daily_address_table(str(tmp_path))
    first_batch = [make_record(1, 1, 1), make_record(2, 2, 2), make_record(2, 2, 2)]
    addresses.append_new_records(
        table, make_df(spark, first_batch, ADDRESS_FEED), load_number=1
    )
    initial_files = list_data_files(tmp_path)

    second_batch = [make_record(2, 2, 2), make_record(3, 2, 5), make_record(4, None, 5)]
    addresses.append_new_records(
        table, make_df(spark, second_batch, ADDRESS_FEED), load_number=2
    )
    new_files = set(list_data_files(tmp_path)) - set(initial_files)
    assert all(file.exists() for file in initial_files)
    assert {file.parent.name for file in new_files} == {
        "sent_day=2025-01-02",
        "sent_day=2025-01-05",
    }
    assert_same_rows(
        table.read(spark).select("seq", "load_number", "sent_day"),
        [
            (1, 1, date(2025, 1, 1)),
            (2, 1, date(2025, 1, 2)),
            (3, 2, date(2025, 1, 2)),
            (4, 2, date(2025, 1, 5)),
        ],
    )
