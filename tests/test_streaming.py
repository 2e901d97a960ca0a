"""Streaming tests covering redelivery, late data, clock skew, crash recovery and compaction."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cratelake.jobs import read_sql_definition
from cratelake.schemas import (
    ADDRESS_FEED,
    ADDRESSES,
    BIGINT,
    CLIENT_FEED,
    CLIENTS,
    PRODUCT_FEED,
    TEXT,
    build_struct,
)
from cratelake.sources.tables import load
from cratelake.streaming import layers, monitors, pairs, prices
from cratelake.streaming.batch_log import BatchLog
from cratelake.streaming.replay import build_period_filters
from cratelake.streaming.runner import STATE_PROVIDER
from tests.awkward_data import make_edge_case_tables
from tests.plain_python import read_archived_files, parse_bronze_rows
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    write_data_folder,
)


class StreamingInputDir:
    """A streaming source directory to which tests write one Parquet file per batch of records."""

    def __init__(self, spark, folder: Path, schema):
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def deliver(self, records: list[dict]) -> None:
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(records, self.schema),
            self.folder / f"{file_index}.parquet",
        )


def at(hour: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hour)


def make_event(
    seq: int, hour: float = 0, arrived: float | None = None, **fields
) -> dict:
    return {
        "seq": seq,
        "sent_at": at(hour),
        "arrived_at": at(arrived or hour),
        **fields,
    }


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


def test_each_file_is_ingested_once_across_restarts(spark, data_dir, root):
    expected = [
        {"file_id": file["file_id"]} | row
        for file in read_archived_files(data_dir, "json_files", "addresses")
        for row in parse_bronze_rows(file["body"], ADDRESSES)
    ]
    assert_same_rows(layers.stream_bronze_files(spark, data_dir, root), expected)
    assert_same_rows(
        layers.stream_bronze_files(spark, data_dir, root, deliveries=1), expected
    )


@pytest.mark.parametrize(
    "job, half",
    [
        (layers.stream_silver_clients, "alternate"),
        (layers.stream_gold_client_addresses, "earlier"),
        (monitors.stream_address_activity, "alternate"),
        (monitors.stream_new_packages, "earlier"),
        (pairs.stream_client_address_pairs, "earlier"),
        (pairs.stream_client_address_pairs, "alternate"),
        (prices.stream_price_changes, "earlier"),
        (prices.stream_price_changes, "alternate"),
    ],
)
def test_replay_processes_records_added_to_feed(
    spark, awkward_dir, tmp_path, root, job, half
):
    tables = make_edge_case_tables()
    feeds = {name: rows for name, rows in tables.items() if name.endswith("_feed")}
    arrivals = sorted(row["arrived_at"] for rows in feeds.values() for row in rows)
    for name, rows in feeds.items():
        earlier_rows = [
            row for row in rows if row["arrived_at"] < arrivals[len(arrivals) // 2]
        ]
        feeds[name] = earlier_rows if half == "earlier" else rows[::2]
    job(
        spark,
        write_data_folder(tmp_path / "half", **tables | feeds),
        root,
        deliveries=2,
    )
    assert_matches_sql(
        job(spark, awkward_dir, root, 1), read_sql_definition(job), awkward_dir
    )
    assert half == "alternate" or not list(Path(root).glob("rerun-*"))


def test_stale_record_does_not_reactivate_client(spark, tmp_path, root):
    def make_client_event(seq, client_id, day, status):
        return make_event(
            seq,
            client_id=client_id,
            updated_at=day and at(24 * day).date(),
            status=status,
        )

    source = StreamingInputDir(spark, tmp_path / "inbox", CLIENT_FEED)
    steps = [
        (
            [
                make_client_event(1, "a", 1, "active"),
                make_client_event(2, "b", None, "active"),
            ],
            [("a", 1), ("b", 2)],
        ),
        (
            [
                make_client_event(3, "a", 5, "inactive"),
                make_client_event(4, "b", 1, "active"),
            ],
            [("b", 4)],
        ),
        (
            [
                make_client_event(5, "a", 2, "active"),
                make_client_event(2, "b", None, "active"),
            ],
            [("b", 4)],
        ),
    ]
    for records, expected in steps:
        source.deliver(records)
        layers.start_silver_clients(source.stream, root).awaitTermination()
        silver_df = layers.read_silver_clients(spark, root)
        assert_same_rows(silver_df.select("client_id", "last_seq"), expected)


def test_address_redelivered_after_restart_is_appended_once(spark, tmp_path, root):
    source = StreamingInputDir(spark, tmp_path / "inbox", ADDRESS_FEED)
    clients_df = make_df(spark, [("a", "Ana")], CLIENTS)
    first_event = make_event(1, client_id="a")
    for records in (
        [first_event, make_event(2, 9000, client_id="b")],
        [first_event, make_event(3)],
    ):
        source.deliver(records)
        layers.start_gold_client_addresses(
            source.stream, clients_df, root
        ).awaitTermination()
    gold_df = layers.read_gold_client_addresses(spark, root)
    assert_same_rows(gold_df.select("seq", "first_name"), [(1, "Ana"), (2, None)])


def test_new_package_counts_accumulate_across_batches(spark, tmp_path, root):
    source = StreamingInputDir(spark, tmp_path / "inbox", PRODUCT_FEED)
    inventory_df = make_df(spark, [("old", 1)], "package_id string, subpackage_id int")
    packages = [
        {"itemNo": item_no, "subitemNo": 1} for item_no in ("old", "new", "new", None)
    ]
    first_event = make_event(1, 5, packages=packages)
    for records in ([first_event], [first_event, make_event(2, 3, packages=packages)]):
        source.deliver(records)
        monitors.start_new_packages(
            source.stream, inventory_df, root
        ).awaitTermination()
    assert_same_rows(
        monitors.read_new_packages(spark, root), [("new", 1, at(3), at(5), 2)]
    )


def test_batch_that_crashes_after_write_is_counted_once(
    spark, tmp_path, root, monkeypatch
):
    source = StreamingInputDir(spark, tmp_path / "inbox", ADDRESS_FEED)
    first_event = make_event(1, 0.25, state="East", lat="1", lon="1")
    source.deliver([first_event])
    monitors.start_address_activity(source.stream, root).awaitTermination()

    original_append = BatchLog.append

    def append_then_crash(*args):
        original_append(*args)
        raise ConnectionError("made up for the test")

    source.deliver([first_event, make_event(2, 0.75, arrived=900, state="East")])
    monkeypatch.setattr(BatchLog, "append", append_then_crash)
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        monitors.start_address_activity(source.stream, root).awaitTermination()
    monkeypatch.undo()

    monitors.start_address_activity(source.stream, root).awaitTermination()
    assert_same_rows(
        monitors.read_address_activity(spark, root), [(at(0), "East", 2, 1, 1)]
    )


def test_input_watermark_bounds_deduplication_state(spark, tmp_path, root):
    source = StreamingInputDir(spark, tmp_path / "inbox", ADDRESS_FEED)
    watermarked_df = source.stream.withWatermark("arrived_at", "1 day")
    for records in (
        [make_event(1, 1), make_event(2, 100)],
        [make_event(2, 100), make_event(3, 101)],
    ):
        source.deliver(records)
        query = monitors.start_address_activity(watermarked_df, root)
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    assert_same_rows(
        monitors.read_address_activity(spark, root).select("record_count"), [(1,)] * 3
    )


def test_interval_query_stays_active_without_changing_session_config(
    spark, tmp_path, root
):
    source = StreamingInputDir(spark, tmp_path / "inbox", ADDRESS_FEED)
    query = monitors.start_address_activity(
        source.stream, root, interval="100 milliseconds"
    )
    try:
        assert spark.conf.get(STATE_PROVIDER, None) is None
        assert monitors.read_address_activity(spark, root).isEmpty()
        make_df(spark, [make_event(1)], ADDRESS_FEED).write.parquet(
            str(source.folder), mode="append"
        )
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert monitors.read_address_activity(spark, root).count() == 1


def test_stream_join_tolerates_clock_skew_and_evicts_old_state(spark, tmp_path, root):
    def make_client(seq, hour, arrived=None):
        return make_event(seq, hour, arrived, client_id="a", status="active")

    def make_address(seq, hour, arrived=None):
        return make_event(seq, hour, arrived, client_id="a")

    client_source = StreamingInputDir(spark, tmp_path / "clients", CLIENT_FEED)
    address_source = StreamingInputDir(spark, tmp_path / "addresses", ADDRESS_FEED)
    batches = [
        (
            [make_client(1, 900, arrived=1), make_client(2, 2)],
            [make_address(1, 950, arrived=1), make_address(2, 3)],
        ),
        ([make_client(3, 100)], [make_address(2, 3), make_address(3, 100)]),
        ([make_client(4, 76, arrived=100)], [make_address(4, 75.5, arrived=100)]),
        (
            [make_client(3, 100)],
            [make_address(5, 76, arrived=100), make_address(6, 900.5)],
        ),
    ]
    evicted_count = 0
    for client_records, address_records in batches:
        client_source.deliver(client_records)
        address_source.deliver(address_records)
        query = pairs.start_pairs(client_source.stream, address_source.stream, root)
        query.awaitTermination()
        operators = query.lastProgress.stateOperators
        evicted_count += sum(
            op.numRowsRemoved for op in operators if "Join" in op.operatorName
        )

    pairs_df = pairs.read_pairs(spark, root).select("client_seq", "address_seq")
    assert_same_rows(pairs_df, [(2, 2), (3, 3), (4, 5), (1, 6)])
    assert evicted_count > 0


def test_late_price_event_revises_next_price_change(spark, tmp_path, root):
    def make_price_event(seq, hour, price, arrived=None):
        return make_event(seq, hour, arrived, id=1, currency="EUR", price=price)

    source = StreamingInputDir(spark, tmp_path / "inbox", PRODUCT_FEED)
    steps = [
        (
            [make_price_event(1, 0, 10.0), make_price_event(2, 5, 20.0)],
            [(2, 10.0, 20.0)],
        ),
        (
            [make_price_event(3, 3, 20.0, arrived=6), make_price_event(2, 5, 20.0)],
            [(3, 10.0, 20.0)],
        ),
        (
            [make_price_event(4, 4, 30.0, arrived=7)],
            [(3, 10.0, 20.0), (4, 20.0, 30.0), (2, 30.0, 20.0)],
        ),
    ]
    for records, expected in steps:
        source.deliver(records)
        prices.start_price_changes(source.stream, root).awaitTermination()
        changes_df = prices.PriceTracker(root).read(spark)
        assert_same_rows(changes_df.select("seq", "old_price", "new_price"), expected)


def test_price_changes_stay_correct_after_pruning_finalized_observations(
    spark, sample_dir, root
):
    observations_df = prices.extract_price_observations(
        load(spark, sample_dir, "product_feed")
    )
    tracker = prices.PriceTracker(root, compact_every=2)
    for batch_id, period_filter in enumerate(
        build_period_filters([observations_df], "arrived_at", 6)
    ):
        tracker.apply(observations_df.filter(period_filter), batch_id)
    assert_matches_sql(
        tracker.read(spark),
        read_sql_definition(prices.stream_price_changes),
        sample_dir,
    )
    compacted_df = spark.read.parquet(f"{root}/observations/through-0000000005")
    assert compacted_df.count() < 0.6 * observations_df.count()


def test_batch_log_compacts_and_appends_idempotently(spark, root):
    def sum_by_key(entries_df):
        return entries_df.groupBy("key").agg(F.sum("total").alias("total"))

    schema = build_struct(key=TEXT, total=BIGINT)
    log = BatchLog(root, schema, sum_by_key, compact_every=2)
    for batch_id in (0, 1, 1, 2, 2, 3, 3, 4):
        log.append(make_df(spark, [("a", 10**batch_id)], schema), batch_id)
    assert_same_rows(log.read(spark), [("a", 11111)])
    assert_same_rows(log.entries(spark), [("a", 1111), ("a", 10000)])
    assert_same_rows(log.entries(spark, before=3), [("a", 11), ("a", 100)])
    superseded_dirs = sorted(Path(path).name for path in log.superseded(spark))
    assert superseded_dirs == ["batch-0000000000"]
