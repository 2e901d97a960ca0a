"""Tests for the CLI, job discovery and the shared working directory."""

import json
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

import cratelake
from cratelake.cli import main
from cratelake.jobs import find_jobs
from cratelake.workspace import materialize, new_folder_path, get_shared_root
from tests.support import collect_tuples

PACKAGE_DIR = Path(cratelake.__file__).parent


def mock_spark_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock(
        **{"sparkContext.master": master, "sparkContext.getCheckpointDir": lambda: None}
    )
    spark.conf = {"spark.checkpoint.dir": checkpoint_dir}
    return spark


def test_refresh_command_builds_layers_and_reports_failure(spark, tmp_path, caplog):
    (tmp_path / "raw" / "clients").mkdir(parents=True)
    (tmp_path / "raw" / "addresses").mkdir()
    (tmp_path / "catalogue.json").write_text(
        json.dumps([{"packages": [{"itemNo": "1"}]}])
    )

    assert main(["refresh", str(tmp_path)]) == 1
    assert "restart with --first bronze" in caplog.text

    options = ["--location", "raw.products=catalogue.json", "--stock", "3"]
    assert main(["refresh", str(tmp_path), *options]) == 0
    assert pq.read_table(tmp_path / "gold" / "packages")[
        "stock_quantity"
    ].to_pylist() == [3]


def test_refresh_command_accepts_reader_options_and_partition_columns(spark, tmp_path):
    for name in ("clients", "addresses", "products"):
        (tmp_path / "raw" / name).mkdir(parents=True)
    lines = [
        json.dumps({"client_id": "a", "country": country}) for country in ("ES", "PT")
    ]
    (tmp_path / "raw" / "addresses" / "lines.json").write_text("\n".join(lines))
    options = ["--option", "raw.addresses.multiLine=false"]
    options += ["--partition", "gold.clients_address=country"]
    assert main(["refresh", str(tmp_path), *options]) == 0
    partition_dirs = (tmp_path / "gold" / "clients_address").glob("country=*")
    assert sorted(path.name for path in partition_dirs) == ["country=ES", "country=PT"]


def test_run_command_forwards_job_specific_options(spark, awkward_dir, tmp_path):
    options = [
        "--output",
        str(tmp_path / "lake"),
        "--stock",
        "5",
        "--save",
        str(tmp_path / "copy"),
    ]
    assert main(["run", "gold_packages", awkward_dir, *options]) == 0
    for output_dir in ("lake/gold/packages", "copy"):
        assert set(
            pq.read_table(tmp_path / output_dir)["stock_quantity"].to_pylist()
        ) == {5}


def test_run_command_logs_missing_table_path(spark, tmp_path, caplog):
    assert main(["run", "column_profile", str(tmp_path)]) == 1
    assert f"Cannot read {tmp_path}/raw_clients.parquet" in caplog.text


@pytest.mark.parametrize(
    "job, option",
    [
        ("nearest_stops", "--neighbors"),
        ("delivery_zones", "--zones"),
        ("client_address_book", "--page-size"),
        ("stream_silver_clients", "--deliveries"),
    ],
)
def test_run_command_rejects_zero_count(spark, awkward_dir, job, option):
    assert main(["run", job, awkward_dir, option, "0"]) == 1


def test_every_job_is_listed_and_documented(capsys):
    assert main(["jobs"]) == 0
    listed_jobs = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    readme = (PACKAGE_DIR.parent / "README.md").read_text(encoding="utf-8")
    assert listed_jobs == list(find_jobs())
    assert [name for name in listed_jobs if f"`{name}`" not in readme] == []


def test_every_sql_file_belongs_to_a_job():
    # Skip subpackages with their own CLI, since they have their own jobs and tests.
    standalone_dirs = {file.parent for file in PACKAGE_DIR.glob("*/__main__.py")}
    sql_files = [
        file
        for file in PACKAGE_DIR.rglob("*.sql")
        if file.parent not in standalone_dirs
    ]
    assert {file.stem for file in sql_files} <= find_jobs().keys()


def test_working_dirs_are_unique_and_under_shared_root():
    spark = mock_spark_session("yarn", "hdfs:///shared/")
    assert new_folder_path(spark, "edges").startswith("hdfs:///shared/cratelake/edges-")
    assert new_folder_path(spark, "edges") != new_folder_path(spark, "edges")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(mock_spark_session(master, None))


def test_local_session_without_checkpoint_dir_uses_temp_dir():
    spark = mock_spark_session("local[2]", None)
    get_shared_root(spark)
    assert Path(*spark.sparkContext.setCheckpointDir.call_args.args).is_dir()


def test_materialized_rows_are_read_from_shared_root(spark):
    df = materialize(spark.range(3), "numbers")
    assert sorted(collect_tuples(df)) == [(0,), (1,), (2,)]
    assert all(
        get_shared_root(spark).removeprefix("file:") in file for file in df.inputFiles()
    )
