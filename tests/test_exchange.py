"""Tests that compare imports with plain Python reference parsers and verify exported files."""

import re
from collections import defaultdict

import pyarrow.orc
import pyarrow.parquet as pq
import pytest

from cratelake.exchange import exports, imports, publishing
from cratelake.schemas import ADDRESSES, CLIENTS, DATE, PRODUCTS
from tests import plain_python as plain
from tests.support import assert_same_rows, list_data_files, collect_dicts


def read_geocoder_records(data_dir: str) -> list[list]:
    return [
        [None if value == "NULL" else value for value in plain.pad_record(record, 12)]
        for file in plain.read_archived_files(data_dir, "csv_files", "addresses")
        for record in plain.parse_csv_records(file["body"], ";")
    ]


def test_client_csv_maps_columns_by_position_and_keeps_ragged_records(spark, data_dir):
    expected = [
        [
            plain.to_date(value) if field.dataType == DATE else value or None
            for field, value in zip(CLIENTS, plain.pad_record(record, len(CLIENTS)))
        ]
        for file in plain.read_archived_files(data_dir, "csv_files", "clients")
        for record in list(plain.parse_csv_records(file["body"], ","))[1:]
    ]
    assert_same_rows(imports.csv_scan(spark, data_dir), expected)


def test_source_dialect_overrides_default_csv_options(spark, data_dir):
    assert_same_rows(
        imports.scan_with_options(spark, data_dir), read_geocoder_records(data_dir)
    )


def test_unparseable_numbers_become_null(spark, data_dir):
    expected = [
        [*row[:10], *map(plain.to_float, row[10:])]
        for row in read_geocoder_records(data_dir)
    ]
    assert_same_rows(imports.permissive_scan(spark, data_dir), expected)


def test_json_documents_are_read_with_the_declared_schema(spark, data_dir):
    expected = plain.expected_bronze_dataset(data_dir, "products", PRODUCTS)
    assert_same_rows(imports.json_scan(spark, data_dir), expected)


def test_csv_type_inference_covers_all_values_in_all_files(spark, data_dir):
    def infer_type(values):
        type_checks = {
            "integer": lambda text: re.fullmatch(r"[+-]?\d+", text)
            and abs(int(text)) < 2**63,
            "number": lambda text: re.fullmatch(r"[+-]?\d*\.?\d+", text),
            "date": plain.to_date,
        }
        matching_types = (
            name
            for name, check in type_checks.items()
            if values and all(map(check, values))
        )
        return next(matching_types, "string")

    files = plain.read_archived_files(data_dir, "csv_files", "product_packages")
    tables = [
        list(plain.parse_csv_records(file["body"], ","))
        for file in files
        if file["body"]
    ]
    expected = []
    for position, name in enumerate(tables[0][0] if tables else []):
        values = [
            row[position] for table in tables for row in table[1:] if row[position]
        ]
        numbers = (
            list(map(float, values))
            if infer_type(values) in ("integer", "number")
            else [None]
        )
        expected.append(
            (
                name,
                position,
                infer_type(values),
                len(values),
                min(numbers),
                max(numbers),
            )
        )
    assert_same_rows(imports.csv_scan_inferred(spark, data_dir), expected)


def test_json_schema_inference_finds_fields_at_any_depth(spark, data_dir):
    scalars, containers = defaultdict(list), set()

    def visit(path, value):
        if isinstance(value, (dict, list)):
            containers.add(path)
            for key, item in (
                value.items() if isinstance(value, dict) else enumerate(value)
            ):
                visit(f"{path}[]" if isinstance(key, int) else f"{path}.{key}", item)
        else:
            scalars[path] += [] if value in (None, "") else [value]

    def infer_type(values):
        value_types = set(map(type, values))
        if value_types == {plain.Number}:
            return "bigint" if all(value.is_integer for value in values) else "double"
        return "boolean" if value_types == {bool} else "string"

    for file in plain.read_archived_files(data_dir, "json_files", "products"):
        for record in plain.parse_document(file["body"])[1]:
            visit("", record)
    # A path with both scalars and containers is inferred as a string with no nested fields.
    mixed_paths = tuple(path[1:] for path in containers if scalars.get(path))
    expected = [
        (path[1:], infer_type(values), len(values))
        for path, values in scalars.items()
        if path not in containers and not path[1:].startswith(mixed_paths)
    ]
    actual = collect_dicts(imports.json_scan_inferred(spark, data_dir))
    assert_same_rows(
        [row for row in actual if row["path"] not in mixed_paths], expected
    )


def test_json_lines_are_ingested_or_quarantined(spark, data_dir, tmp_path):
    def parse(line):
        try:
            return plain.cast_json_value(plain.DECODER.decode(line), ADDRESSES) | {
                "corrupt_line": None
            }
        except ValueError:
            return plain.cast_json_value({}, ADDRESSES) | {"corrupt_line": line}

    expected = [
        parse(line)
        for file in plain.read_archived_files(data_dir, "json_files", "address_lines")
        for line in re.split(r"\r?\n", file["body"])
        if line.strip()
    ]
    assert_same_rows(imports.json_lines_scan(spark, data_dir, str(tmp_path)), expected)
    quarantine_files = list_data_files(tmp_path / "outcome=quarantined")
    corrupt_rows = [row for row in expected if row["corrupt_line"]]
    assert sum(pq.read_metadata(file).num_rows for file in quarantine_files) == len(
        corrupt_rows
    )


def test_sorted_export_is_globally_ordered_across_files(spark, sample_dir, tmp_path):
    total = exports.packages_sorted_export(spark, sample_dir, str(tmp_path)).count()
    parts = [
        pq.read_table(file)["position"].to_pylist()
        for file in list_data_files(tmp_path)
    ]
    assert len(parts) > 1
    assert [position for part in parts for position in part] == list(
        range(1, total + 1)
    )


def test_csv_export_writes_several_files_with_headers(spark, awkward_dir, tmp_path):
    exports.csv_export(spark, awkward_dir, str(tmp_path))
    texts = [file.read_text(encoding="utf-8") for file in list_data_files(tmp_path)]
    assert len(texts) > 1
    assert all(text.startswith(",".join(CLIENTS.names) + "\n") for text in texts)
    assert '"say ""hi"", twice"' in "".join(texts)


def test_orc_export_applies_compression_and_overwrites_output(
    spark, awkward_dir, tmp_path
):
    row_count = exports.orc_round_trip(spark, awkward_dir, str(tmp_path)).count()
    assert (
        exports.orc_round_trip(spark, awkward_dir, str(tmp_path), "zlib").count()
        == row_count
    )
    assert {
        pyarrow.orc.ORCFile(file).compression for file in list_data_files(tmp_path)
    } == {"ZLIB"}


@pytest.mark.parametrize(
    "job", [publishing.catalog_table_sink, publishing.partitioned_table_sink]
)
def test_republishing_overwrites_existing_rows(
    spark, sample_dir, awkward_dir, tmp_path, job
):
    job(spark, sample_dir, str(tmp_path), job.__name__)
    job(spark, awkward_dir, str(tmp_path), job.__name__)
    assert_same_rows(spark.table(job.__name__), job(spark, awkward_dir))


def test_country_filter_prunes_partitions(spark, awkward_dir, tmp_path):
    partitioned_df = publishing.partitioned_table_sink(
        spark, awkward_dir, str(tmp_path)
    )
    expected = [row for row in collect_dicts(partitioned_df) if row["country"] == "007"]
    for file in set(list_data_files(tmp_path)) - set(
        list_data_files(tmp_path / "country=007")
    ):
        # Deliberately corrupt the other countries' files so that reading one fails the test.
        file.write_bytes(b"not Parquet")
    assert expected
    assert_same_rows(partitioned_df.filter("country = '007'"), expected)
