"""Plain Python reference implementation of the ingestion rules, used to verify Spark results."""

import json
import math
import re
from collections.abc import Iterator
from datetime import date

import numpy as np
from pyspark.sql.types import ArrayType, DataType, StructType

from cratelake.schemas import BIGINT, DATE, FLOAT, INT, TEXT
from tests.support import input_rows

JSON_WHITESPACE = " \t\r\n"


class Number(str):
    """A JSON number stored as its original source text."""

    @property
    def is_integer(self) -> bool:
        return self.lstrip("-").isdigit()


DECODER = json.JSONDecoder(parse_int=Number, parse_float=Number)


def read_archived_files(data_dir: str, table: str, dataset: str) -> list[dict]:
    return [file for file in input_rows(data_dir, table) if file["dataset"] == dataset]


def parse_document(body: str) -> tuple[str, list[dict]]:
    """Return a JSON file's parse status and the records in its first top-level value."""
    text = body.strip(JSON_WHITESPACE)
    if not text:
        return "blank", []
    try:
        value, end = DECODER.raw_decode(text)
    except json.JSONDecodeError:
        return "malformed", []
    records = value if isinstance(value, list) else [value]
    if not all(isinstance(record, dict) for record in records):
        return "malformed", []
    return "ok" if end == len(text) else "trailing_content", records


def parse_bronze_rows(body: str, schema: StructType) -> list[dict]:
    status, records = parse_document(body)
    return [
        cast_json_value(record, schema)
        for record in ([{}] if status == "malformed" else records)
    ]


def expected_bronze_dataset(
    data_dir: str, dataset: str, schema: StructType
) -> list[dict]:
    files = read_archived_files(data_dir, "json_files", dataset)
    return [row for file in files for row in parse_bronze_rows(file["body"], schema)]


def cast_json_value(value, data_type: DataType):
    """Cast a JSON value to the given Spark type, returning None if it is incompatible."""
    if isinstance(data_type, StructType):
        if not isinstance(value, dict):
            return None
        return {
            field.name: cast_json_value(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        is_list = isinstance(value, list)
        return (
            [cast_json_value(item, data_type.elementType) for item in value]
            if is_list
            else None
        )
    if data_type == TEXT and value is not None:
        return str(value) if isinstance(value, str) else json.dumps(value)
    if data_type == DATE:
        return to_date(value) if type(value) is str else None
    if not isinstance(value, Number):
        return None
    if data_type in (INT, BIGINT):
        return int(value) if value.is_integer else None
    return to_float(value) if data_type == FLOAT else float(value)


def to_date(text: str | None) -> date | None:
    try:
        return date.fromisoformat(re.fullmatch(r"(\d{4}-\d\d-\d\d)(T.*)?", text)[1])
    except (TypeError, ValueError):
        return None


def to_float(text: str | None) -> float | None:
    try:
        return float(np.float32(float(text)))
    except (TypeError, ValueError):
        return None


def parse_csv_records(body: str, separator: str) -> Iterator[list[str | None]]:
    """Yield the fields of each non-empty CSV record. Unquoted empty fields become None."""
    field_pattern = re.compile(
        rf'(?:"((?:[^"]|"")*)"|([^{separator}\r\n]*))({separator}|\r?\n|\Z)'
    )
    record = []
    for quoted, unquoted, terminator in (
        match.groups() for match in field_pattern.finditer(body)
    ):
        record.append(unquoted or None if quoted is None else quoted.replace('""', '"'))
        if terminator != separator:
            if record != [None]:
                yield record
            record = []


def pad_record(record: list, width: int) -> list:
    return (record + [None] * width)[:width]


def position_of(address: dict) -> tuple[float, float] | None:
    lat = to_float(address["lat"])
    lon = to_float(address["lon"])
    is_valid = (
        None not in (lat, lon) and abs(lat) <= 90 and abs(lon) <= 180 and (lat or lon)
    )
    return (lat, lon) if is_valid else None


def get_nested_field(value: dict | None, path: str):
    """Return the value at a dotted path, or None if any field along the path is null."""
    for field_name in path.split("."):
        value = value and value[field_name]
    return value


def is_usable(amount: float | None) -> bool:
    return amount is not None and 0 < amount < math.inf


def extract_components(product: dict) -> list[tuple]:
    paths = ("itemNo", "subitemNo", "quantity")
    packages = product["packages"] or []
    return [
        tuple(get_nested_field(package, path) for path in paths) for package in packages
    ]


def expected_silver_rows(product: dict) -> Iterator[tuple]:
    """Yield the expected silver rows for a product, excluding the key column."""
    for position, component in enumerate(extract_components(product)):
        package = product["packages"][position]
        measurements = get_nested_field(package, "measurements")
        yield (
            get_nested_field(package, "name"),
            product["category"],
            get_nested_field(package, "typeName"),
            *(
                get_nested_field(measurements, f"dimensions.{dim}")
                for dim in ("width", "height", "length")
            ),
            get_nested_field(measurements, "weight.value"),
            get_nested_field(measurements, "volume.value"),
            get_nested_field(package, "quantity"),
            *(product[name] for name in ("price", "currency", "url")),
            component,
            product["id"],
            position,
        )


def catalog_entry(product: dict) -> tuple:
    """Return the expected gold row for a product, excluding the key column."""
    attributes = (product[name] for name in ("category", "url", "price", "currency"))
    return (
        get_nested_field(product["packages"][0], "name"),
        *attributes,
        extract_components(product),
    )
