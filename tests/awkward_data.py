"""Small input tables made up mostly of edge-case values.

All data is synthetic, including the contact details and the malformed files. Each column is
sampled from a short list, producing duplicate keys, tied timestamps and combined edge cases.
"""

import json
import math
from datetime import UTC, date, datetime, timedelta
from random import Random

START_TIME = datetime(2025, 1, 13, tzinfo=UTC)

CLIENT_IDS = [None, "", " ", "C1", "c1 ", *["c1"] * 8, *(f"c{i}" for i in range(30))]
TEXTS = [
    *[None, "", "  ", "Ana", " Ana "],
    *['say "hi", twice', "back\\slash\\", "two\nlines", "𝒵oë", "#1"],
]
DATES = [
    None,
    date(1990, 5, 1),
    date(2021, 12, 31),
    date(2022, 1, 1),
    date(2024, 2, 29),
]

CLIENT_VALUES = {
    "client_id": CLIENT_IDS,
    "first_name": TEXTS,
    "last_name": TEXTS,
    "email": [
        *[None, "", "n/a"] * 10,
        *[" A@x.example", *(f"{name}@x.example" for name in "abcdefg")],
    ],
    "phone_number": [
        *[None, "-", "000000000", "123 456"] * 8,
        *["+999 123-4567", "9991234567", "٣٣٣٣٣٣٣"],
    ],
    "date_of_birth": [*DATES, date(2100, 1, 1)],
    "gender": [None, "", "F", "M"],
    "occupation": [*TEXTS, "long " * 2000],
    "created_at": DATES,
    "updated_at": DATES,
    "status": [
        None,
        "",
        "Active",
        "active ",
        "pending",
        *["active"] * 6,
        *["inactive"] * 3,
    ],
}

# Coordinates within a town, across the antimeridian and near a pole, plus invalid values.
POSITIONS = [
    *(
        (f"{40.5 + y / 1500}", f"{-3.75 + x / 1100}")
        for y in range(6)
        for x in range(5)
    ),
    *[("10", "179.9995"), ("10", "-179.9995"), ("10.001", "180")] * 2,
    *[
        ("89.9995", "0"),
        ("89.9994", "179"),
        ("90", "45"),
        ("0", "0.0004"),
        ("-0.0003", "0"),
    ],
    *[
        (" 40.5 ", "-3.75\t"),
        ("4.05e1", "-375E-2"),
        ("+40.5", "-3.75"),
        ("0.0", "0"),
        ("999", "1"),
    ],
    *[
        (None, "1"),
        ("", ""),
        ("n/a", "2"),
        ("NaN", "NaN"),
        ("Infinity", "1"),
        ("40,5", "3°"),
    ],
]

ADDRESS_VALUES = {
    "client_id": [*CLIENT_IDS[:-6], "stranger", " C1", " C2", "C3"],
    "address_id": [None, None, "", " ", *(f"a{i}" for i in range(90))],
    "neighborhood": TEXTS,
    "coordinates": [
        *[None, [], [40.5], [None, 1.0], [0.0, 0.0], [math.nan, 1.0], [91.0, 1.0]],
        *[[40.5, -3.75], [-3.75, 40.5], [40.5, -3.75, 600.0], [10.0, -180.0]],
    ],
    "road": [
        *[
            None,
            "",
            " ",
            "a",
            "b",
            "ab",
            "abc",
            "𝒵",
            "Calle Mayor",
            "calle  mayor ",
            "Calle Mayr",
        ],
        *[
            "Calle Mayor",
            "Clale Mayor",
            "Calle Menor",
            "Vía Añil",
            "Vía Añil",
            "VIA ANIL",
        ],
        *[
            "note " * 300 + "x",
            "note " * 300 + "x",
            "Note " * 150 + "y" + "note " * 150,
        ],
    ],
    "house_number": [None, "", " ", "1", "1", " 1", "1A", "1a", "2.5"],
    "suburb": TEXTS,
    "city_district": [None, "", "North", "South"],
    "state": [None, "", "East", "East", "east", "West / End=1%"],
    "postcode": [None, "", " ", "001", "001", " 001 ", "002", "003"],
    "country": [None, "", "Velm", "Velm", "VELM", "007"],
}

# The only address in its area, with no values for a report to count.
OUTLIER_ADDRESS = {"client_id": "stranger", "country": "Outland", "postcode": "999"}

AMOUNTS = [None, 0.0, -1.0, math.nan, math.inf, *[1.0, 10.0, 10.0, 2.5] * 4]

PACKAGE_VALUES = {
    "name": [None, "", "top", "top", "TOP"],
    "typeName": [None, "", "leg", "door"],
    "itemNo": [None, "", "9", "10", "010", "é", "𝒵", "ｚ", *map(str, range(100, 160))],
    "articleNumber": [None, "1.2"],
    "quantity": [None, -2, 0, 1, 1, 1, 3, 334, 1001, 2**31 - 1],
    "subitemNo": [None, 1, 1, 1, 2, 10],
}

PRODUCT_VALUES = {
    "id": [None, None, -5, *[2**40] * 8, *range(40)],
    "price": [*AMOUNTS, 19.99],
    "currency": [None, "", "eur", *["EUR"] * 6],
    "measurement_ensembled_text": [
        *[None, "", "  ", "120x60x75 cm", " 1,5 X 2.25m ", "20×30 IN", "7mm", "0x0 cm"],
        *["1x2x3x4 cm", "40x15", "Ø 150 cm", "70/130x150 cm"],
        *["1. cm", "10 cm\n", "10\tcm", "٣ cm", "1 0 cm"],
    ],
    "url": [None, "https://shop.example/p"],
    "name": TEXTS,
    "category": [None, "", "Beds", "Beds", "beds", "Décor"],
}

# Send-to-arrival delays at and around each threshold. Negative delays simulate clock skew.
DELAYS = [
    *[timedelta(0), timedelta(minutes=5), timedelta(hours=20)] * 2,
    *(
        timedelta(hours=hours, microseconds=offset)
        for hours in (1, 24)
        for offset in (0, 1)
    ),
    *[timedelta(days=4), timedelta(minutes=-2), timedelta(days=-3)],
]

EMPTY_DOCUMENTS = ["", " \r\n\t", "[]", "{}"]
MALFORMED_DOCUMENTS = ["null", "12", "plain text", "[1, 2]", "[{}, null]", "[[{}]]"]

EDGE_CASE_RECORDS = {
    "clients": [
        '{"client_id": 7, "Email": "a@x.example", "gender": true, "phone_number": 1.50}',
        '{"first_name": "\\u00e9\\ud835\\udcb5", "created_at": "2020-01-02T10:11:12", '
        '"extra": {"a": 1}}',
        '{"date_of_birth": "2021-02-30", "created_at": "01/05/1990", "updated_at": "", '
        '"status": "x"}',
        '{"created_at": "unknown", "updated_at": 20200102, "status": null, "extra": null}',
    ],
    "addresses": [
        '{"coordinates": "40.5,-3.75", "lat": 40.50, "lon": -3e0, "postcode": 1, '
        '"client_id": "c1"}',
        '{"coordinates": {"road": "inner"}, "road": "outer", "Road": "other", "state": false}',
        '{"coordinates": [1, null, 2.5], "house_number": "", "suburb": null}',
    ],
    "products": [
        '{"id": "7", "price": "9.5", "packages": "none", "name": 5, "tags": [], "sizes": [null]}',
        '{"id": 8, "price": 3, "packages": [{"quantity": "2", "itemNo": 12}, null], "a.b": true}',
        '{"id": 9, "grid": [[1, 2], [], [3.5]], "note": "", "rating": {"stars": 4, "by": null}}',
    ],
}

CLIENT_HEADER = ",".join(CLIENT_VALUES)

CSV_BODIES = {
    "clients": [
        "",
        CLIENT_HEADER,
        "Id,Name\r\nc8,mixed\nc9,endings\r\n\r\n\nc10\n",
        f'{CLIENT_HEADER}\nc1,"a,""b""\nc", x ,"",\\,1990-05-01,,"d\\",'
        "2021-02-30,01/05/1990,active\n\n",
        "Id,Name\r\n#c2,Bo\r\n\r\nc3,,,,,,,,2020-01-02T10:11:12,unknown,active,extra\r\n,,\r\nc4,𝒵",
        '"Client\nid",Name\r\nc5,Cy\r\n\r\nc6,,,,,1990-05-01\r\nc7,,,,,,,,,,active\r\n',
    ],
    "addresses": [
        "",
        "\n",
        "c5;mixed\r\nc6;endings\nc7;NULL\r\n",
        'c1;a1;"x;""y""\nz";"";NULL;;s; t ;007;V;40.5;-3.75\r\n'
        "c2;NULL\r\n\r\n;;;;;;;;;;n/a;NULL\r\n",
        'c3;a3;n;r;1;s;d;s;001;V;1e1;40,5;extra\n\n"c4";"a\\"\nnull',
    ],
    "product_packages": [
        "",
        "whole,big,mixed,day,almost,suffix,none,text\n",
        'whole,big,mixed,day,almost,suffix,none,text\n007,1,1,2024-02-29,2024-1-5,12d,,"a\nb"\n',
        "whole,big,mixed,day,almost,suffix,none,text\r\n"
        '-3,99999999999999999999,2.5,,2024-01-05,1,"",7\r\n+4,,-.5,2024-12-01,,,,\r\n',
    ],
}


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    random = Random(seed)
    factories = {
        "clients": _make_client,
        "addresses": _make_address,
        "products": _make_product,
    }
    documents = {
        name: _make_json_documents(random, make_record, EDGE_CASE_RECORDS[name])
        for name, make_record in factories.items()
    }
    return {
        "raw_clients": _add_duplicate_and_null_rows(
            random, [_make_client(random) for _ in range(90)]
        ),
        "raw_addresses": _add_duplicate_and_null_rows(
            random, [*(_make_address(random) for _ in range(300)), OUTLIER_ADDRESS]
        ),
        "raw_products": _add_duplicate_and_null_rows(
            random, [_make_product(random) for _ in range(70)]
        ),
        "client_feed": _feed(random, _make_client),
        "address_feed": _feed(random, _make_address),
        "product_feed": _feed(random, _make_product),
        "json_files": _make_archive_rows(
            random, documents | {"address_lines": _make_address_json_lines(random)}
        ),
        "csv_files": _make_archive_rows(random, CSV_BODIES),
    }


def _draw(random: Random, column_values: dict[str, list]) -> dict:
    return {column: random.choice(choices) for column, choices in column_values.items()}


def _make_client(random: Random) -> dict:
    return _draw(random, CLIENT_VALUES)


def _make_address(random: Random) -> dict:
    lat, lon = random.choice(POSITIONS)
    return _draw(random, ADDRESS_VALUES) | {"lat": lat, "lon": lon}


def _make_product(random: Random) -> dict:
    def maybe_null(value):
        return value if random.random() < 0.9 else None

    def make_measurement(fields: list[str], units: list[str]):
        values = dict.fromkeys(fields, AMOUNTS) | {
            "unit": [None, "?", *units, *units[:1] * 9]
        }
        return maybe_null(_draw(random, values))

    def make_package():
        measurements = {
            "dimensions": make_measurement(
                ["width", "height", "length"], ["cm", " MM ", "m", "in"]
            ),
            "weight": make_measurement(["value"], ["kg", "G", "lb"]),
            "volume": make_measurement(["value"], ["l", "ml ", "m3"]),
        }
        return maybe_null(
            _draw(random, PACKAGE_VALUES) | {"measurements": maybe_null(measurements)}
        )

    packages = [make_package() for _ in range(random.choice([0, 1, 1, 2, 4]))]
    duplicates = packages[:1] if random.random() < 0.2 else []
    return _draw(random, PRODUCT_VALUES) | {
        "packages": maybe_null(packages + duplicates)
    }


def _add_duplicate_and_null_rows(random: Random, rows: list[dict]) -> list[dict]:
    return [*rows, *random.choices(rows, k=len(rows) // 8), {}, {}]


def _feed(random: Random, make_record) -> list[dict]:
    records = []
    for seq in random.sample(range(1000), 160):
        sent_at = START_TIME + timedelta(
            days=random.randrange(4), minutes=30 * random.randrange(-2, 3)
        )
        arrived_at = sent_at + random.choice(DELAYS)
        nullable_sent_at = sent_at if random.random() < 0.9 else None
        envelope = {"seq": seq, "sent_at": nullable_sent_at, "arrived_at": arrived_at}
        records.append(envelope | make_record(random))
    return records + random.choices(records, k=20)


def _make_json_documents(
    random: Random, make_record, edge_case_records: list[str]
) -> list[str]:
    def make_document(indent=None) -> str:
        records = [_to_json_compatible(make_record(random)) for _ in range(12)]
        return json.dumps(records, indent=indent, ensure_ascii=bool(indent))

    return [
        *EMPTY_DOCUMENTS,
        *MALFORMED_DOCUMENTS,
        make_document(),
        make_document(indent=2) + "\n",
        make_document()[:-40],
        make_document()[:-1],
        make_document() + "]",
        make_document() + ', "more"',
        f" {edge_case_records[-1]} ",
        edge_case_records[-1][:-1],
        "\n".join(reversed(edge_case_records)),
        f"[{', '.join(edge_case_records)}]",
    ]


def _to_json_compatible(value):
    """Recursively convert dates to ISO strings and non-finite floats (invalid JSON) to None."""
    if isinstance(value, dict):
        return {key: _to_json_compatible(item) for key, item in value.items()}
    if isinstance(value, list):
        return list(map(_to_json_compatible, value))
    if isinstance(value, float) and not math.isfinite(value):
        return None
    return value.isoformat() if isinstance(value, date) else value


def _make_address_json_lines(random: Random) -> list[str]:
    lines = [json.dumps(_to_json_compatible(_make_address(random))) for _ in range(8)]
    truncated = [lines[0][:-1], lines[1][:50], EDGE_CASE_RECORDS["addresses"][0][:-9]]
    malformed = ["", "  ", "plain text", *truncated]
    return [
        "",
        "\n".join(lines + malformed),
        "\r\n".join(malformed + EDGE_CASE_RECORDS["addresses"]) + "\r\n",
    ]


def _make_archive_rows(random: Random, bodies: dict[str, list[str]]) -> list[dict]:
    files = [
        (dataset, body) for dataset, contents in bodies.items() for body in contents
    ]
    return [
        {
            "file_id": index - 3,
            "dataset": dataset,
            "file_name": f"_[{index}]:*.gz",
            "landed_at": START_TIME + timedelta(hours=random.randrange(9)),
            "body": body,
        }
        for index, (dataset, body) in enumerate(random.sample(files, len(files)))
    ]
