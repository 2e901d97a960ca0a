"""Explicit schemas for the landed records and the tables in each layer.

Every field is nullable because file readers do not enforce non-null constraints. Required fields are
enforced by the checks in :mod:`cratelake.quality.quarantine`.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Merge ``base_schemas`` and ``fields`` in order. A repeated name overrides the type in place."""
    field_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# Raw and bronze: field names and order match the source system exports.

CLIENTS = build_struct(
    client_id=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    phone_number=TEXT,
    date_of_birth=DATE,
    gender=TEXT,
    occupation=TEXT,
    created_at=DATE,
    updated_at=DATE,
    status=TEXT,
)

ADDRESSES = build_struct(
    client_id=TEXT,
    address_id=TEXT,
    neighborhood=TEXT,
    coordinates=ArrayType(DOUBLE),
    road=TEXT,
    house_number=TEXT,
    suburb=TEXT,
    city_district=TEXT,
    state=TEXT,
    postcode=TEXT,
    country=TEXT,
    lat=TEXT,
    lon=TEXT,
)

PACKAGE = build_struct(
    name=TEXT,
    typeName=TEXT,
    itemNo=TEXT,
    articleNumber=TEXT,
    measurements=build_struct(
        dimensions=build_struct(width=FLOAT, height=FLOAT, length=FLOAT, unit=TEXT),
        weight=build_struct(value=FLOAT, unit=TEXT),
        volume=build_struct(value=FLOAT, unit=TEXT),
    ),
    quantity=INT,
    subitemNo=INT,
)

PRODUCTS = build_struct(
    id=BIGINT,
    price=FLOAT,
    currency=TEXT,
    measurement_ensembled_text=TEXT,
    url=TEXT,
    name=TEXT,
    category=TEXT,
    packages=ArrayType(PACKAGE),
)

# Change feeds: full records for inserts and updates. Rows with the same ``seq`` are duplicates.

ENVELOPE = build_struct(seq=BIGINT, sent_at=TIMESTAMP, arrived_at=TIMESTAMP)
CLIENT_FEED = build_struct(ENVELOPE, CLIENTS)
ADDRESS_FEED = build_struct(ENVELOPE, ADDRESSES)
PRODUCT_FEED = build_struct(ENVELOPE, PRODUCTS)

# The archive of landed files, one file per row.

LANDED_FILES = build_struct(
    file_id=BIGINT, dataset=TEXT, file_name=TEXT, landed_at=TIMESTAMP, body=TEXT
)

# Silver and gold.

MEASUREMENTS = build_struct(
    width=FLOAT, height=FLOAT, length=FLOAT, weight=FLOAT, volume=FLOAT
)
COMPONENT = build_struct(package_id=TEXT, subpackage_id=INT, package_quantity=INT)

SILVER_ADDRESSES = build_struct(ADDRESSES, lat=FLOAT, lon=FLOAT)

# Lineage of a silver product row: the source product ID and the package's array position.
PRODUCT_LINEAGE = build_struct(source_id=BIGINT, package_pos=INT)

SILVER_PRODUCTS = build_struct(
    build_struct(product_id=TEXT, name=TEXT, category=TEXT, type_name=TEXT),
    MEASUREMENTS,
    build_struct(package_quantity=INT, price=FLOAT, currency=TEXT, url=TEXT),
    build_struct(product_components=COMPONENT),
    PRODUCT_LINEAGE,
)

GOLD_CLIENT_ADDRESSES = build_struct(CLIENTS, SILVER_ADDRESSES)

GOLD_PRODUCTS = build_struct(
    product_id=TEXT,
    name=TEXT,
    category=TEXT,
    url=TEXT,
    price=FLOAT,
    currency=TEXT,
    product_components=ArrayType(COMPONENT),
)

GOLD_PACKAGES = build_struct(
    build_struct(package_id=TEXT, subpackage_id=INT, name=TEXT),
    MEASUREMENTS,
    stock_quantity=INT,
)

PACKAGE_KEY = ["package_id", "subpackage_id"]
PACKAGE_DESCRIPTION = ["name", *MEASUREMENTS.names]
