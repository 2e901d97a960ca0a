"""Single-step extracts from the client and address tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratelake.functions.keys import derived_key
from cratelake.operators.grouping import first_per_key
from cratelake.operators.joins import balanced_join
from cratelake.operators.rows import cast_columns, drop_null_keys, alias_paths
from cratelake.sources.tables import load


def clients_with_status(
    spark: SparkSession, data_dir: str, status: str = "inactive"
) -> DataFrame:
    """Filter clients by status. Defaults to inactive clients, for win-back campaigns."""
    return load(spark, data_dir, "raw_clients").filter(F.col("status") == status)


def client_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each client's contact details, excluding other personal data."""
    clients = load(spark, data_dir, "raw_clients")
    return clients.select(
        "last_name", "first_name", "email", "phone_number", "client_id"
    )


def clients_with_origin(
    spark: SparkSession, data_dir: str, origin: str = "shop"
) -> DataFrame:
    """Add an ``origin`` column to client records before merging them with another system's."""
    return load(spark, data_dir, "raw_clients").withColumn("origin", F.lit(origin))


def client_version_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a deterministic hash key to each client row. Only exact duplicates share a key."""
    clients = load(spark, data_dir, "raw_clients")
    return clients.select(
        derived_key("ver-", *clients.columns).alias("version_id"), "*"
    )


def first_client_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest feed record for each client, preserving null values."""
    feed = load(spark, data_dir, "client_feed").select(
        "client_id", "seq", "email", "status"
    )
    return first_per_key(feed, ["client_id"], ["seq"])


def keyed_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses that have both an address id and a client id."""
    return drop_null_keys(
        load(spark, data_dir, "raw_addresses"), ["client_id", "address_id"]
    )


def numeric_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast house numbers and coordinates to numeric types. Non-numeric values become null."""
    types = {"house_number": "int", "lat": "double", "lon": "double"}
    return cast_columns(
        load(spark, data_dir, "raw_addresses").select("address_id", *types), types
    )


def address_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each address's shipping label fields into a struct column."""
    fields = {
        "street": "road",
        "number": "house_number",
        "postcode": "postcode",
        "region": "state",
    }
    label = F.struct(*alias_paths(fields)).alias("label")
    return load(spark, data_dir, "raw_addresses").select("address_id", label)


def address_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each address to all its client's records, of any status, keeping unmatched addresses."""
    clients = load(spark, data_dir, "raw_clients").select(
        "client_id", "last_name", "status"
    )
    addresses = load(spark, data_dir, "raw_addresses").select(
        "client_id", "address_id", "postcode"
    )
    return balanced_join(clients, addresses, ["client_id"], "right")


def unique_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate addresses deterministically, keeping one full row per client and address id."""
    return first_per_key(
        load(spark, data_dir, "raw_addresses"), ["client_id", "address_id"]
    )
