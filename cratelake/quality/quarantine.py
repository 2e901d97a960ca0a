"""Row-level client and address validation. Invalid rows are quarantined with failure reasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratelake.functions.text import is_blank
from cratelake.operators.joins import lookup_join
from cratelake.operators.rows import failed_checks
from cratelake.schemas import ADDRESSES, CLIENTS
from cratelake.sources.quarantine import Quarantine
from cratelake.sources.tables import load, resolve_output_folder
from cratelake.views import has_position

REASONS_COLUMN = "reasons"


def validate_clients(clients: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing each client row's failed checks, or null if it is valid."""
    duplicate_ids = (
        clients.filter(~is_blank("client_id"))
        .groupBy("client_id")
        .count()
        .filter(F.col("count") > 1)
    )
    reasons = failed_checks(
        {
            "missing_client_id": is_blank("client_id"),
            "missing_first_name": is_blank("first_name"),
            "missing_last_name": is_blank("last_name"),
            "repeated_client_id": F.col("count").isNotNull(),
            "born_after_created": F.col("date_of_birth") > F.col("created_at"),
            "updated_before_created": F.col("updated_at") < F.col("created_at"),
        }
    )
    clients_with_counts = lookup_join(clients, duplicate_ids, ["client_id"])
    return clients_with_counts.select(*clients.columns, reasons.alias(REASONS_COLUMN))


def check_addresses(addresses: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing why an address is undeliverable, or null if it is valid."""
    required_cols = ("client_id", "address_id", "house_number")
    checks = {f"missing_{name}": is_blank(name) for name in required_cols}
    return addresses.withColumn(
        REASONS_COLUMN, failed_checks(checks | {"bad_position": ~has_position()})
    )


def client_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split clients by required-field, key and date checks, and return the quarantined rows."""
    tables = Quarantine(
        resolve_output_folder(spark, output, "clients"), CLIENTS, REASONS_COLUMN
    )
    tables.write(validate_clients(load(spark, data_dir, "raw_clients")))
    return tables.quarantined.read(spark)


def address_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split deliverable from undeliverable addresses, and return the quarantined rows."""
    tables = Quarantine(
        resolve_output_folder(spark, output, "addresses"), ADDRESSES, REASONS_COLUMN
    )
    tables.write(check_addresses(load(spark, data_dir, "raw_addresses")))
    return tables.quarantined.read(spark)
