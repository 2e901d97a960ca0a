"""Column expressions and DataFrame transformations shared across jobs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratelake.functions.geo import is_valid_position
from cratelake.functions.times import to_microseconds
from cratelake.operators.rows import cast_columns, alias_paths
from cratelake.schemas import FLOAT

ACTIVE = "active"

# A feed record counts as late after an hour. Event-time streams accept records up to a day late.
LATE_ARRIVAL_THRESHOLD = timedelta(hours=1)
MAX_DELAY = timedelta(hours=24)

# Maps each flattened column name to its field path within an element of ``packages``.
PACKAGE_FIELDS = {
    "package_id": "itemNo",
    "subpackage_id": "subitemNo",
    "package_quantity": "quantity",
    "name": "name",
    "type_name": "typeName",
    "width": "measurements.dimensions.width",
    "height": "measurements.dimensions.height",
    "length": "measurements.dimensions.length",
    "dimension_unit": "measurements.dimensions.unit",
    "weight": "measurements.weight.value",
    "weight_unit": "measurements.weight.unit",
    "volume": "measurements.volume.value",
    "volume_unit": "measurements.volume.unit",
}


def is_active() -> Column:
    """True for client rows whose status is exactly ``active``; null if the status is null."""
    return F.col("status") == ACTIVE


def get_active_client_ids(clients: DataFrame) -> DataFrame:
    """Return the distinct non-null client ids that have an active row."""
    return (
        clients.filter(is_active() & F.isnotnull("client_id"))
        .select("client_id")
        .distinct()
    )


def compute_client_key_usage(clients: DataFrame, addresses: DataFrame) -> DataFrame:
    """Compute client, active and address row counts and the earliest sign-up per client id.

    Null ids are included. Aggregating a union of both tables avoids the hot-key skew of a join.
    """
    unioned = clients.select(
        "client_id", "status", "created_at", F.lit(True).alias("is_client")
    )
    unioned = unioned.unionByName(
        addresses.select("client_id"), allowMissingColumns=True
    )
    return unioned.groupBy("client_id").agg(
        F.count("is_client").alias("client_rows"),
        F.count_if(is_active()).alias("active_rows"),
        F.count_if(F.col("is_client").isNull()).alias("address_rows"),
        F.min("created_at").alias("first_created_at"),
    )


def with_numeric_position(addresses: DataFrame) -> DataFrame:
    """Cast ``lat`` and ``lon`` to 32-bit floats; non-numeric strings become null."""
    return cast_columns(addresses, {"lat": FLOAT, "lon": FLOAT})


def has_position() -> Column:
    """True for bronze or silver address rows whose ``lat`` and ``lon`` are valid coordinates."""
    return is_valid_position(F.col("lat").try_cast(FLOAT), F.col("lon").try_cast(FLOAT))


def get_located_addresses(addresses: DataFrame) -> DataFrame:
    """Return the addresses with valid coordinates, casting ``lat`` and ``lon`` to floats."""
    return with_numeric_position(addresses).filter(has_position())


def geocoder_query_position() -> tuple[Column, Column]:
    """Return the latitude and longitude sent to the geocoder; null if they are missing."""
    return F.get("coordinates", 0), F.get("coordinates", 1)


def has_packages() -> Column:
    """True for products with a non-empty ``packages`` array. Reads only one nested field."""
    return F.coalesce(F.array_size("packages.quantity") > 0, F.lit(False))


def package_struct_array(fields: Sequence[str]) -> Column:
    """Project ``packages`` to flat structs of ``fields``; a null element becomes a struct of nulls.

    Zipping one array per field allows nested column pruning. Exploding or transforming the whole
    ``packages`` array would force the scan to read every field.
    """
    return F.arrays_zip(
        *alias_paths({name: f"packages.{PACKAGE_FIELDS[name]}" for name in fields})
    )


def explode_packages(
    products: DataFrame, fields: Sequence[str], keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Return one row per package with the ``keep`` columns, ``package_pos`` and ``fields``."""
    exploded = F.posexplode(package_struct_array(fields)).alias(
        "package_pos", "_package"
    )
    return products.select(*keep, exploded).select("*", "_package.*").drop("_package")


def arrived_within(delay: timedelta) -> Column:
    """True for feed records that arrived at most ``delay`` after sending; null if unknown."""
    return F.unix_micros("arrived_at") - F.unix_micros("sent_at") <= to_microseconds(
        delay
    )
