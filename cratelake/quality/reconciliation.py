"""Bronze table profiling and bronze-to-gold row count reconciliation.

The gold join's cardinality is derived from per-key counts, without running the join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratelake.operators.profiles import profile_columns
from cratelake.sources.tables import load
from cratelake.views import compute_client_key_usage, has_packages

BRONZE_TABLES = ("raw_clients", "raw_addresses", "raw_products")


def reconcile_row_counts(
    clients: DataFrame, addresses: DataFrame, products: DataFrame
) -> DataFrame:
    """Count bronze input rows and the resulting gold rows per dataset and outcome."""
    has_key = F.col("client_id").isNotNull()
    active_rows = F.col("active_rows")
    address_rows = F.col("address_rows")
    zero = F.lit(0)
    join_outcomes = [
        _aggregate_outcome(
            "clients",
            "not_active",
            F.lit(True),
            F.col("client_rows") - active_rows,
            zero,
        ),
        _aggregate_outcome("clients", "no_key", ~has_key, active_rows, zero),
        _aggregate_outcome(
            "clients", "no_address", has_key & (address_rows == 0), active_rows, zero
        ),
        _aggregate_outcome(
            "clients",
            "published",
            has_key & (address_rows > 0),
            active_rows,
            active_rows * address_rows,
        ),
        _aggregate_outcome("addresses", "no_key", ~has_key, address_rows, zero),
        _aggregate_outcome(
            "addresses",
            "no_active_client",
            has_key & (active_rows == 0),
            address_rows,
            address_rows,
        ),
        _aggregate_outcome(
            "addresses",
            "one_client",
            has_key & (active_rows == 1),
            address_rows,
            address_rows,
        ),
        _aggregate_outcome(
            "addresses",
            "multiplied",
            has_key & (active_rows > 1),
            address_rows,
            active_rows * address_rows,
        ),
    ]
    product_outcomes = [
        _aggregate_outcome("products", "no_packages", ~has_packages(), F.lit(1), zero),
        _aggregate_outcome("products", "published", has_packages(), F.lit(1), F.lit(1)),
    ]
    totals = compute_client_key_usage(clients, addresses).agg(
        F.array(*join_outcomes).alias("fates")
    )
    return totals.union(products.agg(F.array(*product_outcomes))).select(
        F.inline("fates")
    )


def find_client_key_issues(clients: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return client ids that are unmatched or fan out in the gold join, with the issue type."""
    active_rows = F.col("active_rows")
    address_rows = F.col("address_rows")
    issue = (
        F.when(address_rows == 0, F.when(active_rows > 0, "no_address"))
        .when(F.col("client_rows") == 0, "unknown_client")
        .when(active_rows == 0, "no_active_client")
        .when(active_rows > 1, "multiplies")
    )
    return (
        compute_client_key_usage(clients, addresses)
        .select(
            "client_id", issue.alias("issue"), "client_rows", active_rows, address_rows
        )
        .filter(F.col("client_id").isNotNull() & F.col("issue").isNotNull())
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bronze rows are dropped, published or fanned out in gold, and why."""
    return reconcile_row_counts(
        *(load(spark, data_dir, name) for name in BRONZE_TABLES)
    )


def client_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List client ids with gold join integrity issues: unknown, inactive, duplicated or unused."""
    return find_client_key_issues(
        load(spark, data_dir, "raw_clients"), load(spark, data_dir, "raw_addresses")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each scalar bronze column for nulls, blanks, distinct values and length."""
    profiles = (
        profile_columns(load(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in BRONZE_TABLES
    )
    return reduce(DataFrame.union, profiles)


def _aggregate_outcome(
    dataset: str,
    outcome: str,
    condition: Column,
    bronze_rows: Column,
    gold_rows: Column,
) -> Column:
    """Build a report row struct that sums bronze and gold row counts where ``condition`` holds."""
    return F.struct(
        F.lit(dataset).alias("dataset"),
        F.lit(outcome).alias("fate"),
        F.zeroifnull(F.sum(F.when(condition, bronze_rows))).alias("input_rows"),
        F.zeroifnull(F.sum(F.when(condition, gold_rows))).alias("gold_rows"),
    )
