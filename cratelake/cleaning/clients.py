"""Client deduplication and identity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratelake.operators.components import build_star_edges, with_component_totals
from cratelake.operators.grouping import sortable_row
from cratelake.operators.rows import drop_null_keys
from cratelake.sources.tables import load
from cratelake.views import compute_client_key_usage

MIN_PHONE_DIGITS = 7


def get_latest_versions(clients: DataFrame) -> DataFrame:
    """Return the latest full record for each client, with its count of distinct versions.

    Ties on ``updated_at`` are broken by the other columns, so input order does not matter.
    """
    key_cols = ["client_id"]
    versions = drop_null_keys(clients, key_cols).distinct()
    latest = versions.groupBy(*key_cols).agg(
        F.max(sortable_row(versions, key_cols, ["updated_at"])).alias("latest"),
        F.count("*").alias("version_count"),
    )
    return latest.select("*", "latest.*").select(*clients.columns, "version_count")


def normalize_contacts(clients: DataFrame) -> DataFrame:
    """Return one normalized row per valid email or phone number in each client record.

    Placeholders such as ``n/a`` or all zeros are dropped to avoid linking unrelated clients.
    """
    email = F.when(F.col("email").contains("@"), F.lower(F.trim("email")))
    digits = F.regexp_replace("phone_number", "[^0-9]", "")
    phone = F.when(
        (F.length(digits) >= MIN_PHONE_DIGITS) & digits.rlike("[1-9]"), digits
    )
    contacts = clients.select(
        "client_id", F.explode(F.array(email, phone)).alias("contact")
    )
    return drop_null_keys(contacts, ["client_id", "contact"])


def build_identity_clusters(clients: DataFrame) -> DataFrame:
    """Cluster client ids by shared contacts, labelling each with its cluster's min id and size."""
    client_ids = drop_null_keys(clients, ["client_id"]).select("client_id").distinct()
    edges = build_star_edges(normalize_contacts(clients), "client_id", ["contact"])
    aggregations = {"cluster_id": F.min("client_id"), "cluster_size": F.count("*")}
    return with_component_totals(client_ids, "client_id", edges, aggregations)


def find_owner_id_corrections(clients: DataFrame, addresses: DataFrame) -> DataFrame:
    """Find orphaned owner ids that match exactly one client id after trimming and lowercasing."""
    usage = compute_client_key_usage(clients, addresses).withColumn(
        "plain", F.lower(F.trim("client_id"))
    )
    non_blank_ids = usage.filter(F.col("plain") != "")
    unambiguous_ids = (
        non_blank_ids.filter(F.col("client_rows") > 0)
        .groupBy("plain")
        .agg(F.min("client_id").alias("suggested_id"), F.count("*").alias("spellings"))
        .filter(F.col("spellings") == 1)
    )
    corrections = non_blank_ids.filter(F.col("client_rows") == 0).join(
        unambiguous_ids, "plain"
    )
    return corrections.select("client_id", "suggested_id", "address_rows")


def client_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate clients to the latest record per id to prevent join fan-out."""
    return get_latest_versions(load(spark, data_dir, "raw_clients"))


def client_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster client ids linked directly or transitively by a shared email or phone number."""
    return build_identity_clusters(load(spark, data_dir, "raw_clients"))


def client_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest client ids for addresses orphaned in gold by case or padding mismatches."""
    clients = load(spark, data_dir, "raw_clients")
    return find_owner_id_corrections(clients, load(spark, data_dir, "raw_addresses"))
