"""Reports on clients and addresses. As in silver, a client is active if it has any active row."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratelake.operators.grouping import rollup_level
from cratelake.operators.joins import lookup_join
from cratelake.operators.ranking import paginate
from cratelake.operators.rows import drop_null_keys, create_literal_df
from cratelake.operators.skew import HotKeys, hot_keys, with_salt_bucket_count
from cratelake.sources.tables import load
from cratelake.views import get_active_client_ids, compute_client_key_usage
from cratelake.workspace import materialize

AREA_COLUMNS = ("country", "state", "city_district")


def compute_area_coverage(clients: DataFrame, addresses: DataFrame) -> DataFrame:
    """Roll up exact distinct address and active client counts, district (level 3) to overall (0).

    An address is unserved if any of its rows has no active client. Rows are partitioned by id and
    sorted by area, so large areas do not skew the shuffle. Each area then counts only the first
    occurrence of each id, which avoids holding a set of ids per area.
    """
    client_addresses = drop_null_keys(addresses, ["client_id"]).select(
        "client_id", "address_id", *AREA_COLUMNS
    )
    active_ids = get_active_client_ids(clients).withColumn(
        "active_id", F.col("client_id")
    )
    # Each row contributes an id to up to three metrics, which are counted in the same pass.
    ids_by_metric = {
        "address_count": F.col("address_id"),
        "active_client_count": F.col("active_id"),
        "unserved_address_count": F.when(F.isnull("active_id"), F.col("address_id")),
    }
    has_id = F.isnotnull("id")
    metric_index = F.col("kind")
    level = rollup_level(AREA_COLUMNS)
    [hot_ids] = hot_keys(
        [client_addresses.select(F.explode(F.array("client_id", "address_id")))]
    )
    id_occurrences = (
        lookup_join(client_addresses, active_ids, ["client_id"], hot=hot_ids).select(
            *AREA_COLUMNS,
            F.posexplode(F.array(*ids_by_metric.values())).alias("kind", "id")
        )
        # A null address id is not counted, but its area must still appear in the report.
        .filter(has_id | (metric_index == 0))
    )
    is_first_occurrence = has_id & (F.col("new_from") <= level)
    counts = (
        F.count_if(is_first_occurrence & (metric_index == index)).alias(name)
        for index, name in enumerate(ids_by_metric)
    )
    area_counts = (
        _deduplicate_hot_keys(id_occurrences, hot_ids)
        .withColumn("new_from", _first_occurrence_level())
        .rollup(*AREA_COLUMNS)
        .agg(level.alias("level"), *counts)
    )
    # Ensure the grand total row exists even when the input is empty.
    total_placeholder = create_literal_df(addresses.sparkSession, [(0,)], "level int")
    return (
        area_counts.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("level", *AREA_COLUMNS)
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in ids_by_metric))
    )


def build_address_book(
    clients: DataFrame, addresses: DataFrame, page_size: int
) -> DataFrame:
    """Paginate each active client's sorted address ids, with one empty page if it has none."""
    join_keys = ["client_id"]
    active_ids = get_active_client_ids(clients)
    client_addresses = drop_null_keys(addresses, [*join_keys, "address_id"]).select(
        *join_keys, "address_id"
    )
    active_addresses = materialize(
        lookup_join(client_addresses, active_ids, join_keys, "semi"), "address-ids"
    )
    pages = paginate(active_addresses, join_keys, "address_id", page_size)
    empty_pages = active_ids.join(
        client_addresses.select(*join_keys).distinct(), join_keys, "anti"
    ).select(*join_keys, F.lit(1), F.array(), F.lit(0))
    return pages.union(empty_pages).toDF(
        *join_keys, "page", "address_ids", "address_count"
    )


def compute_signup_cohorts(clients: DataFrame, addresses: DataFrame) -> DataFrame:
    """Count all clients, active clients and active clients with an address by first sign-up month."""
    month = F.col("cohort_month")
    is_active = F.col("active_rows") > 0
    cohorts = (
        drop_null_keys(compute_client_key_usage(clients, addresses), ["client_id"])
        .filter(F.col("client_rows") > 0)
        .groupBy(F.trunc("first_created_at", "month").alias("cohort_month"))
        .agg(
            F.count("*").alias("client_count"),
            F.count_if(is_active).alias("active_count"),
            F.count_if(is_active & (F.col("address_rows") > 0)).alias(
                "deliverable_count"
            ),
        )
    )
    # The window partition stays small: one row per calendar month.
    running_total = F.sum("client_count").over(
        Window.partitionBy(month.isNull()).orderBy(month)
    )
    return cohorts.withColumns(
        {
            "active_share": F.col("active_count") / F.col("client_count"),
            "cumulative_clients": F.when(month.isNotNull(), running_total),
        }
    )


def area_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report addresses and active clients by district, state and country, with subtotals."""
    return compute_area_coverage(*_load_clients_and_addresses(spark, data_dir))


def client_address_book(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate each active client's full list of address ids for downstream systems."""
    return build_address_book(*_load_clients_and_addresses(spark, data_dir), page_size)


def client_signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active and deliverable client counts by sign-up month."""
    return compute_signup_cohorts(*_load_clients_and_addresses(spark, data_dir))


def _load_clients_and_addresses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "raw_clients"), load(spark, data_dir, "raw_addresses")


def _deduplicate_hot_keys(id_occurrences: DataFrame, hot_ids: HotKeys) -> DataFrame:
    """Deduplicate ids with too many rows for one task to one row per id, metric and district."""
    if hot_ids is None:
        return id_occurrences
    with_bucket_counts = with_salt_bucket_count(
        id_occurrences, ["id"], hot_ids, "slices"
    )
    is_hot = F.col("slices") > 1
    return (
        with_bucket_counts.filter(~is_hot)
        .union(with_bucket_counts.filter(is_hot).distinct())
        .drop("slices")
    )


def _first_occurrence_level() -> Column:
    """Return the coarsest level where a row is its id's first occurrence; null for duplicates."""
    window = Window.partitionBy("id", "kind").orderBy(*AREA_COLUMNS)
    coarsest_level = F.when(F.row_number().over(window) == 1, 0)
    for level, name in enumerate(AREA_COLUMNS, start=1):
        coarsest_level = coarsest_level.when(
            ~F.lag(name).over(window).eqNullSafe(F.col(name)), level
        )
    return coarsest_level
