"""Address cleaning: coordinate backfill, duplicate detection and road name corrections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratelake.delivery.postcodes import postcode_centres, postcode_key
from cratelake.functions.geo import is_valid_position
from cratelake.functions.text import normalized
from cratelake.operators.grouping import first_per_key
from cratelake.operators.joins import lookup_join
from cratelake.operators.rows import drop_null_keys
from cratelake.operators.similarity import join_within_two_edits
from cratelake.sources.tables import load
from cratelake.views import has_position, geocoder_query_position, with_numeric_position
from cratelake.workspace import materialize

ADDRESS_KEY_COLUMNS = ("postcode", "road", "house_number")


def resolve_coordinates(addresses: DataFrame) -> DataFrame:
    """Return address coordinates, falling back to the geocoder query, then the postcode centre."""
    query_position = geocoder_query_position()
    known_position = F.when(has_position(), _position_struct("own", "lat", "lon")).when(
        is_valid_position(*query_position),
        _position_struct("coordinates", *query_position),
    )
    annotated = with_numeric_position(addresses).withColumn("known", known_position)
    id_cols = ["client_id", "address_id"]
    positions = materialize(
        annotated.select(*id_cols, postcode_key(), "known.*"), "positions"
    )

    geocoded = positions.filter((F.col("source") == "own") & (F.col("postcode") != ""))
    centres = postcode_centres(
        geocoded.withColumnsRenamed({"latitude": "lat", "longitude": "lon"})
    )
    # Limit the join to the few addresses that still have no coordinates.
    unresolved = positions.filter(F.isnull("source")).select(*id_cols, "postcode")
    source = F.when(F.isnull("centre_lat"), "none").otherwise("postcode")
    imputed = lookup_join(unresolved, centres, ["postcode"])
    resolved = positions.filter(F.isnotnull("source")).drop("postcode")
    return resolved.union(imputed.select(*id_cols, source, "centre_lat", "centre_lon"))


def find_duplicate_addresses(addresses: DataFrame) -> DataFrame:
    """Find addresses stored under multiple ids, ignoring case, spacing and Unicode form."""
    normalized_addresses = addresses.filter(F.col("address_id") != "").select(
        *(normalized(name).alias(name) for name in ADDRESS_KEY_COLUMNS),
        "address_id",
        "client_id"
    )
    # Deduplicate address and client ids in one shuffle, with the id in the key to avoid skew.
    # Incomplete addresses get a null id array; a filter would normalize every string twice.
    ids = F.when(
        F.concat(*ADDRESS_KEY_COLUMNS).isNotNull(), F.array("address_id", "client_id")
    )
    address_id = F.when(F.col("kind") == 0, F.col("id"))
    return (
        normalized_addresses.select(
            *ADDRESS_KEY_COLUMNS, F.posexplode(ids).alias("kind", "id")
        )
        .distinct()
        .groupBy(*ADDRESS_KEY_COLUMNS)
        .agg(
            F.count(address_id).alias("address_count"),
            (F.count("id") - F.count(address_id)).alias("client_count"),
            F.min(address_id).alias("first_address_id"),
        )
        .filter(F.col("address_count") > 1)
    )


def suggest_road_corrections(addresses: DataFrame) -> DataFrame:
    """Match each road to the closest more frequent spelling in its postcode, within two edits."""
    key_cols = ["postcode", "road"]
    raw_counts = addresses.groupBy(*key_cols).count()
    counts = raw_counts.groupBy(
        *(normalized(name).alias(name) for name in key_cols)
    ).agg(F.sum("count").alias("row_count"))
    spellings = drop_null_keys(materialize(counts, "spellings"), key_cols)
    suggestions = spellings.filter(F.col("row_count") > 1).withColumnsRenamed(
        {"road": "suggested_road", "row_count": "suggested_count"}
    )
    candidates = (
        join_within_two_edits(
            spellings, suggestions, ["postcode"], "road", "suggested_road"
        )
        .filter(F.col("suggested_count") > F.col("row_count"))
        .withColumn("rarity", -F.col("suggested_count"))
    )
    best_matches = first_per_key(
        candidates, key_cols, ["distance", "rarity", "suggested_road"]
    )
    return best_matches.drop("rarity")


def address_coordinate_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each address with the best available coordinates and record their source."""
    return resolve_coordinates(load(spark, data_dir, "raw_addresses"))


def shared_doorsteps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses stored under multiple address ids, so that deliveries can be combined."""
    return find_duplicate_addresses(load(spark, data_dir, "raw_addresses"))


def road_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest road name corrections based on more frequent spellings in the same postcode."""
    return suggest_road_corrections(load(spark, data_dir, "raw_addresses"))


def _position_struct(source: str, lat: Column | str, lon: Column | str) -> Column:
    schema = "struct<source string, latitude double, longitude double>"
    return F.struct(F.lit(source), lat, lon).cast(schema)
