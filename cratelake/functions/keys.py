"""Surrogate keys made of a prefix and a UUID-formatted value."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_key(prefix: str) -> Column:
    """Generate a unique random key for each row, including duplicate rows.

    This is non-deterministic. Materialize the result before shuffling or reusing it, since
    recomputation may assign different keys.
    """
    return F.concat(F.lit(prefix), F.uuid())


def derived_key(prefix: str, *key_cols: str) -> Column:
    """Generate a deterministic key by hashing ``key_cols``."""
    digest = F.md5(F.to_json(F.struct(*key_cols)))
    formatted_digest = F.regexp_replace(
        digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
    return F.concat(F.lit(prefix), formatted_digest)
