"""Deterministic train/holdout splits for evaluating models on unseen rows.

The split is derived from the row id, so it is reproducible and duplicates land in the same split.
Every row is still scored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out_by_text(key: str) -> Column:
    """Flag ids ending in 0, 1 or 2 as held out, which is 3/16 of hexadecimal ids."""
    return F.coalesce(F.substring(key, -1, 1).isin("0", "1", "2"), F.lit(False)).alias(
        "held_out"
    )


def held_out_by_number(key: str) -> Column:
    """Flag ids divisible by 5 as held out, which is 20% of numeric ids."""
    return F.coalesce(F.col(key) % 5 == 0, F.lit(False)).alias("held_out")


def is_training_row(label: str) -> Column:
    return ~F.col("held_out") & F.col(label).isNotNull()
