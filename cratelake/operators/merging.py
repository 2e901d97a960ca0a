"""Apply inserts, updates and deletes to a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cratelake.operators.joins import lookup_join
from cratelake.operators.skew import hot_keys


def apply_changes(
    target: DataFrame, deletes: Sequence[DataFrame], inserts: DataFrame
) -> DataFrame:
    """Delete the ``target`` rows whose key appears in any of ``deletes``, then append ``inserts``.

    Each DataFrame in ``deletes`` holds only distinct keys; a null key deletes nothing. If they are
    small at runtime, Spark broadcasts them and the target is not shuffled.
    """
    retained = target
    for keys, hot in zip(
        deletes, hot_keys([target.select(keys.columns) for keys in deletes])
    ):
        retained = lookup_join(retained, keys, keys.columns, "anti", hot)
    return retained.select(*target.columns).union(inserts.select(*target.columns))
