"""Recovery drills: inject write failures and report the resulting table state.

The state after a failed or rejected write depends on the file system and its commit protocol. Run
these against a scratch location to validate new storage before using it for production tables.
"""

import logging
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratelake.errors import LayerError
from cratelake.operators.rows import create_literal_df
from cratelake.plans.bronze import create_lake_from_archive
from cratelake.plans.refresh import refresh, count_rows_and_keys
from cratelake.schemas import CLIENTS
from cratelake.sources.tables import Table, load, resolve_output_folder
from cratelake.views import is_active

logger = logging.getLogger(__name__)

UNKNOWN_CODEC = "recovery-drill"


def full_refresh_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fail a refresh midway through silver, restart from that layer, and count all nine tables."""
    lake = create_lake_from_archive(spark, data_dir, output)
    # Writes run sequentially, so silver addresses are committed before the clients write fails.
    options = {"silver.clients": {"compression": UNKNOWN_CODEC}}
    try:
        refresh(spark, replace(lake, options=options, parallel_writes=1))
    except LayerError as error:
        if UNKNOWN_CODEC not in str(error):
            raise
        logger.warning("Restarting the refresh at the %s layer", error.layer)
        refresh(spark, lake, first=error.layer)
    return count_rows_and_keys(spark, lake)


def save_modes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write to a new client table with each save mode in turn, reporting outcomes and row counts."""
    table = Table(resolve_output_folder(spark, output, "clients"), CLIENTS)
    clients = load(spark, data_dir, "raw_clients")
    feed = load(spark, data_dir, "client_feed")
    report_rows, files_hash = [], None
    for step, mode in enumerate(
        ("error", "append", "ignore", "error", "overwrite"), start=1
    ):
        succeeded = _offer(table, clients if step == 1 else feed, mode)
        stored_df = table.read(spark)
        previous_hash = files_hash
        files_hash = _hash_file_names(spark, table)
        outcome = "skipped" if files_hash == previous_hash else "written"
        counts = stored_df.agg(F.count("*"), F.count_if(is_active())).first()
        report_rows.append((step, mode, outcome if succeeded else "failed", *counts))
    schema = (
        "step int, mode string, outcome string, row_count bigint, active_count bigint"
    )
    return create_literal_df(spark, report_rows, schema)


def _hash_file_names(spark: SparkSession, table: Table) -> int:
    """Return a hash of the table's file paths, for change detection."""
    files = spark.read.format("binaryFile").load(table.path)
    return files.agg(F.bit_xor(F.xxhash64("path"))).first()[0]


def _offer(table: Table, df: DataFrame, mode: str) -> bool:
    """Try to write ``df``. Return False if the save mode rejects it because the table exists."""
    try:
        table.write(df, mode)
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        return False
    return True
