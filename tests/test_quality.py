"""Tests for JSON audits against a pure Python parser, and for accepted and quarantined outputs."""

import pytest
from cratelake.quality.quarantine import (
    REASONS_COLUMN,
    address_quarantine,
    client_quarantine,
)
from cratelake.sources.quarantine import Quarantine
from cratelake.sources.tables import INPUT_SCHEMAS
from tests.plain_python import Number, read_archived_files, parse_document
from tests.support import assert_same_rows, input_rows

JSON_TYPES = {"id": Number, "price": Number, "coordinates": list, "packages": list}


@pytest.mark.parametrize(
    "job, table",
    [(client_quarantine, "raw_clients"), (address_quarantine, "raw_addresses")],
)
def test_union_of_accepted_and_quarantined_rows_matches_input(
    spark, data_dir, tmp_path, job, table
):
    quarantined_df = job(spark, data_dir, str(tmp_path))
    accepted_df = Quarantine(
        str(tmp_path), INPUT_SCHEMAS[table], REASONS_COLUMN
    ).accepted.read(spark)
    assert_same_rows(
        accepted_df.union(quarantined_df.drop(REASONS_COLUMN)),
        input_rows(data_dir, table),
    )
