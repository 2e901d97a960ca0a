"""Column expressions for strings."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def is_blank(column: str) -> Column:
    """Return true if the value is null, empty or contains only spaces."""
    return F.coalesce(F.trim(column) == "", F.lit(True))


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def normalized(column: str) -> Column:
    """Normalize to Unicode NFC, lowercase, trim and collapse spaces. Empty results become null."""
    text = F.col(column)
    # Spark has no built-in Unicode normalization. Text below U+0300 is already in NFC, so only the
    # few remaining values are passed to the pandas UDF.
    nfc_input = F.when(text.rlike(r"[^\x{00}-\x{2FF}]"), text)
    nfc_text = F.coalesce(F.pandas_udf(_normalize_nfc, StringType())(nfc_input), text)
    return empty_to_null(F.regexp_replace(F.trim(F.lower(nfc_text)), " {2,}", " "))


def _normalize_nfc(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFC")
