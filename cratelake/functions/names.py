"""Quoting for identifiers from files or callers, which may contain dots, spaces or backticks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def all_columns(df: DataFrame) -> list[Column]:
    """Return all top-level columns, quoted so that dots are not parsed as nested field paths."""
    return [F.col(quoted(name)) for name in df.columns]
