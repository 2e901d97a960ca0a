"""Small synthetic corpora and embeddings, and reference implementations for operator tests."""

import os
import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tests.support import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "key row size score block group node count draw range label target position positions id rank "
    "source_size secrets sections n_tokens decoded lang_pred kept component_id document origin"
).split()

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, np.nan],
    [np.inf, 1.0],
    [-np.inf],
]


def generate_prose(
    seed: int, n_words: int, syllables: str = "th er on an re he in ed nd ha at en es"
) -> str:
    random, parts = Random(seed), syllables.split()
    words = (
        "".join(random.choices(parts, k=random.randint(1, 3))) for _ in range(n_words)
    )
    punctuated = (
        word + random.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    )
    return "".join(punctuated).strip()


def make_edge_case_texts() -> list[tuple]:
    """Return (id, text) rows: nulls, blanks, duplicate ids and rows, non-Latin and long text."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, "One"),
        (904, "  one\n"),
        (905, "ONE two"),
        (906, "ÉCOLE no\xa0break\u2003space 漢字 🙂 \x1c"),
        (907, generate_prose(907, 30)),
        (907, generate_prose(907, 30)),
        (908, generate_prose(1908, 30)),
        (908, generate_prose(2908, 30)),
        (None, generate_prose(909, 30)),
        (None, None),
        (-910, generate_prose(910, 60_000)),
    ]


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition input DataFrame with extra columns to expose name collisions."""
    rows = make_df(spark, rows, SCHEMAS[name]).coalesce(3)
    return rows.withColumns(
        {
            column: F.lit("x")
            for column in CONFLICTING_COLUMNS
            if column not in rows.columns
        }
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "documents", rows)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_table = make_arrow_table(tables.get(name, []), StructType.fromDDL(schema))
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_component_ids(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the minimum id in each row's connected component, given edges between row indices."""
    components = [{i} for i in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for i in merged:
                components[i] = merged
    return [
        min({ids[i] for i in component} - {None}, default=None)
        for component in components
    ]
