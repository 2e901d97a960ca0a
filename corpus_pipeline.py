"""Pipeline that cleans, mixes and tokenizes raw documents into a training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the input table directory. All stages but the last return only the ``documents``
columns. Every stage handles empty input, nulls in any column and text of any length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratelake.llm.bpe import round_trip
from cratelake.llm.curriculum import (
    add_stored_row_index,
    plan_curriculum,
    rotating_schedules,
    build_training_order,
)
from cratelake.llm.quality import drop_low_quality, fit_quality_model
from cratelake.llm.queries import SOURCE_SCHEDULES, WORD_TOKENIZER, read_table
from cratelake.llm.secret_scan import redact_secrets
from cratelake.llm.text_dedup import drop_near_duplicates
from cratelake.workspace import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``.

    Null text is scored as an empty string, and duplicate rows get the same prediction. All rows
    are kept unless the labels include both classes.
    """
    train_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_low_quality(docs.select(COLUMNS), fit_quality_model(train_docs, labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (80% five-word shingle similarity).

    Documents with null text or no words are kept unclustered. Exact duplicate rows are kept once.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for the documents that changed.

    All rows are kept, including duplicates. Rows with no secrets or no text are unchanged.
    """
    redacted = redact_secrets(docs.select(*COLUMNS, F.col("text").alias("original")))
    is_changed = F.col("text") != F.col("original")
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times by source weight, and return them in training order.

    Null counts as its own source, duplicate rows count as separate documents, and documents with
    no words are never sampled. Position ties are broken by id. Once written, the training order
    is the file order.
    """
    plan = plan_curriculum(docs.select(COLUMNS), rotating_schedules(SOURCE_SCHEDULES))
    return build_training_order(plan).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode every row, including duplicates. Null text produces no tokens.

    Returns the token ids as little-endian 32-bit integers, with hashes of the ids and decoded text.
    ``sequence`` is the zero-based index in training order, which is the stored order of ``docs``.
    """
    indexed_docs = add_stored_row_index(docs).select(*COLUMNS, "sequence")
    return round_trip(indexed_docs, WORD_TOKENIZER).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "lang",
        "source",
        "sequence",
        "packed_ids",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
