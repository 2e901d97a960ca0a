"""Jobs that run each operator on a directory's ``documents``, ``labels`` and ``embeddings`` tables.

Tokenizer files are specified by path or by file name within ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratelake.llm.bpe import round_trip
from cratelake.llm.curriculum import plan_curriculum, rotating_schedules
from cratelake.llm.embedding_dedup import find_embedding_duplicates
from cratelake.llm.language_id import fit_language_filters, identify_languages
from cratelake.llm.ngram_model import score_documents
from cratelake.llm.quality import (
    MIN_QUALITY_SCORE,
    TRAINING_ROWS,
    fit_quality_model,
    quality_score,
)
from cratelake.llm.secret_scan import KINDS, PATTERNS, scan_secrets
from cratelake.llm.signatures import MinHashScheme
from cratelake.llm.text_dedup import find_near_duplicates
from cratelake.llm.token_counts import count_tokens, sentence_sections
from cratelake.llm.vantage_trees import nearest_neighbours

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# Source weights at the start, middle and end of training. They average 5, 2 and 1 over the run:
# high-weight sources dominate early, and low-weight sources gain share towards the end.
SOURCE_SCHEDULES = ((6.0, 5.0, 4.0), (1.5, 2.5, 1.5), (0.5, 0.5, 2.5))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def backoff_scores(spark: SparkSession, data_dir: str, order: int = 3) -> DataFrame:
    """Score each document against the n-gram counts of all other documents."""
    return score_documents(read_table(spark, data_dir, "documents"), order=order)


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str = WORD_TOKENIZER
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    return round_trip(read_table(spark, data_dir, "documents"), tokenizer_file).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def sentence_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str = BYTE_TOKENIZER
) -> DataFrame:
    """Count tokens per sentence, assigning each token to the sentence in which it ends."""
    documents = read_table(spark, data_dir, "documents")
    token_counts = count_tokens(
        documents, sentence_sections("text"), tokenizer_file, rule="last"
    ).select(
        "doc_id",
        F.col("n_tokens").alias("document_tokens"),
        F.posexplode_outer("sections").alias("sentence", "section"),
    )
    return token_counts.select(
        "doc_id",
        "sentence",
        "section.start",
        "section.end",
        F.col("section.n_tokens").cast("long").alias("n_tokens"),
        "section.n_crossing",
        "document_tokens",
    )


def secret_spans(
    spark: SparkSession, data_dir: str, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Locate credentials in each document using regex patterns and randomness tests.

    Each span covers the full regex match, so an assignment's span starts at the variable name.
    ``base_sha256`` is the digest of the regex-detected spans; ``matches_sha256`` is its alias.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("matches", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def to_match_span(span: Column) -> Column:
        return F.struct(
            span["match_start"].alias("start"),
            F.array_position(F.lit(KINDS), span["kind"]).alias("order"),
            *(span[name].alias(name) for name in ("kind", "end")),
        )

    scanned = scan_secrets(
        read_table(spark, data_dir, "documents"), false_discovery_rate
    )
    digest = F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256)
    return scanned.withColumn(
        "matches", F.sort_array(F.transform("secrets", to_match_span))
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        digest.alias("base_sha256"),
        format_spans(F.col("matches")).alias("spans"),
        digest.alias("matches_sha256"),
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    stride: int = 100,
    k: int = 10,
    relaxation: float = 2.0,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose ID is a multiple of ``stride``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % stride == 0)
    return nearest_neighbours(embeddings, queries, k, relaxation=relaxation)


def quality_scores(
    spark: SparkSession, data_dir: str, training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """Score each document's quality with a model trained with one of four folds held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_quality_model(documents, labels, training_rows=training_rows)
    score = quality_score(model).alias("score")
    scored = documents.select("doc_id", held_out.alias("held_out"), score)
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def source_mix(
    spark: SparkSession, data_dir: str, budget: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Return the number of words the curriculum uses from each document, ordered by first use."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    schedules = rotating_schedules(SOURCE_SCHEDULES)
    plan = plan_curriculum(documents, schedules, budget=budget, max_epochs=max_epochs)
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        F.array_min("positions").alias("first_position"),
        F.array_max("positions").alias("last_position"),
    ).orderBy(F.asc_nulls_last("first_position"), "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using filters fitted with one of five folds held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    predictions = identify_languages(
        documents, fit_language_filters(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_texts(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, similarity: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    scheme = MinHashScheme(shingle_words, similarity)
    return find_near_duplicates(read_table(spark, data_dir, "documents"), scheme)


def near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.98
) -> DataFrame:
    """Find near-duplicate embeddings within each label and flag the ones to keep."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_embedding_duplicates(embeddings, threshold, within="label")


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold by CRC32 of the document ID, reproducible across engines. Null IDs get -1."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n_folds, F.lit(-1))
