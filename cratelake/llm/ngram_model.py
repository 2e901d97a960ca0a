"""Stupid-backoff language-model scores (Brants et al., 2007) from hash-partitioned count tables.

Scoring runs as a relational plan:

1. Documents are hashed into blocks, and each block is exploded into its distinct n-grams with
   their counts. Even a very frequent n-gram has only one entry per block, which avoids key skew.
2. The entries are partitioned by n-gram hash and summed to build the count table.
3. Within each partition the count table is joined to the entries, which are then shuffled back
   to their blocks.
4. Each word backs off to its longest observed n-gram, and the log scores are summed per document.

There are more entries than words, so one Spark row per entry would be several times larger than
the text. All entries for a block and partition are therefore packed into one row in columnar form.
An n-gram is identified by its partition and a 40-bit fingerprint. Partitions grow in number rather
than size, so the collision rate stays at about one n-gram in a million at any scale.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cratelake.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    lists,
    sanitize_text,
    to_bytes_and_offsets,
    run_offsets,
)
from cratelake.llm.words import Words, split_words, word_count
from cratelake.session import get_parallelism

# Bytes of text per block and per count table partition: about a million entries at order 3.
BLOCK_BYTES = 4 << 20

FINGERPRINT_BYTES = 5
FINGERPRINT_BITS = 8 * FINGERPRINT_BYTES

# Counts are stored in one byte. This sentinel means the actual count is in ``large_counts``.
COUNT_OVERFLOW = 255

COUNTS_SCHEMA = "counts binary, large_counts array<long>"
ENTRIES_SCHEMA = f"partition long, block long, fingerprints binary, {COUNTS_SCHEMA}"
PACKED_SCHEMA = "block long, text binary, copies long"
SCORES_SCHEMA = (
    "copies long, n_words long, n_backoffs long, n_unseen long, log10_score double"
)


@dataclass(frozen=True)
class CountTable:
    """Corpus counts of all n-grams up to ``order``, stored as one row per hash partition."""

    rows: DataFrame
    order: int
    partitions: int
    n_words: int


def count_ngrams(
    corpus: DataFrame,
    order: int = 3,
    *,
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> CountTable:
    """Build an n-gram count table from ``corpus`` for scoring other documents.

    Null and empty texts contribute no counts. Duplicate rows are counted every time they occur.
    """
    blocks, n_partitions, n_words = _assign_blocks(corpus, key, text, block_bytes)
    entries = _explode_ngrams(blocks, order, n_partitions, counted=True)
    rows = entries.groupBy("partition").applyInArrow(_sum_entries, ENTRIES_SCHEMA)
    return CountTable(rows, order, n_partitions, n_words)


def score_documents(
    documents: DataFrame,
    model: CountTable | None = None,
    *,
    order: int = 3,
    backoff: float = 0.4,
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each document's lowercased words against ``model`` or against all other documents.

    Without a model, scoring is leave-one-out: n-grams up to ``order`` are counted over all
    documents, and each document's own counts are subtracted so that it cannot match itself.

    A word scores count(n-gram) / count(context) for its longest observed n-gram, multiplied by
    ``backoff`` for each context word dropped. The unigram score is (count + 1) / (total words + 1).

    Returns one row per input row: ``key``, ``n_words``, ``n_backoffs`` (words that backed off),
    ``n_unseen`` (out-of-vocabulary words), ``log10_score`` and ``perplexity``. Null and empty
    texts get zeros and a null perplexity. Long texts are not truncated. Keys may be null or
    duplicated, and duplicate rows count as separate documents. Other columns are ignored.
    """
    if not 0 < backoff <= 1:
        raise ValueError(
            f"The backoff factor must be above 0 and at most 1, not {backoff}."
        )
    blocks, n_partitions, n_words = _assign_blocks(documents, key, text, block_bytes)
    leave_one_out = model is None
    if leave_one_out:
        entries = _explode_ngrams(blocks, order, n_partitions, counted=True)
    else:
        order, n_partitions, n_words = model.order, model.partitions, model.n_words
        entries = _explode_ngrams(
            blocks, order, n_partitions, counted=False
        ).unionByName(model.rows)
    joined = entries.groupBy("partition").applyInArrow(
        _join_counts, f"block long, partition long, {COUNTS_SCHEMA}"
    )

    def score_block(block: pa.Table, joined_counts: pa.Table) -> pa.Table:
        words, ngrams = _hash_ngrams(block, order, n_partitions)
        corpus_counts = _decode_counts(joined_counts.sort_by("partition"))
        counts = _counts_per_word(words, ngrams, corpus_counts, leave_one_out)
        n_corpus_words = n_words - words.sizes * leave_one_out
        columns = {name: block[name] for name in ("key", "copies")}
        return pa.table(
            columns | _score_with_backoff(words, counts, n_corpus_words, backoff)
        )

    schema = StructType(
        [blocks.schema["key"], *StructType.fromDDL(SCORES_SCHEMA)]
    ).toNullable()
    scores = (
        blocks.groupBy("block")
        .cogroup(joined.groupBy("block"))
        .applyInArrow(score_block, schema)
    )
    perplexity = F.pow(10.0, F.try_divide(-F.col("log10_score"), "n_words"))
    expanded = scores.withColumn(
        "copies", F.explode(F.sequence(F.lit(1), "copies"))
    ).drop("copies")
    return expanded.withColumn("perplexity", perplexity).withColumnRenamed("key", key)


def _assign_blocks(
    documents: DataFrame, key: str, text: str, block_bytes: int
) -> tuple[DataFrame, int, int]:
    """Assign a ``block`` by content hash and return the packed rows, block count and word count."""
    rows = documents.select(F.col(key).alias("key"), sanitize_text(text).alias("text"))
    n_bytes, n_words = rows.select(
        F.sum(F.octet_length("text")), F.sum(word_count("text"))
    ).first()
    n_blocks = max(
        math.ceil((n_bytes or 0) / block_bytes), get_parallelism(documents.sparkSession)
    )
    block_id = F.pmod(F.xxhash64("key", "text"), F.lit(n_blocks))
    schema = StructType(
        [rows.schema["key"], *StructType.fromDDL(PACKED_SCHEMA)]
    ).toNullable()
    return (
        rows.withColumn("block", block_id).mapInArrow(
            _deduplicate_and_compress, schema
        ),
        n_blocks,
        n_words or 0,
    )


def _deduplicate_and_compress(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Collapse each batch's duplicate rows, which hash to the same block and would cause skew.

    Texts are compressed here because the default shuffle codec has no entropy coding.
    """
    compress = zstandard.ZstdCompressor().compress
    for batch in batches:
        groups = pa.table(batch).group_by(["key", "block", "text"], use_threads=False)
        keys, block_ids, texts, copies = groups.aggregate([([], "count_all")]).columns
        compressed = pa.array(
            map(compress, texts.cast(pa.large_binary()).to_pylist()), pa.binary()
        )
        table = pa.table(
            {"key": keys, "block": block_ids, "text": compressed, "copies": copies}
        )
        yield from table.to_batches()


def _hash_ngrams(
    block: pa.Table, order: int, n_partitions: int
) -> tuple[Words, list[np.ndarray]]:
    """Return the block's words and, for each length, its complete n-grams' hashes in text order.

    Each hash holds the partition in its high bits and the fingerprint in its low bits.
    """
    texts = map(zstandard.ZstdDecompressor().decompress, block["text"].to_pylist())
    words = split_words(pc.utf8_lower(pa.array(texts, pa.large_string())))
    positions = words.places()
    modulus = np.uint64(min(n_partitions << FINGERPRINT_BITS, 2**64 - 1))
    by_length = enumerate(words.ngram_hashes(order))
    return words, [
        hashes[positions >= context_len] % modulus for context_len, hashes in by_length
    ]


def _explode_ngrams(
    blocks: DataFrame, order: int, n_partitions: int, counted: bool
) -> DataFrame:
    """Return each block's distinct n-grams and counts. Counts are zero if ``counted`` is false."""
    if order < 1:
        raise ValueError(f"The order must be at least 1, not {order}.")

    def explode_block(block: pa.Table) -> pa.Table:
        words, ngrams = _hash_ngrams(block, order, n_partitions)
        distinct_ngrams, inverse = np.unique(
            np.concatenate(ngrams), return_inverse=True
        )
        copies = block["copies"].to_numpy() * counted
        weights = [
            np.repeat(copies, (words.sizes - context_len).clip(0))
            for context_len in range(order)
        ]
        counts = np.bincount(inverse, np.concatenate(weights)).astype(np.int64)
        return _encode_entries(distinct_ngrams, counts, block["block"][0])

    return blocks.groupBy("block").applyInArrow(explode_block, ENTRIES_SCHEMA)


def _build_count_table(entries: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a partition's distinct fingerprints, their summed counts and the inverse indices."""
    data, _ = to_bytes_and_offsets(entries["fingerprints"].combine_chunks())
    padded = np.zeros((len(data) // FINGERPRINT_BYTES, 8), np.uint8)
    padded[:, :FINGERPRINT_BYTES] = data.reshape(-1, FINGERPRINT_BYTES)
    fingerprints, inverse = np.unique(padded.view("<u8").ravel(), return_inverse=True)
    return (
        fingerprints,
        np.bincount(inverse, _decode_counts(entries)).astype(np.int64),
        inverse,
    )


def _sum_entries(entries: pa.Table) -> pa.Table:
    fingerprints, counts, _ = _build_count_table(entries)
    partition_prefix = np.uint64(entries["partition"][0].as_py() << FINGERPRINT_BITS)
    return _encode_entries(
        partition_prefix | fingerprints, counts, pa.scalar(None, pa.int64())
    )


def _join_counts(entries: pa.Table) -> pa.Table:
    """Look up corpus counts for each block's entries. The output identifies n-grams by position."""
    _, counts, inverse = _build_count_table(entries)
    offsets = sizes_to_offsets(pc.binary_length(entries["counts"]).to_numpy())
    keys = {name: entries[name] for name in ("block", "partition")}
    joined = pa.table(keys | _encode_counts(counts[inverse], offsets))
    return joined.filter(pc.is_valid(joined["block"]))


def _counts_per_word(
    words: Words,
    ngrams: list[np.ndarray],
    corpus_counts: np.ndarray,
    leave_one_out: bool,
) -> np.ndarray:
    """Return a matrix whose row n holds the count of the (n + 1)-gram ending at each word, or 0."""
    inverse = np.unique(np.concatenate(ngrams), return_inverse=True)[1]
    ids_by_length = np.split(
        inverse, np.cumsum([len(hashes) for hashes in ngrams])[:-1]
    )
    doc_indices = words.owners()
    positions = words.places()
    counts = np.zeros((len(ngrams), len(doc_indices)))
    for context_len, ngram_ids in enumerate(ids_by_length):
        has_context = positions >= context_len
        counts[context_len, has_context] = corpus_counts[ngram_ids]
        if leave_one_out:
            doc_ngram_keys = doc_indices[has_context] * len(corpus_counts) + ngram_ids
            _, key_indices, doc_counts = np.unique(
                doc_ngram_keys, return_inverse=True, return_counts=True
            )
            counts[context_len, has_context] -= doc_counts[key_indices]
    return counts


def _score_with_backoff(
    words: Words, counts: np.ndarray, n_corpus_words: np.ndarray, backoff: float
) -> dict[str, np.ndarray]:
    doc_indices = words.owners()
    ratio = (counts[0] + 1) / (n_corpus_words[doc_indices] + 1)
    matched_context_len = np.zeros(len(doc_indices), np.int64)
    for context_len in range(1, len(counts)):
        context_counts = np.roll(counts[context_len - 1], 1)
        # An n-gram count can only exceed its context count through a fingerprint collision.
        seen = (counts[context_len] > 0) & (counts[context_len] <= context_counts)
        ratio[seen] = counts[context_len, seen] / context_counts[seen]
        matched_context_len[seen] = context_len
    backoff_steps = np.minimum(words.places(), len(counts) - 1) - matched_context_len

    def sum_by_doc(values: np.ndarray, dtype: type) -> np.ndarray:
        return np.bincount(doc_indices, values, len(words.sizes)).astype(dtype)

    return {
        "n_words": words.sizes,
        "n_backoffs": sum_by_doc(backoff_steps > 0, np.int64),
        "n_unseen": sum_by_doc(counts[0] == 0, np.int64),
        "log10_score": sum_by_doc(
            np.log10(ratio) + backoff_steps * math.log10(backoff), np.float64
        ),
    }


def _encode_entries(
    ngrams: np.ndarray, counts: np.ndarray, block_id: pa.Scalar
) -> pa.Table:
    """Pack the sorted ``ngrams`` and their counts into one row per partition."""
    partition_ids = (ngrams >> FINGERPRINT_BITS).astype(np.int64)
    offsets = run_offsets(partition_ids)
    fingerprints = (
        ngrams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :FINGERPRINT_BYTES]
    )
    return pa.table(
        {
            "partition": partition_ids[offsets[:-1]],
            "block": pa.repeat(block_id, len(offsets) - 1),
            "fingerprints": to_binary_array(fingerprints, offsets * FINGERPRINT_BYTES),
            **_encode_counts(counts, offsets),
        }
    )


def _encode_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    is_large = counts >= COUNT_OVERFLOW
    return {
        "counts": to_binary_array(
            np.minimum(counts, COUNT_OVERFLOW).astype(np.uint8), offsets
        ),
        "large_counts": lists(counts[is_large], sizes_to_offsets(is_large)[offsets]),
    }


def _decode_counts(table: pa.Table) -> np.ndarray:
    counts = to_bytes_and_offsets(table["counts"].combine_chunks())[0].astype(np.int64)
    counts[counts == COUNT_OVERFLOW] = (
        table["large_counts"].combine_chunks().flatten().to_numpy()
    )
    return counts
