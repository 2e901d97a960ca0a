"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters are stored slot by slot, with
one bit per language, so the AND of an n-gram's slots is a bitmask of all languages that contain it.
Set bits are counted per language over a text's masks. Fuller filters produce more false positives,
so each count is corrected for its filter's false-positive rate before the highest is selected.

The n-grams ending at a character are determined by its context: that character and the few before
it. Words share most contexts, so n-grams are hashed and looked up once per distinct context.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratelake.llm.batches import (
    sizes_to_offsets,
    lists,
    map_texts,
    sizes_to_parent_indices,
    broadcast_with_worker_cache,
    sanitize_text,
    chunk_slices,
    to_struct_array,
)
from cratelake.llm.words import GOLDEN, Words, mix64, split_words
from cratelake.workspace import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
NUM_HASHES = 3
BOUNDARY = ord(" ")

# Start of the CJK scripts. They have thousands of characters, so their contexts rarely repeat.
FIRST_CJK_CODE_POINT = 0x2E80

# The filters are broadcast, so fitting fails if their combined size would exceed this limit.
MAX_FILTER_BYTES = 256 << 20


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    Bit ``n % 8`` of ``masks[n // 8, slot]`` stores that slot of the filter for ``languages[n]``.
    """

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(pc.utf8_lower(texts))
        ngram_counts, hits = self._popcounts(words)
        fp_rates = self.false_positive_rates[:, None]
        scores = (hits / np.maximum(ngram_counts, 1) - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        # The last row is the UNDETERMINED fallback, selected only when no language can be scored.
        scores = np.vstack(
            [np.where(ngram_counts > 0, scores.clip(0, 1), -1), np.zeros(len(texts))]
        )
        labels = pa.array([*self.languages, UNDETERMINED], pa.string())
        return to_struct_array(
            language=labels.take(scores.argmax(0)), score=scores.max(0)
        )

    def _popcounts(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's n-gram count and a languages-by-texts matrix of filter hits."""
        contexts, codes, lengths = _extract_contexts(words.vocabulary)
        hashes, context_ids = _hash_ngrams(contexts)
        slots = _slots(hashes, self.masks.shape[1])
        word_starts = sizes_to_offsets(lengths)[:-1]
        text_offsets = sizes_to_offsets(words.sizes)

        def count_per_text(ngram_context_ids: np.ndarray) -> np.ndarray:
            per_context = np.bincount(ngram_context_ids, minlength=contexts.shape[1])
            per_word = np.add.reduceat(per_context.take(codes), word_starts)
            return np.diff(sizes_to_offsets(per_word.take(words.codes))[text_offsets])

        hits = np.zeros((len(self.languages), len(words.sizes)))
        for byte, masks in enumerate(self.masks):
            language_masks = np.bitwise_and.reduce(masks[slots])
            for bit, counts in enumerate(hits[8 * byte : 8 * byte + 8]):
                counts[:] = count_per_text(
                    np.compress(language_masks & 1 << bit > 0, context_ids)
                )
        return count_per_text(context_ids), hits


def fit_language_filters(
    documents: DataFrame,
    *,
    language: str = "lang",
    text: str = "text",
    slots: int = 1 << 22,
    min_frequency: float = 1e-6,
    min_frequency_ratio: float = 0.25,
) -> LanguageFilters:
    """Build a Bloom filter for each ``language`` from the n-gram counts of all its documents.

    In a large corpus, every language's documents quote other languages. An n-gram is therefore
    added to a filter only if its relative frequency in that language is at least ``min_frequency``
    and at least ``min_frequency_ratio`` times its highest frequency in any language. The first
    condition also limits each filter to ``1 / min_frequency`` n-grams.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    """
    sanitized = documents.select(F.col(language).cast("string"), sanitize_text(text))
    labelled = sanitized.toDF("language", "text").filter(F.isnotnull("language"))
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "language string, ngram long, n long"
    )
    counts = materialize(
        partial_counts.groupBy("language", "ngram").agg(F.sum("n").alias("n")), "ngrams"
    )
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    max_languages = MAX_FILTER_BYTES // slots * 8
    ranked = totals.orderBy(F.desc("total"), "language").take(max_languages + 1)
    if len(ranked) > max_languages:
        raise ValueError(
            f"Filters of {slots} slots hold {max_languages} languages; choose fewer slots."
        )

    frequencies = counts.join(F.broadcast(totals), "language").withColumn(
        "rate", F.expr("n / total")
    )
    typical_ngrams = (
        frequencies.filter(F.col("rate") >= min_frequency)
        .withColumn("highest", F.max("rate").over(Window.partitionBy("ngram")))
        .filter(F.col("rate") >= min_frequency_ratio * F.col("highest"))
        .select("language", "ngram")
    )

    def build_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(slots, bool)
        bits[_slots(ngrams["ngram"].to_numpy().view(np.uint64), slots)] = True
        return pa.table(
            {"language": ngrams["language"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    packed_filters = typical_ngrams.groupBy("language").applyInArrow(
        build_filter, "language string, bits binary"
    )
    return _build_bit_sliced_filters(
        [name for name, _ in ranked], dict(packed_filters.collect()), slots
    )


def identify_languages(
    documents: DataFrame, filters: LanguageFilters, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the n-gram hit rate corrected for false positives.

    Texts are never truncated. Ties go to the language with the most training text. A text that is
    null or has no letters is labelled ``und`` with score 0, as is every text if no languages were
    fitted. Duplicate rows get the same result, and existing columns with either name are replaced.
    """
    get_filters = broadcast_with_worker_cache(
        documents.sparkSession, lambda fields: LanguageFilters(**fields), vars(filters)
    )
    return_type = "struct<language: string, score: double>"
    prediction = map_texts(
        lambda texts: get_filters().identify(texts), text, return_type
    )
    return documents.withColumn("lang_pred", prediction).withColumns(
        {"lang_pred": F.col("lang_pred.language"), "score": F.col("lang_pred.score")}
    )


def _build_bit_sliced_filters(
    languages: list[str], packed_filters: dict[str, bytes], slots: int
) -> LanguageFilters:
    masks = np.zeros(((len(languages) + 7) // 8, slots), np.uint8)
    fp_rates = np.zeros(len(languages))
    for index, name in enumerate(languages):
        if name in packed_filters:
            bits = np.unpackbits(
                np.frombuffer(packed_filters[name], np.uint8), count=slots
            )
            masks[index // 8] |= bits << index % 8
            fp_rates[index] = bits.mean() ** NUM_HASHES
    return LanguageFilters(languages, masks, fp_rates)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for chunk in chunk_slices(pc.binary_length(texts).to_numpy()):
                words = split_words(pc.utf8_lower(texts[chunk]))
                contexts, codes, lengths = _extract_contexts(words.vocabulary)
                hashes, context_ids = _hash_ngrams(contexts)
                word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
                occurrences = np.bincount(
                    codes, word_counts[sizes_to_parent_indices(lengths)]
                )[context_ids]
                ngrams = pa.array(hashes.view(np.int64)).dictionary_encode()
                counts = np.bincount(ngrams.indices.to_numpy(), occurrences).astype(
                    np.int64
                )
                labels = pa.repeat(language, len(counts))
                yield pa.record_batch(
                    {"language": labels, "ngram": ngrams.dictionary, "n": counts}
                )


def _extract_contexts(
    vocabulary: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return contexts as columns of code points, each character's column index, and word lengths.

    Each word includes a trailing space, and every non-letter is a boundary. Contexts are
    deduplicated, except those with CJK characters, where deduplication costs more than it saves.
    """
    lengths = pc.utf8_length(vocabulary).to_numpy() + 1
    word_list = lists(vocabulary, np.array([0, len(vocabulary)]))
    [joined_text] = pc.binary_join(
        word_list, pa.scalar(" ", vocabulary.type)
    ).to_pylist()
    code_points = np.frombuffer(
        f"{' ' * (MAX_NGRAM_LENGTH - 1)}{joined_text} ".encode("utf-32-le"), "<u4"
    )
    symbols = np.where(
        np.strings.isalpha(code_points.view("<U1")), code_points, BOUNDARY
    )
    contexts = sliding_window_view(symbols, MAX_NGRAM_LENGTH)[: lengths.sum()].T

    is_non_cjk = contexts.max(axis=0) < FIRST_CJK_CODE_POINT
    # Pack each non-CJK context into a unique integer key, treating its symbols as digits.
    context_keys = np.zeros(np.count_nonzero(is_non_cjk), np.int64)
    for digits in contexts:
        context_keys *= FIRST_CJK_CODE_POINT
        context_keys += digits[is_non_cjk]
    encoded_keys = pa.array(context_keys).dictionary_encode()
    cjk_indices = np.flatnonzero(~is_non_cjk)
    codes = np.empty(len(is_non_cjk), np.int64)
    codes[is_non_cjk] = encoded_keys.indices.to_numpy()
    codes[cjk_indices] = len(encoded_keys.dictionary) + np.arange(len(cjk_indices))

    representative_indices = np.empty(
        len(encoded_keys.dictionary) + len(cjk_indices), np.int64
    )
    representative_indices[codes] = np.arange(len(codes))
    return np.stack([row[representative_indices] for row in contexts]), codes, lengths


def _hash_ngrams(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each context's suffix n-grams and the context index of each hash.

    An n-gram is a run of letters with an optional boundary at either end.
    """
    reversed_contexts = contexts[::-1]
    is_letter = reversed_contexts != BOUNDARY
    hashes = reversed_contexts[0].astype(np.uint64)
    context_ids = np.flatnonzero(is_letter[0])
    ngrams_by_length = [(hashes[context_ids], context_ids)]
    is_ngram = is_letter[0] | is_letter[1]
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes += reversed_contexts[offset] * np.uint64(pow(GOLDEN, offset, 2**64))
        context_ids = np.flatnonzero(is_ngram)
        ngrams_by_length.append((hashes[context_ids], context_ids))
        is_ngram &= is_letter[offset]
    hashes, context_ids = map(np.concatenate, zip(*ngrams_by_length))
    return hashes, context_ids


def _slots(hashes: np.ndarray, slots: int) -> np.ndarray:
    """Compute Bloom filter slot indices by double hashing, with one row per hash function."""
    mixed = mix64(hashes)
    base = mixed.astype(np.uint32)
    step = (mixed >> 32).astype(np.uint32) | 1
    slot_indices = np.outer(np.arange(NUM_HASHES, dtype=np.uint32), step)
    slot_indices += base
    slot_indices %= slots
    return slot_indices
