"""Vectorised word splitting and word n-gram hashing for batches of texts.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from cratelake.llm.batches import sizes_to_offsets, sizes_to_parent_indices

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MIX = 0xBF58476D1CE4E5B9
SECOND_MIX = 0x94D049BB133111EB


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in order: ``codes`` into ``vocabulary``, plus per-text counts."""

    codes: np.ndarray
    vocabulary: pa.Array
    sizes: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return sizes_to_parent_indices(self.sizes)

    def places(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return np.arange(len(self.codes)) - np.repeat(
            sizes_to_offsets(self.sizes)[:-1], self.sizes
        )

    def ngram_hashes(self, order: int) -> Iterator[np.ndarray]:
        """For n from 1 to ``order``, yield 64-bit hashes of the n-grams ending at each word.

        N-grams near the start of a text are truncated to the available words.
        """
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64
        )[self.codes]
        text_starts = sizes_to_offsets(self.sizes)[:-1][self.sizes > 0]
        hashes = word_hashes
        yield hashes
        for _ in range(1, order):
            context = mix64(np.roll(hashes, 1))
            context[text_starts] = 0
            hashes = context + word_hashes
            yield hashes


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


def split_words(texts: pa.Array) -> Words:
    parts = pc.ascii_split_whitespace(texts)
    encoded = parts.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    # Filter out the empty strings produced by leading or trailing whitespace.
    is_word = pc.binary_length(encoded.dictionary).to_numpy()[codes] > 0
    offsets = sizes_to_offsets(is_word)[parts.offsets.to_numpy()]
    return Words(codes[is_word], encoded.dictionary, np.diff(offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection in which every input bit affects every output bit."""
    values = values + np.uint64(GOLDEN)
    values ^= values >> 30
    values *= np.uint64(FIRST_MIX)
    values ^= values >> 27
    values *= np.uint64(SECOND_MIX)
    values ^= values >> 31
    return values
