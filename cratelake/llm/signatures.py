"""Shingle sets, b-bit MinHash signatures, and multi-index hashing for Hamming distance search.

A signature keeps the low b bits of each minimum hash (Li and König, 2010). The Hamming distance
between two signatures is the number of positions at which they differ. The index (Norouzi et al.,
2012) splits the positions into chunks. By the pigeonhole principle, two signatures within distance
r have a chunk with at most r // chunks mismatches. Generating one key per chunk and per choice of
that many ignored positions therefore guarantees that every such pair shares a key.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cratelake.llm.batches import (
    sizes_to_offsets,
    chunk_slices,
    ranges,
    to_bytes_and_offsets,
    run_offsets,
)
from cratelake.llm.words import mix64, split_words

# Sized so that a batch of shingles and their permuted values fit in the CPU cache.
SHINGLE_BATCH_SIZE = 32_768


@dataclass(frozen=True)
class MinHashScheme:
    """The similarity threshold and MinHash parameters for near-duplicate detection.

    Two texts match when their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``similarity``. A signature has ``length`` positions of ``bits`` bits. The Hamming
    distance threshold is chosen so that a pair exactly at ``similarity`` exceeds it with
    probability at most ``miss_rate``. Increasing ``chunk_errors`` gives longer, more selective
    index keys, but more of them. The default keys have at least 48 bits, so unrelated texts rarely
    collide, even among tens of billions.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    length: int = 128
    bits: int = 12
    chunk_errors: int = 1
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.similarity <= 1
            or not 1 <= self.bits <= 16
        ):
            raise ValueError(
                "Use one word or more, a similarity in (0, 1] and 1 to 16 bits."
            )
        if not 0 <= self.chunk_errors < min(map(len, self._chunks())):
            raise ValueError(
                "The signature is too short for this similarity and these errors."
            )

    @cached_property
    def max_distance(self) -> int:
        """The Hamming distance threshold, from the binomial distribution at ``similarity``."""
        n = self.length
        p = (1 - self.similarity) * (1 - 2.0**-self.bits)
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n, 0, -1))
        return sum(tail > self.miss_rate for tail in accumulate(pmf))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text after ASCII lowercasing.

        A text with fewer than ``shingle_words`` words yields one shingle containing all of them.
        A text with no words yields an empty set.
        """
        words = split_words(pc.ascii_lower(texts))
        *_, hashes = words.ngram_hashes(self.shingle_words)
        sets = []
        for end, size in zip(np.cumsum(words.sizes).tolist(), words.sizes.tolist()):
            shingles = np.sort(
                hashes[end - max(size - self.shingle_words + 1, min(size, 1)) : end]
            )
            sets.append(shingles[run_offsets(shingles)[:-1]])
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one signature row per shingle set. Rows for empty sets are not meaningful."""
        sizes = np.array([len(shingles) for shingles in sets])
        non_empty = np.flatnonzero(sizes)
        multipliers = (
            mix64(np.arange(self.length, dtype=np.uint64)).astype(np.uint32) | 1
        )
        minima = np.zeros((self.length, len(sets)), np.uint32)
        for batch in chunk_slices(sizes[non_empty], SHINGLE_BATCH_SIZE):
            indices = non_empty[batch]
            values = mix64(np.concatenate([sets[i] for i in indices])).astype(np.uint32)
            starts = sizes_to_offsets(sizes[indices])[:-1]
            minima[:, indices] = [
                np.minimum.reduceat(values * m, starts) for m in multipliers
            ]
        return (mix64(minima.T.astype(np.uint64)) % 2**self.bits).astype(self._symbol)

    def index_keys(self, signatures: pa.Array) -> np.ndarray:
        """Return a row of keys per signature. Signatures within ``max_distance`` share a key."""
        key_positions = [
            list(positions)
            for chunk in self._chunks()
            for positions in combinations(chunk, len(chunk) - self.chunk_errors)
        ]
        position_salts = np.arange(self.length, dtype=np.uint64) << self.bits
        hashes = np.ascontiguousarray(
            mix64(self._matrix(signatures) + position_salts).T
        )
        return np.stack(
            [hashes[positions].sum(0) for positions in key_positions], 1
        ).view(np.int64)

    def signature_matcher(
        self, rows: pa.RecordBatch
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build a matcher that flags candidates within ``max_distance`` of a row's signature."""
        matrix = self._matrix(rows["signature"])
        threshold = self.max_distance
        return (
            lambda row, candidates: (matrix[candidates] != matrix[row]).sum(1)
            <= threshold
        )

    def set_matcher(
        self, rows: pa.RecordBatch
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build a matcher that filters by signature, then verifies exact Jaccard on ``text``."""
        is_near = self.signature_matcher(rows)
        cutoff = Fraction(self.similarity).limit_denominator()
        sets = self.shingle_sets(rows["text"])
        sizes = np.array([len(shingles) for shingles in sets])
        starts = sizes_to_offsets(sizes)
        distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
        in_row = np.zeros(len(distinct), bool)

        def matches(row: int, candidates: np.ndarray) -> np.ndarray:
            is_match = is_near(row, candidates)
            near = candidates[is_match]
            row_codes = codes[starts[row] : starts[row + 1]]
            in_row[row_codes] = True
            hits = in_row[codes[ranges(starts[near], sizes[near])]]
            in_row[row_codes] = False
            intersection = np.add.reduceat(
                hits, sizes_to_offsets(sizes[near])[:-1], dtype=np.int64
            )
            union = sizes[row] + sizes[near] - intersection
            is_match[is_match] = (
                intersection * cutoff.denominator >= union * cutoff.numerator
            )
            return is_match

        return matches

    @property
    def _symbol(self) -> np.dtype:
        return np.min_scalar_type(2**self.bits - 1)

    def _chunks(self) -> list[np.ndarray]:
        count = self.max_distance // (max(self.chunk_errors, 0) + 1) + 1
        return np.array_split(np.arange(self.length), count)

    def _matrix(self, signatures: pa.Array) -> np.ndarray:
        return (
            to_bytes_and_offsets(signatures)[0]
            .view(self._symbol)
            .reshape(-1, self.length)
        )
