"""Language-independent surface features for distinguishing prose from low-quality text."""

from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cratelake.llm.batches import sizes_to_offsets, to_bytes_and_offsets, run_offsets
from cratelake.llm.words import Words, split_words

# Each class defines one feature: the fraction of a text's bytes that belong to it.
BYTE_CLASSES = {
    "lower_case": ascii_lowercase.encode(),
    "upper_case": ascii_uppercase.encode(),
    "digits": digits.encode(),
    "line_feeds": b"\n",
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "quotes_and_brackets": b"\"'()[]{}<>",
    "symbols": b"#$%&*+-/=@\\^_`|~",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}

FEATURES = (
    *BYTE_CLASSES,
    "byte_entropy",
    "words",
    "mean_word_length",
    "short_words",
    "long_words",
    "commonest_word",
    "repeated_words",
    "repeated_bigrams",
    "repeated_trigrams",
)

SHORT_WORD, LONG_WORD = 3, 15


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text, without truncation. Empty texts yield all zeros."""
    columns = _byte_features(texts) | _word_features(split_words(texts))
    return np.stack([columns[name] for name in FEATURES], axis=1, dtype=np.float64)


def _byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_bytes_and_offsets(texts)
    counts = np.array(
        [np.bincount(data[a:b], minlength=256) for a, b in pairwise(offsets)]
    )
    sizes = np.maximum(np.diff(offsets), 1)
    probs = counts / sizes[:, None]
    columns = {
        name: counts[:, list(codes)].sum(1) / sizes
        for name, codes in BYTE_CLASSES.items()
    }
    return columns | {
        "byte_entropy": -(probs * np.log2(np.where(counts, probs, 1))).sum(1)
    }


def _word_features(words: Words) -> dict[str, np.ndarray]:
    text_idx = words.owners()
    offsets = sizes_to_offsets(words.sizes)
    sizes = np.maximum(words.sizes, 1)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(values)[offsets]) / sizes

    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    columns = {
        "words": words.sizes,
        "mean_word_length": mean_per_text(lengths),
        "short_words": mean_per_text(lengths <= SHORT_WORD),
        "long_words": mean_per_text(lengths >= LONG_WORD),
    }
    for name, hashes in zip(("words", "bigrams", "trigrams"), words.ngram_hashes(3)):
        # Pack the text index into the high bits so one sort orders the n-grams within each text.
        runs = run_offsets(np.sort(text_idx.astype(np.uint64) << 40 | hashes >> 24))
        n_distinct = np.diff(np.searchsorted(runs, offsets))
        columns[f"repeated_{name}"] = (words.sizes - n_distinct) / sizes
        if name == "words":
            max_repeats = np.zeros(len(sizes), np.int64)
            np.maximum.at(max_repeats, text_idx[runs[:-1]], np.diff(runs) - 1)
            columns["commonest_word"] = max_repeats / sizes
    return columns
