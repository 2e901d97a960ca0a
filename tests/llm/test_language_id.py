"""Test language identification on documents held out from Bloom filter training."""

from collections import Counter
from functools import reduce
from itertools import product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from cratelake.llm import language_id
from cratelake.llm.language_id import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
)
from cratelake.llm.queries import document_languages
from cratelake.llm.words import GOLDEN
from tests.llm.corpora import documents, make_edge_case_texts, generate_prose
from tests.support import assert_same_rows, input_rows, collect_dicts


def generate_language_text(seed, language_index, n_words=60):
    """Generate text in a synthetic language whose alphabet overlaps those of adjacent languages."""
    letters = [chr(0x4E00 + 6 * language_index + offset) for offset in range(12)]
    return generate_prose(seed, n_words, " ".join(letters))


def ngram_hashes(text):
    """Return one hash per character n-gram occurrence in the text."""
    normalized = "".join(
        char if char.isalpha() else " " for char in f" {text.lower()} "
    )
    windows = [
        normalized[i : i + n]
        for n in range(1, 5)
        for i in range(len(normalized) - n + 1)
    ]
    ngrams = [
        window for window in windows if window.strip() and " " not in window[1:-1]
    ]
    return [
        reduce(lambda acc, x: (acc * GOLDEN + x) % 2**64, map(ord, ngram))
        for ngram in ngrams
    ]


def test_identifies_languages_of_held_out_sample_documents(spark, sample_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in input_rows(sample_dir, "documents")
    }
    result = collect_dicts(document_languages(spark, sample_dir))
    assert len(result) == len(languages)
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in result
    )
    correct = [
        row["lang_pred"] == languages[row["doc_id"]]
        for row in result
        if row["held_out"]
    ]
    assert np.mean(correct) >= 0.98


def test_supports_more_than_64_languages(spark):
    train_rows = [(i, generate_language_text(i, i, 400), f"l{i}") for i in range(70)]
    test_rows = [(i, generate_language_text(-i - 1, i), f"l{i}") for i in range(70)]
    filters = fit_language_filters(documents(spark, train_rows), slots=1 << 16)
    result_df = identify_languages(documents(spark, test_rows), filters)
    assert all(row["lang_pred"] == row["lang"] for row in collect_dicts(result_df))


def test_saturated_filter_false_positives_do_not_cause_misclassification(spark):
    diverse_text = " ".join(generate_language_text(i, 10 + i, 300) for i in range(20))
    train_rows = [
        (1, diverse_text, "rich"),
        (2, generate_language_text(2, 0, 12), "poor"),
    ]
    filters = fit_language_filters(documents(spark, train_rows), slots=1 << 13)
    assert filters.false_positive_rates[0] > 0.8
    [prediction] = filters.identify(
        pa.array([generate_language_text(3, 0, 3000)])
    ).to_pylist()
    assert prediction["language"] == "poor" and prediction["score"] < 0.8


def test_handles_edge_case_rows_and_ties(spark):
    train_rows = [(*row, "xx") for row in make_edge_case_texts()] + [
        (1, "zzz", "yy"),
        (2, "ωω", None),
    ]
    train_rows.append((3, "12 !", "letterless"))
    filters = fit_language_filters(documents(spark, train_rows))
    assert filters.languages == ["xx", "yy"]
    rows = [(1, None), (2, ""), (3, "12 ?! ²"), (4, "ωω"), (5, "ZZZ"), (5, "ZZZ")]
    expected = [*[("und", 0.0)] * 3, ("xx", 0.0), ("yy", 1.0), ("yy", 1.0)]
    result_df = identify_languages(documents(spark, rows), filters)
    assert_same_rows(result_df.select("lang_pred", "score"), expected)
    long_suffix_df = documents(spark, [(1, generate_prose(1, 9000) + " zzz" * 90_000)])
    assert identify_languages(long_suffix_df, filters).first()["lang_pred"] == "yy"


def test_predicts_undetermined_without_training_data(spark):
    filters = fit_language_filters(documents(spark, []))
    result_df = identify_languages(documents(spark, make_edge_case_texts()), filters)
    assert_same_rows(
        result_df.select("lang_pred", "score"),
        [("und", 0.0)] * len(make_edge_case_texts()),
    )


def test_rejects_filters_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_FILTER_BYTES", 1024)
    with pytest.raises(ValueError, match="hold 8 languages"):
        fit_language_filters(
            documents(spark, [(n, "a", str(n)) for n in range(9)]), slots=1024
        )


# Synthetic test texts: blank, duplicated and garbled strings in several scripts.
@pytest.mark.parametrize(
    "texts",
    [
        [""],
        [" \t\n", "12 ?!"],
        ["漢字漢字漢字"],
        [
            "",
            "A",
            *["the other  theme, l'été x1y\x00z "] * 2,
            "ab漢字ab 漢字 𠀀a😀ab ⷞⷞⷞⷞ мир",
        ],
    ],
)
@pytest.mark.parametrize("text_type", [pa.string(), pa.large_string()])
def test_counts_and_scores_every_ngram_occurrence(texts, text_type):
    batch = pa.record_batch(
        {"language": ["xx"] * len(texts), "text": pa.array(texts, text_type)}
    )
    [counts_batch] = language_id._count_ngrams(iter([batch]))
    counts = {row["ngram"] % 2**64: row["n"] for row in counts_batch.to_pylist()}
    assert counts == Counter(ngram for text in texts for ngram in ngram_hashes(text))

    masks = np.random.default_rng(1).integers(0, 2, (1, 1000), np.uint8)
    predictions = LanguageFilters(["xx"], masks, np.zeros(1)).identify(batch["text"])
    for text, prediction in zip(texts, predictions.to_pylist(), strict=True):
        slots = language_id._slots(np.array(ngram_hashes(text), np.uint64), 1000)
        hits = masks[0][slots].all(axis=0)
        assert prediction["score"] == hits.sum() / max(len(hits), 1)


def test_deduplicates_ngram_lookups_across_words(monkeypatch):
    queried_hashes = []
    original_slots = language_id._slots

    def slots_spy(hashes, slots):
        queried_hashes.extend(hashes)
        return original_slots(hashes, slots)

    monkeypatch.setattr(language_id, "_slots", slots_spy)
    words = ["".join(letters) for letters in product("abc", repeat=7)]
    filters = LanguageFilters(["xx"], np.ones((1, 64), np.uint8), np.zeros(1))
    assert filters.identify(pa.array([" ".join(words)]))[0]["score"].as_py() == 1
    assert 0 < len(queried_hashes) < len(words)
