"""Tests for the additive model, text features and quality scoring of held-out documents."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from cratelake.llm.additive_model import fit_additive_model
from cratelake.llm.quality import drop_low_quality, fit_quality_model, quality_score
from cratelake.llm.queries import quality_scores
from cratelake.llm.text_features import FEATURES, text_features
from tests.llm.corpora import (
    documents,
    make_edge_case_texts,
    generate_prose,
    table,
    write_tables,
)
from tests.support import assert_same_rows, input_rows, collect_dicts


def make_labelled_texts():
    """Return generated texts and quality labels, with every fifth text deliberately corrupted."""
    texts = [
        generate_prose(key, 50).replace(" ", " " if key % 5 else "$$$ ")
        for key in range(200)
    ]
    return list(enumerate(texts)), [(key, int(key % 5 > 0)) for key in range(200)]


def test_pairwise_terms_capture_feature_interactions():
    features = np.random.default_rng(7).uniform(-1, 1, (4000, 5))
    labels = (
        ((features[:, 1] > 0) ^ (features[:, 3] > 0)) & (abs(features[:, 0]) < 0.8)
    ).astype(int)
    accuracies = []
    for num_pairs in 0, 1:
        model = fit_additive_model(features[:3000], labels[:3000], num_pairs)
        accuracies.append(
            np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])
        )
    assert model.terms[-1].features == (1, 3)
    assert accuracies[0] < 0.7 and accuracies[1] > 0.9


def test_text_features_are_independent_of_batching():
    texts = ["a b a b a 12345", "", " ", generate_prose(1, 99)]
    batched = text_features(pa.array(texts))
    assert np.array_equal(
        batched, np.vstack([text_features(pa.array([text])) for text in texts])
    )
    assert not batched[1].any()
    expected = {
        "words": 6,
        "digits": 1 / 3,
        "repeated_words": 0.5,
        "commonest_word": 1 / 3,
    }
    assert {
        name: batched[0, FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)


def test_held_out_sample_documents_are_classified_accurately(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in input_rows(sample_dir, "labels")}
    scores = collect_dicts(quality_scores(spark, sample_dir))
    assert len(scores) == len(input_rows(sample_dir, "documents"))
    for row in scores:
        assert row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    held_out = [row for row in scores if row["held_out"] and row["doc_id"] in labels]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in held_out]) >= 0.97
    )


def test_scores_are_independent_of_held_out_labels_and_row_order(spark, tmp_path):
    texts, labels = make_labelled_texts()
    flipped = [
        (key, label ^ (crc32(str(key).encode()) % 4 == 2)) for key, label in labels
    ]
    original_dir = write_tables(tmp_path / "one", documents=texts, labels=labels)
    modified_dir = write_tables(
        tmp_path / "other", documents=texts[::-1], labels=flipped[::-1]
    )
    assert_same_rows(
        quality_scores(spark, original_dir, 100),
        quality_scores(spark, modified_dir, 100),
    )


def test_training_and_scoring_handle_edge_case_rows(spark):
    texts, labels = make_labelled_texts()
    labels += [
        (None, 0),
        (1, None),
        (2, 7),
        (3, 1),
        (900, 0),
        (907, 0),
        (907, 1),
        (5000, 1),
    ]
    docs_df = documents(spark, texts + make_edge_case_texts())
    model = fit_quality_model(docs_df, table(spark, "labels", labels))
    scores = dict(docs_df.select("text", quality_score(model)).collect())
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[None] == scores[""]
    )
    filtered_df = drop_low_quality(documents(spark, texts), model)
    assert_same_rows(filtered_df, documents(spark, texts).filter("doc_id % 5 > 0"))


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(903, 0), (904, 0)], 0.25)])
def test_constant_model_drops_no_rows(spark, labels, score):
    docs_df = documents(spark, make_edge_case_texts())
    model = fit_quality_model(docs_df, table(spark, "labels", labels))
    assert_same_rows(docs_df.select(quality_score(model)).distinct(), [(score,)])
    assert drop_low_quality(docs_df, model).count() == len(make_edge_case_texts())
