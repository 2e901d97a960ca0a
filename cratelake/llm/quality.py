"""Document quality classifier: an additive model over document-level surface features.

The model is fitted on a bounded sample of the labelled documents. Its lookup tables take a few
kilobytes and are serialised with each task, so scoring a corpus takes one scan and no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratelake.llm.additive_model import AdditiveModel, fit_additive_model
from cratelake.llm.batches import lists, map_texts
from cratelake.llm.text_features import FEATURES, text_features

TRAINING_ROWS = 50_000
MIN_QUALITY_SCORE = 0.7


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    training_rows: int = TRAINING_ROWS,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
) -> AdditiveModel:
    """Fit a classifier for the binary ``label`` on at most ``training_rows`` labelled documents.

    Rows are sampled by key hash, so training is deterministic. Null keys and labels other than 0
    and 1 are ignored, and null text is treated as empty. Duplicate rows count once; a key with
    both labels yields one example per class. Unless both classes are present, the model has no
    terms and predicts a constant score, which is 0.5 when there are no examples.
    """
    if training_rows < 1:
        raise ValueError(f"The sample needs at least one row, not {training_rows}.")
    valid_labels = labels.select(
        F.col(key).alias("key"), F.col(label).cast("int").alias("label")
    )
    valid_labels = valid_labels.filter(
        F.col("key").isNotNull() & F.col("label").isin(0, 1)
    ).distinct()
    key_hash = F.xxhash64("key")
    # Downsample by hash first so that each task does not emit a full sample for the global limit.
    downsampled = valid_labels.filter(
        F.pmod(key_hash, F.lit(valid_labels.count() + 1)) <= training_rows
    )
    sampled_labels = F.broadcast(
        downsampled.orderBy(key_hash, "label").limit(training_rows)
    )

    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    features = map_texts(_feature_lists, "text", "array<double>").alias("features")
    examples = (
        texts.join(sampled_labels, "key")
        .select(key_hash.alias("draw"), "label", features)
        .distinct()
    )
    sample = examples.orderBy(*examples.columns).limit(training_rows).toArrow()
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, sample["label"].to_numpy())


def quality_score(model: AdditiveModel, text: Column | str = "text") -> Column:
    """Return the predicted probability of label 1. Null text is scored as an empty string."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(text_features(texts)))

    return map_texts(score_batch, text, "double")


def drop_low_quality(
    documents: DataFrame,
    model: AdditiveModel,
    min_score: float = MIN_QUALITY_SCORE,
    text: str = "text",
) -> DataFrame:
    """Keep rows that score at least ``min_score``, preserving all columns.

    A model without terms cannot distinguish between texts, so it drops no rows.
    """
    return (
        documents.filter(quality_score(model, text) >= min_score)
        if model.terms
        else documents
    )


def _feature_lists(texts: pa.Array) -> pa.Array:
    return lists(
        text_features(texts).ravel(), np.arange(len(texts) + 1) * len(FEATURES)
    )
