"""Test Stupid Backoff scores against a reference implementation using in-memory n-gram counts."""

import math
from collections import Counter

import duckdb
import pytest

from cratelake.jobs import read_sql_definition
from cratelake.llm.ngram_model import count_ngrams, score_documents
from cratelake.llm.queries import backoff_scores
from tests.llm.corpora import (
    documents,
    make_edge_case_texts,
    generate_prose,
    split_words,
)
from tests.support import (
    assert_same_rows,
    input_rows,
    get_physical_plan,
    collect_tuples,
)


def ngrams_of(text, order):
    words = split_words((text or "").lower())
    spans = (
        (start, start + n)
        for n in range(1, order + 1)
        for start in range(len(words) - n + 1)
    )
    return Counter(tuple(words[start:end]) for start, end in spans) + Counter(
        {(): len(words)}
    )


def reference_scores(rows, order, corpus=None):
    counts = Counter()
    for _, text in rows if corpus is None else corpus:
        counts.update(ngrams_of(text, order))
    for doc_id, text in rows:
        held_out = ngrams_of(text, order) if corpus is None else Counter()
        words = split_words((text or "").lower())
        score = 0.0
        backoffs = 0
        unseen = 0
        for end in range(1, len(words) + 1):
            full_ngram = ngram = tuple(words[max(end - order, 0) : end])
            while len(ngram) > 1 and counts[ngram] == held_out[ngram]:
                ngram = ngram[1:]
            count, context_count = (
                counts[key] - held_out[key] for key in (ngram, ngram[:-1])
            )
            ratio = (
                count / context_count
                if len(ngram) > 1
                else (count + 1) / (context_count + 1)
            )
            score += math.log10(ratio * 0.4 ** (len(full_ngram) - len(ngram)))
            backoffs = backoffs + (ngram != full_ngram)
            unseen = unseen + (count == 0)
        perplexity = 10 ** (-score / len(words)) if words else None
        yield doc_id, len(words), backoffs, unseen, score, perplexity


def test_backs_off_to_longest_known_ngram(spark):
    model = count_ngrams(documents(spark, [(1, "a b c a b d")]))
    scores_df = score_documents(documents(spark, [(2, "A b d c x")]), model)
    [(_, *counts, score, _)] = collect_tuples(scores_df)
    assert counts == [5, 2, 1]
    assert 10**score == pytest.approx(3 / 7 * 1 * 0.5 * (0.16 * 2 / 7) * (0.16 / 7))


@pytest.mark.parametrize("order", [1, 3, 5])
def test_leave_one_out_scores_match_reference(spark, order):
    skewed_rows = [
        (doc_id, "of the " * 200 + generate_prose(doc_id, 40)) for doc_id in range(40)
    ]
    rows = skewed_rows + make_edge_case_texts() + [(None, "the same row again")] * 300
    scores_df = score_documents(documents(spark, rows), order=order, block_bytes=10_000)
    assert_same_rows(scores_df, reference_scores(rows, order))


@pytest.mark.parametrize(
    "corpus", [[], [(doc_id, generate_prose(doc_id, 900)) for doc_id in range(30)]]
)
def test_scores_documents_against_separate_training_corpus(spark, corpus):
    model = count_ngrams(documents(spark, corpus), order=4, block_bytes=10_000)
    scores_df = score_documents(documents(spark, make_edge_case_texts()), model)
    assert_same_rows(scores_df, reference_scores(make_edge_case_texts(), 4, corpus))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")], [(1, "alone and alone")]])
def test_handles_empty_blank_and_single_document_inputs(spark, rows):
    assert_same_rows(score_documents(documents(spark, rows)), reference_scores(rows, 3))


def test_sample_corpus_scoring_matches_reference_and_reuses_shuffle(spark, sample_dir):
    scores_df = backoff_scores(spark, sample_dir)
    rows = [(row["doc_id"], row["text"]) for row in input_rows(sample_dir, "documents")]
    assert_same_rows(result := scores_df.collect(), reference_scores(rows, 3))
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            result, connection.sql(read_sql_definition(backoff_scores)).fetchall()
        )
    assert "ReusedExchange" in get_physical_plan(scores_df)
