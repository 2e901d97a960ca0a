"""Test the corpus pipeline end to end, and each job's handling of edge-case and empty inputs."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cratelake import llm
from cratelake.jobs import find_jobs
from cratelake.llm.queries import WORD_TOKENIZER
from tests.llm.corpora import (
    documents,
    load_reference_tokenizer,
    make_edge_case_texts,
    generate_prose,
    table,
    write_tables,
)
from tests.support import assert_same_rows, collect_dicts

JOBS = find_jobs(llm)


def test_every_sql_file_belongs_to_a_job():
    assert {
        file.stem for file in Path(llm.__file__).parent.glob("*.sql")
    } <= JOBS.keys()


def test_pipeline_removes_low_quality_text_duplicates_and_secrets(spark, tmp_path):
    clean = {doc_id: generate_prose(doc_id, 150) for doc_id in range(60)}
    # The low-quality text and the password are synthetic test data.
    low_quality = {
        doc_id: generate_prose(doc_id, 150).replace(" ", "### ")
        for doc_id in range(100, 130)
    }
    texts = clean | low_quality | {200: clean[1], 201: clean[2] + " and more"}
    texts[3] += " password=hunter22"
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()]
    labels = [(doc_id, int(doc_id in clean)) for doc_id in [*clean, *low_quality][::2]]
    data_dir = write_tables(tmp_path, documents=rows, labels=labels)
    result = collect_dicts(corpus_pipeline.run(spark, data_dir))

    clean[3] += " password=[REDACTED]"
    tokenizer = load_reference_tokenizer(WORD_TOKENIZER)
    actual = [
        (row["doc_id"], np.frombuffer(row["packed_ids"], "<u4").tolist())
        for row in result
    ]
    assert_same_rows(
        actual, [(doc_id, tokenizer.encode(text).ids) for doc_id, text in clean.items()]
    )


def test_mixing_upsamples_and_downsamples_sources(spark):
    rows = [
        (doc_id, generate_prose(doc_id, 10), "en", "abc"[doc_id % 3])
        for doc_id in range(240)
    ]
    mixed_rows = collect_dicts(
        corpus_pipeline.mix_sources(spark, documents(spark, rows), "")
    )
    assert Counter(row["source"] for row in mixed_rows) == {"a": 150, "b": 60, "c": 30}


def test_tokenization_preserves_training_order(spark, tmp_path):
    rows = [
        (doc_id, generate_prose(doc_id, 5 + doc_id % 40), "en", "abc"[doc_id % 3])
        for doc_id in range(240)
    ]
    mixed_df = corpus_pipeline.mix_sources(spark, documents(spark, rows), "")
    path = str(tmp_path)
    mixed_df.write.option("maxRecordsPerFile", 25).parquet(f"{path}/mixed")
    tokens_df = corpus_pipeline.tokenize(spark, spark.read.parquet(f"{path}/mixed"), "")
    expected = enumerate(row["doc_id"] for row in collect_dicts(mixed_df))
    assert_same_rows(tokens_df.select("sequence", "doc_id"), expected)


def test_redaction_updates_n_chars_only_for_modified_texts(spark):
    # The token is synthetic test data.
    df = documents(
        spark, [(1, "token=abcdef", None, None, 12), (2, "plain", None, None, None)]
    )
    redacted_df = corpus_pipeline.remove_secrets(spark, df, "").select(
        "text", "n_chars"
    )
    assert_same_rows(redacted_df, [("token=[REDACTED]", 16), ("plain", None)])


@pytest.mark.parametrize("number, survivors", list(enumerate([14, 12, 14, 10, 14])))
def test_stages_handle_edge_case_rows_and_extra_columns(
    spark, tmp_path, number, survivors
):
    _, stage = corpus_pipeline.STAGES[number]
    result_df = stage(
        spark, documents(spark, make_edge_case_texts()), write_tables(tmp_path)
    )
    assert len(result_df.collect()) == survivors
    assert (
        stage is corpus_pipeline.tokenize
        or result_df.columns == corpus_pipeline.COLUMNS
    )


@pytest.mark.parametrize(
    "job", [job for name, job in JOBS.items() if "embeddings" not in name]
)
def test_jobs_handle_invalid_utf8(spark, tmp_path, job):
    # These bytes are deliberately invalid UTF-8.
    invalid_text = F.lit(b"caf\xe9 \xf0\x9f. token=\xff").cast("string")
    df = documents(spark, [(1, "", "en", "web")]).withColumn("text", invalid_text)
    df.write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, "labels", [(1, 1)]).write.parquet(str(tmp_path / "labels.parquet"))
    assert {row["doc_id"] for row in job(spark, str(tmp_path)).collect()} == {1}


@pytest.mark.parametrize("job", [*JOBS.values(), corpus_pipeline.run])
def test_empty_tables_give_empty_results(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).collect() == []
