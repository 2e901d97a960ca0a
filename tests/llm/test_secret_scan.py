"""Tests for pattern-based secret scanning, random key detection and redaction.

All credentials in this module are synthetic test data.
"""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cratelake.llm.queries import read_table, secret_spans
from cratelake.llm.randomness import ENCODINGS, infer_encoding, randomness_p_value
from cratelake.llm.secret_scan import (
    compute_fdr_thresholds,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpora import documents, make_edge_case_texts, write_tables
from tests.support import (
    assert_same_rows,
    make_df,
    input_rows,
    get_physical_plan,
    collect_dicts,
    collect_tuples,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]

NON_SECRET_TEXTS = [
    "donaudampfschifffahrtsgesellschaft",
    "INTERNATIONALIZATIONS",
    "Antidisestablishmentarianism",
    "AbstractSingletonProxyFactoryBean",
    "/usr/local/share/applications/viewer",
    "a_rather_long_variable_name_2",
    "state-of-the-art-results-for-2024",
    "31415926535897932384626433",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "x1x1x1x1x1x1x1x1x1x1x1x1",
    "-" * 40,
]


def random_key(rng, encoding, length):
    return "".join(rng.choices("".join(ENCODINGS[encoding]), k=length))


def reference_spans(text, use_full_match):
    spans = sorted(
        (match.start(0 if use_full_match else group), order, match.end(), kind)
        for order, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)


def reference_report(doc_id, text):
    matches = reference_spans(text, True)
    digest = sha256(matches.encode()).hexdigest()
    return (
        doc_id,
        *(matches.count(kind) for kind, *_ in SECRET_PATTERNS),
        digest,
        digest,
        matches,
    )


def assert_reports_patterns(spark, data_dir):
    actual = [
        (
            *row,
            digest,
            ",".join(
                span for span in spans.split(",") if not span.startswith("random")
            ),
        )
        for *row, spans, digest in collect_tuples(secret_spans(spark, data_dir))
    ]
    rows = input_rows(data_dir, "documents")
    assert_same_rows(
        actual, [reference_report(row["doc_id"], row["text"]) for row in rows]
    )
    for row in collect_dicts(scan_secrets(read_table(spark, data_dir, "documents"))):
        pattern_spans = (span for span in row["secrets"] if span["kind"] != "random")
        serialized = ",".join(
            "{kind}:{start}:{end}".format_map(span) for span in pattern_spans
        )
        assert serialized == reference_spans(row["text"], False)


def test_reported_assignment_span_starts_at_variable_name(spark, tmp_path):
    # These credentials are synthetic test data.
    text = f"🙂 Token = 'AKIA{'Q' * 16}' secret=short passwd:{'f' * 24}"
    spans = "assign:2:31,access:11:31,assign:46:77,hex:53:77"
    report_df = secret_spans(spark, write_tables(tmp_path, documents=[(1, text)]))
    assert report_df.first()[:6] == (
        1,
        2,
        1,
        1,
        sha256(spans.encode()).hexdigest(),
        spans,
    )


def test_span_offsets_are_in_code_points(spark, tmp_path):
    rng = Random(3)
    parts = ["token", "PassWord", "api_key", "APIKEY", "to\u212aen", *"=:\"' \n🙂é"]
    parts += [
        "abc",
        "abcdefg",
        "AKIA",
        "QRSTUVWX",
        "0123456789ab",
        "secret:",
        "passwd = '",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(800)]
    texts += ["token:token:abcdef", "f" * 23, "f" * 24, "🙂 secret=abcdef " * 5000]
    rows = [*enumerate(texts), *make_edge_case_texts()]
    assert_reports_patterns(spark, write_tables(tmp_path, documents=rows))


def test_sample_corpus_scan_has_no_udfs_shuffles_or_false_positives(spark, sample_dir):
    assert_reports_patterns(spark, sample_dir)
    report_df = secret_spans(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(report_df))
    assert all(row["n_assign"] for row in collect_dicts(report_df) if row["spans"])


def test_p_values_of_random_strings_are_approximately_uniform(spark):
    rng = Random(4)
    key_specs = [
        (name, length) for name in ENCODINGS for length in (24, 100) for _ in range(500)
    ]
    rows = [(random_key(rng, name, length), name) for name, length in key_specs]
    keys_df = make_df(spark, rows, "key string, name string")
    scored_df = keys_df.withColumn("p", randomness_p_value(F.col("key"), F.col("name")))
    for *_, p_values in (
        scored_df.groupBy("name", F.length("key")).agg(F.collect_list("p")).collect()
    ):
        assert np.mean(np.array(p_values) < 0.5) == pytest.approx(0.5, abs=0.1)
        assert np.mean(np.array(p_values) < 0.01) < 0.035


def test_infers_narrowest_encoding(spark):
    expected = {"09af": "hex", "09AF": "upper_hex", "AZ27": "base32", "az09": "base36"}
    expected |= {"face": "base62", "aZ+/": "base64", "aZ-_": "base64url", "a+_": None}
    tokens_df = make_df(spark, [(token,) for token in expected], "token string")
    assert (
        dict(tokens_df.select("token", infer_encoding(F.col("token"))).collect())
        == expected
    )


def test_detects_random_keys_and_ignores_non_secret_tokens(spark):
    rng = Random(6)
    keys = [random_key(rng, name, rng.randint(20, 90)) for name in [*ENCODINGS] * 40]
    rows = [
        (doc_id, f"é ({token}).")
        for doc_id, token in enumerate(keys + NON_SECRET_TEXTS * 3)
    ]
    detected = {
        row["text"][span["start"] : span["end"]]
        for row in collect_dicts(scan_secrets(documents(spark, rows)))
        for span in row["secrets"]
        if span["kind"] == "random"
    }
    assert detected <= set(keys)
    assert len(detected) >= 0.98 * len(keys)


@pytest.mark.parametrize(
    ("layout", "encoding"),
    [
        ("🙂 https://example.com/v1/web-hooks/{} é", "base62"),
        ("https://example.com/files/monthly_report-{}_final/view", "base62"),
        ("https://example.com/v1/web-hooks/{}/re-send", "base64url"),
        ("signing_key-{}", "base64"),
    ],
)
def test_detects_keys_embedded_in_tokens_matching_no_encoding(spark, layout, encoding):
    # These keys and URLs are synthetic test data.
    rng = Random(9)
    keys = [random_key(rng, encoding, 40) for _ in range(200)]
    scanned_df = scan_secrets(documents(spark, enumerate(map(layout.format, keys))))
    start = layout.index("{")
    num_covered = sum(
        any(
            span["start"] <= start and start + 40 <= span["end"]
            for span in row["secrets"]
        )
        for row in collect_dicts(scanned_df)
    )
    assert num_covered >= 0.98 * len(keys)


def test_key_in_url_yields_one_span_and_preserves_path(spark):
    # These keys and URLs are synthetic test data.
    base62_key = random_key(Random(10), "base62", 40)
    base64url_key = f"{base62_key[:10]}-{base62_key[11:35]}_{base62_key[36:]}"
    layout = "🙂 https://example.com/v1/web-hooks/{} and https://example.com/v1/web-hooks/{}."
    text = layout.format(base62_key, base64url_key)
    unmatched = [
        token for token in NON_SECRET_TEXTS if not reference_spans(token, False)
    ]
    clean_urls = [f"https://example.com/my-files/{token}" for token in unmatched]
    docs_df = documents(spark, enumerate([text, *clean_urls]))
    spans = [
        span for row in collect_dicts(scan_secrets(docs_df)) for span in row["secrets"]
    ]
    assert [text[span["start"] : span["end"]] for span in spans] == [
        base62_key,
        base64url_key,
    ]
    redacted_df = redact_secrets(docs_df, "#").select("doc_id", "text")
    assert_same_rows(redacted_df, enumerate([layout.format("#", "#"), *clean_urls]))


def test_token_segments_count_towards_their_fdr_families(spark):
    docs_df = documents(spark, [(1, "my-files/internationalizations")] * 50)
    assert list(compute_fdr_thresholds(docs_df, 0.01)) == ["base62/8"]


def test_fdr_thresholds_are_computed_per_family(spark):
    rng = Random(7)
    keys = [(doc_id, random_key(rng, "base62", 64)) for doc_id in range(20)]
    words = [(doc_id, "internationalizations") for doc_id in range(500)]
    assert list(compute_fdr_thresholds(documents(spark, keys + words), 0.01)) == [
        "base62/8"
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    key = random_key(Random(8), "base64", 44)
    redactions = {
        f'🙂 token = "{"ab12" * 8}" and {key}.': '🙂 token = "#" and #.',
        f"secret=zz.{'0' * 30}.{'1' * 30}.zz end": "secret=# end",
        f"AKIA{'Q' * 16}{'a' * 24}": "#",
        "é passwd:abcdef" * 3000: "é passwd:#" * 3000,
    }
    rows = [(1, text) for text in redactions] + make_edge_case_texts()
    redacted_df = redact_secrets(documents(spark, rows), "#")
    assert redacted_df.columns == documents(spark, rows).columns
    expected = [(doc_id, redactions.get(text, text), "x") for doc_id, text in rows]
    assert_same_rows(redacted_df.select("doc_id", "text", "secrets"), expected)


def test_redaction_is_exact_at_any_offset_in_long_text(spark):
    filler = "🙂\r\né\u2028 " * 150
    layouts = [
        filler[:pos] + " token={0} " + filler[pos:] + " token={0}" for pos in range(600)
    ]
    docs_df = documents(spark, enumerate(layout.format("abcdef") for layout in layouts))
    redacted_df = redact_secrets(docs_df, "#").select("doc_id", "text")
    assert_same_rows(redacted_df, enumerate(layout.format("#") for layout in layouts))


def test_redaction_does_not_truncate_invalid_utf8(spark):
    # These bytes are deliberately invalid UTF-8.
    invalid_utf8 = F.lit(b"caf\xe9 \xf0 token=abcdef end").cast("string")
    docs_df = documents(spark, [(1, "")]).withColumn("text", invalid_utf8)
    assert (
        redact_secrets(docs_df, "#").first()["text"] == "caf\ufffd \ufffd token=# end"
    )
