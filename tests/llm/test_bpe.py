"""Test BPE encoding, decoding and token spans against the ``tokenizers`` library."""

import sys
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cratelake.llm import bpe, tokenizer
from cratelake.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    bpe_digests,
    sentence_token_counts,
)
from cratelake.llm.token_counts import count_tokens, concat_fields, sentence_sections
from tests.llm.corpora import (
    documents,
    load_reference_tokenizer,
    make_edge_case_texts,
    generate_prose,
)
from tests.support import (
    assert_same_rows,
    make_df,
    input_rows,
    get_physical_plan,
    collect_dicts,
    collect_tuples,
)

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)

FRAGMENTS = [
    *"aAeZ09'.!-_ \t\n\r\x00\x1c\x85\xa0\xad\xb2\xb5\xdf\u1680\u2003\u2028\u3000\u200b\ufeff",
    *"İΣςſǅﬁ\u212a\u212b\u0301\u0323漢あ한\u1112\u1161🙂",
    *("'s", "'LL", "the", " the", "  ", "\n\n"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]


def make_fuzz_texts(count):
    random = Random(5)
    return [
        "".join(random.choices(FRAGMENTS, k=random.randint(0, 14)))
        for _ in range(count)
    ]


def assert_matches_reference_tokenizer(name, texts):
    bpe_tokenizer = tokenizer.Tokenizer(tokenizer.read_definition(name))
    reference = load_reference_tokenizer(name)
    ids = bpe_tokenizer.encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    for text, actual_ids, expected_ids in zip(
        texts, ids.to_pylist(), expected, strict=True
    ):
        assert actual_ids == expected_ids, ascii(text)
    assert bpe_tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_merges_apply_by_rank_then_left_to_right_and_skip_stale_pairs():
    ranks = {(2, 3): 0, (1, 2): 1, (1, 1): 2, (1, 23): 3}
    merged_ids = [23, 12, 11, 123]
    assert tokenizer.merge_symbols([1, 2, 3], ranks, merged_ids) == [123]
    assert tokenizer.merge_symbols([1, 1, 1], ranks, merged_ids) == [11, 1]
    assert tokenizer.merge_symbols([1, 1, 2, 3], ranks, merged_ids) == [11, 23]


@parametrize_tokenizers
def test_matches_reference_on_fuzzed_text_and_long_words(name, monkeypatch):
    monkeypatch.setattr(tokenizer, "CACHED_PIECES", 100)
    assert_matches_reference_tokenizer(
        name, [*make_fuzz_texts(8000), "a" * 50_001, " " * 9000 + "!?" * 9000]
    )
    # Only lowercase j has a precomposed form with a caron.
    assert_matches_reference_tokenizer(
        name, ["J\u030c", "j\u030c", "it's<|endoftext|>it'S.'d"]
    )


@parametrize_tokenizers
def test_matches_reference_across_unicode_range(name):
    code_points = [
        *range(0x500),
        *range(0x500, 0xD800, 17),
        *range(0xE000, sys.maxunicode, 251),
    ]
    assert_matches_reference_tokenizer(
        name, [f"a{c}b {c} {c}{c}  1{c}." for c in map(chr, code_points)]
    )


@parametrize_tokenizers
def test_encodes_and_decodes_edge_cases_without_shuffle(spark, name):
    reference = load_reference_tokenizer(name)
    rows = make_edge_case_texts()
    ids = [
        reference.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    decoded = [
        reference.decode(token_ids, skip_special_tokens=False) for token_ids in ids
    ]
    result_df = bpe.decode(bpe.encode(documents(spark, rows), name), name)
    expected = [(doc_id, *rest) for (doc_id, _), *rest in zip(rows, ids, decoded)]
    assert_same_rows(result_df.select("doc_id", "token_ids", "decoded"), expected)
    assert "Exchange" not in get_physical_plan(result_df)
    round_trip_df = bpe.round_trip(documents(spark, rows), name).select(
        "n_tokens", "decoded"
    )
    assert_same_rows(round_trip_df, zip(map(len, ids), decoded))
    assert name != BYTE_TOKENIZER or decoded == [text or "" for _, text in rows]


def test_decode_skips_null_and_unknown_token_ids(spark):
    lead_byte_id = load_reference_tokenizer(BYTE_TOKENIZER).token_to_id("Ã")
    rows = [(None,), ([],), ([64, None, -1, 99_999, 65],), ([lead_byte_id],)]
    decoded_df = bpe.decode(
        make_df(spark, rows, "token_ids array<int>"), BYTE_TOKENIZER
    )
    assert_same_rows(decoded_df.select("decoded"), [("",), ("",), ("ab",), ("�",)])


def test_rejects_unsupported_tokenizer_config(tmp_path):
    unsupported = load_reference_tokenizer(BYTE_TOKENIZER)
    unsupported.pre_tokenizer.add_prefix_space = True
    unsupported.save(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="not a plain"):
        tokenizer.read_definition(str(tmp_path / "other.json"))


def test_sample_corpus_digests_match_reference(spark, sample_dir):
    reference = load_reference_tokenizer(WORD_TOKENIZER)
    rows = input_rows(sample_dir, "documents")
    expected = []
    for row, encoding in zip(
        rows, reference.encode_batch([row["text"] for row in rows])
    ):
        data = (
            np.array(encoding.ids, "<u4").tobytes(),
            reference.decode(encoding.ids, False).encode(),
        )
        expected.append(
            (row["doc_id"], len(encoding), *(sha256(part).hexdigest() for part in data))
        )
    assert_same_rows(bpe_digests(spark, sample_dir), expected)


def reference_attribution(offsets, section, rule):
    start, end = (section["start"], section["end"]) if section else (None, None)
    section_positions = set() if None in (start, end) else set(range(start, end))
    masks = [[pos in section_positions for pos in range(*span)] for span in offsets]
    weight_fn = {
        "first": lambda m: m[0],
        "last": lambda m: m[-1],
        "proportional": np.mean,
    }[rule]
    return float(sum(map(weight_fn, masks))), sum(
        any(mask) and not all(mask) for mask in masks
    )


@pytest.mark.parametrize("rule", ["first", "last", "proportional"])
def test_attributes_tokens_to_arbitrary_sections(spark, rule):
    random = Random(2)
    reference = load_reference_tokenizer(BYTE_TOKENIZER)

    def make_section():
        start, end = random.choices([None, *range(-3, 40)], k=2)
        return random.choices(
            [None, {"name": "part", "start": start, "end": end}], [1, 9]
        )[0]

    texts = [*make_fuzz_texts(200), generate_prose(1, 20), None]
    rows = [
        (text, [make_section() for _ in range(random.randint(0, 6))] or None)
        for text in texts
    ]
    schema = "text string, sections array<struct<name: string, start: long, end: long>>"
    counts_df = count_tokens(
        make_df(spark, rows, schema), F.col("sections"), BYTE_TOKENIZER, rule
    )
    expected = []
    for text, sections in rows:
        offsets = reference.encode(text or "").offsets
        attributions = [
            reference_attribution(offsets, section, rule) for section in sections or []
        ]
        expected.append(
            (
                text,
                len(offsets),
                *([pair[i] for pair in attributions] for i in range(2)),
            )
        )
    shares = F.col("sections.n_tokens").alias("shares")
    assert_same_rows(
        counts_df.select("text", "n_tokens", shares, "sections.n_crossing"), expected
    )


def test_sentence_spans_cover_edge_case_texts_and_counts_sum_to_total(spark):
    df = documents(spark, make_edge_case_texts())
    result = collect_dicts(count_tokens(df, sentence_sections("text"), BYTE_TOKENIZER))
    assert len(result) == len(make_edge_case_texts())
    for row in result:
        starts, ends = (
            [section[name] for section in row["sections"]] for name in ("start", "end")
        )
        assert [*starts, len(row["text"] or "")] == [0, *ends]
        assert (
            sum(section["n_tokens"] for section in row["sections"]) == row["n_tokens"]
        )


@pytest.mark.parametrize("rule, expected", [("first", [3, 0, 1]), ("last", [2, 0, 2])])
def test_token_spanning_two_fields_is_counted_once(spark, rule, expected):
    df = make_df(
        spark,
        [("Good morning", None, "world")],
        "title string, lead string, body string",
    )
    text, sections = concat_fields({name: F.col(name) for name in df.columns}, " ")
    counts_df = count_tokens(df, sections, BYTE_TOKENIZER, rule, text)
    [(names, counts)] = collect_tuples(
        counts_df.select("sections.name", "sections.n_tokens")
    )
    assert (names, counts) == (df.columns, expected)


def test_count_tokens_rejects_normalizing_tokenizer(spark):
    with pytest.raises(ValueError, match="rewrites the text"):
        count_tokens(documents(spark, []), sentence_sections("text"), WORD_TOKENIZER)


def test_sample_sentence_token_counts_sum_to_document_totals(spark, sample_dir):
    rows = input_rows(sample_dir, "documents")
    encodings = load_reference_tokenizer(BYTE_TOKENIZER).encode_batch(
        [row["text"] for row in rows]
    )
    counts_df = sentence_token_counts(spark, sample_dir)
    totals_df = counts_df.groupBy("doc_id", "document_tokens").sum("n_tokens")
    expected = [
        (row["doc_id"], len(enc), len(enc)) for row, enc in zip(rows, encodings)
    ]
    assert_same_rows(totals_df, expected)
