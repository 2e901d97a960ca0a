"""Tests for near-duplicate detection against brute-force Jaccard similarity of shingle sets."""

import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cratelake.llm.linking import find_spanning_links
from cratelake.llm.queries import near_duplicate_texts
from cratelake.llm.screening import apply_bloom_filter
from cratelake.llm.signatures import MinHashScheme
from cratelake.llm.text_dedup import (
    _build_lsh_buckets,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpora import (
    documents,
    reference_component_ids,
    make_edge_case_texts,
    generate_prose,
    split_words,
)
from tests.support import assert_same_rows, make_df, input_rows, get_physical_plan


def reference_groups(rows, n, similarity):
    sets, inverted_index = [], defaultdict(list)
    for row_index, (_, text) in enumerate(rows):
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - n + 1, min(len(words), 1)))
        sets.append({tuple(words[start : start + n]) for start in starts})
        for shingle in sets[-1]:
            inverted_index[shingle].append(row_index)
    pairs = {
        pair
        for group in set(map(tuple, inverted_index.values()))
        for pair in combinations(group, 2)
    }
    threshold = Fraction(similarity)
    edges = [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    ids = [doc_id for doc_id, _ in rows]
    components = reference_component_ids(ids, edges)
    return [(*row, row[0] == row[2]) for row in zip(ids, map(len, sets), components)]


def make_near_duplicate_groups():
    """Build one large group and several small ones, with many pairs near the similarity threshold."""
    rng, texts = Random(9), []
    for seed in [0] * 150 + list(range(1, 30)) * 4:
        words = split_words(generate_prose(seed, 110))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = f"typo{rng.randrange(9)}"
        texts.append(" ".join(words))
    return list(zip(rng.sample(range(len(texts)), len(texts)), texts))


@pytest.mark.parametrize("errors, bits", [(0, 8), (1, 12), (2, 4), (2, 1)])
def test_signatures_within_max_distance_always_share_an_index_key(errors, bits):
    scheme = MinHashScheme(chunk_errors=errors, bits=bits)
    rng = np.random.default_rng(5)
    signatures = np.tile(scheme.signatures([np.arange(50, dtype=np.uint64)]), (400, 1))
    # Evenly spaced errors are the worst case because they affect the most chunks.
    offsets = np.arange(scheme.max_distance) * scheme.length // scheme.max_distance
    for i, signature in enumerate(signatures[1:]):
        positions = np.roll(np.arange(scheme.length), i)
        signature[
            (positions if i < scheme.length else rng.permutation(positions))[offsets]
        ] ^= 1
    keys = scheme.index_keys(pa.array([row.tobytes() for row in signatures]))
    assert (keys[1:] == keys[0]).any(1).all()


def test_signature_distances_follow_binomial_distribution():
    scheme = MinHashScheme()
    rng = np.random.default_rng(6)
    hashes = rng.integers(2**63, size=(3000, 100), dtype=np.uint64)
    mismatches = scheme.signatures(list(hashes[:, :90])) != scheme.signatures(
        list(hashes[:, 10:])
    )
    assert mismatches.sum(1).mean() == pytest.approx(25.5, abs=0.3)
    assert mismatches.sum(1).std() == pytest.approx(4.52, abs=0.2)
    assert mismatches.sum(1).max() <= scheme.max_distance


def test_large_groups_are_connected_in_blocks_without_emitting_all_pairs(spark):
    rng = Random(10)
    values = [0] * 600 + [rng.randrange(1500) for _ in range(300)]

    def make_matcher(block):
        block_values = block["value"].to_numpy()
        assert len(block_values) < 200
        return (
            lambda index, candidates: abs(
                block_values[candidates] - block_values[index]
            )
            <= 3
        )

    nodes_df = make_df(spark, enumerate(values), "node long, value int").withColumn(
        "group", F.lit(1)
    )
    edges = find_spanning_links(nodes_df, make_matcher, F.lit(1 / 50)).collect()
    nodes = list(range(len(values)))
    pairs = [
        (a, b) for a, b in combinations(nodes, 2) if abs(values[a] - values[b]) <= 3
    ]
    assert reference_component_ids(nodes, edges) == reference_component_ids(
        nodes, pairs
    )
    assert len(edges) < 2 * len(values)


def test_large_groups_and_edge_case_rows_match_reference(spark):
    rows = make_near_duplicate_groups() + make_edge_case_texts()
    actual_df = find_near_duplicates(documents(spark, rows), block_rows=32)
    assert_same_rows(actual_df, reference_groups(rows, 5, "0.8"))


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words = [f"w{i}" for i in range(22)]
    texts = [
        " ".join(words),
        " ".join(words[:19]).upper(),
        " ".join(words[4:]),
        "É",
        "é",
    ]
    actual_df = find_near_duplicates(
        documents(spark, enumerate(texts)), MinHashScheme(3, 0.85)
    )
    expected = [(0, 20, 0), (1, 17, 0), (2, 16, 2), (3, 1, 3), (4, 1, 4)]
    assert_same_rows(actual_df.drop("kept"), expected)


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = generate_prose(1, 200)
    duplicates = [
        (None, text),
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (2, text.upper()),
    ]
    docs_df = documents(spark, duplicates + make_edge_case_texts())
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    # Document 904 differs from 903 only in case and whitespace.
    distinct_ids = [
        (doc_id,) for doc_id, _ in set(make_edge_case_texts()) if doc_id != 904
    ]
    assert_same_rows(deduped_df.select("doc_id"), [(2,), *distinct_ids])


def test_sample_corpus_groups_match_reference(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in input_rows(sample_dir, "documents")]
    assert_same_rows(
        near_duplicate_texts(spark, sample_dir), reference_groups(rows, 3, "0.85")
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(107_000).withColumn("hash", F.xxhash64("id"))
    is_member = F.col("id") < 7000
    filtered_df = apply_bloom_filter(
        hashes_df, hashes_df.filter(is_member), "hash", words=1024
    )
    assert filtered_df.columns == hashes_df.columns
    true_positives, false_positives = filtered_df.select(
        F.count_if(is_member), F.count_if(~is_member)
    ).first()
    assert true_positives == 7000
    assert false_positives < 3500


def test_index_keys_are_filtered_before_lsh_bucket_shuffle(spark, as_if_large):
    scheme = MinHashScheme()
    sets = [np.arange(50, dtype=np.uint64) + 50 * (node % 40) for node in range(43)]
    signatures = [row.tobytes() for row in scheme.signatures(sets)]
    members_df = _build_lsh_buckets(
        make_df(spark, enumerate(signatures), "node long, signature binary"), scheme
    )
    operators = re.findall(
        "hashpartitioning|BroadcastHashJoin|MapInArrow", get_physical_plan(members_df)
    )
    assert operators[operators.index("MapInArrow") - 1] == "BroadcastHashJoin"
    buckets_df = members_df.groupBy("group").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert_same_rows(buckets_df.drop("group"), [(0, 40, 2), (1, 41, 2), (2, 42, 2)])


def test_deduplication_shuffles_texts_once(spark):
    rows = [(doc_id, generate_prose(doc_id % 40, 50)) for doc_id in range(43)]
    deduped_df = drop_near_duplicates(documents(spark, rows))
    # One exchange shuffles the texts; the other shuffles the rows to drop.
    assert get_physical_plan(deduped_df).count("hashpartitioning") == 2
    assert_same_rows(deduped_df.select("doc_id", "text"), rows[:40])
