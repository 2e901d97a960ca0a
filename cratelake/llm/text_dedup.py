"""Near-duplicate text detection using a multi-index Hamming join on MinHash signatures.

1. Compute all signatures in one scan. Texts with identical shingle sets collapse into one node, so
   exact duplicates add no further cost, however many there are.
2. Assign nodes to multi-index buckets and link those within the distance threshold. Keys are
   counted first, so only signatures that share a bucket are shuffled.
3. Treat the connected nodes as candidate groups and fetch only their texts. Within each group,
   verify every pair under the threshold on the full shingle sets, unless it is already connected.
4. The connected components of the verified links are the duplicate groups.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratelake.llm.batches import to_binary_array, map_texts, to_struct_array
from cratelake.llm.linking import find_spanning_links
from cratelake.llm.screening import apply_bloom_filter
from cratelake.llm.signatures import MinHashScheme
from cratelake.operators.components import label_components, with_component_totals
from cratelake.operators.joins import lookup_join
from cratelake.workspace import materialize

# Approximate limits on the rows and text bytes per block. Each task compares two blocks.
BLOCK_ROWS = 1024
BLOCK_BYTES = 2 << 20


def find_near_duplicates(
    documents: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    *,
    key: str = "doc_id",
    text: str = "text",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``key``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest key in the row's connected component, and ``kept`` is true if
    the row has that key. The similarity threshold is inclusive. Texts are never truncated; null
    texts and texts with no words match nothing. Rows with duplicate keys are each evaluated on
    their own text. ``component_id`` is null only if every key in the component is null. Other
    columns are ignored.
    """
    grouped = _group_near_duplicates(documents, scheme, key, text, block_rows)
    return grouped.select(
        F.col("row.key").alias(key),
        "n_shingles",
        F.col("first.key").alias("component_id"),
        F.col("row.key").eqNullSafe(F.col("first.key")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    *,
    key: str = "doc_id",
    text: str = "text",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep exactly one row with the smallest key per duplicate group, preserving all columns.

    Null texts and texts with no words belong to no group and are retained. Rows with the same key
    and text are deduplicated to one.
    """
    grouped = _group_near_duplicates(documents, scheme, key, text, block_rows)
    is_canonical = (F.col("row") == F.col("first")).alias("stays")
    counts = grouped.groupBy("row.key", "row.hash", is_canonical).count()
    duplicates = materialize(counts.filter("NOT stays OR count > 1"), "surplus").alias(
        "surplus"
    )
    rows = documents.select(_row_identity(key, text), F.struct("*").alias("document"))
    same_key = F.col("row.key").eqNullSafe(F.col("surplus.key"))
    same_row = same_key & (F.col("row.hash") == F.col("surplus.hash"))
    # The duplicates table grows with the corpus, so never broadcast it. The texts are shuffled
    # once, and adaptive query execution (AQE) splits partitions skewed by a heavily repeated row.
    result = rows.join(duplicates.hint("merge"), same_row, "anti")
    copies = duplicates.filter("stays")
    if not copies.isEmpty():
        result = result.union(
            rows.join(copies, same_row, "semi").dropDuplicates(["row"])
        )
    return result.select("document.*")


def _row_identity(key: str, text: str) -> Column:
    """Build a sortable row identifier that handles null and duplicate keys."""
    parts = (
        F.isnull(key).alias("unnamed"),
        F.col(key).alias("key"),
        F.xxhash64(text).alias("hash"),
    )
    return F.struct(*parts).alias("row")


def _group_near_duplicates(
    documents: DataFrame, scheme: MinHashScheme, key: str, text: str, block_rows: int
) -> DataFrame:
    """Return each ``row`` with its ``n_shingles`` and its group's canonical row, ``first``."""
    hashed = documents.select(
        _row_identity(key, text), _compute_signature(text, scheme).alias("signed")
    )
    hashed = materialize(hashed.select("row", "signed.*"), "signatures")
    non_empty = hashed.filter("n_shingles > 0")
    empty = hashed.filter("n_shingles = 0")
    distinct_sets = non_empty.groupBy("digest", "signature").agg(
        F.min("row").alias("row")
    )
    nodes = materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )

    lsh_links = find_spanning_links(
        _build_lsh_buckets(nodes, scheme),
        scheme.signature_matcher,
        F.lit(1 / block_rows),
    )
    groups = label_components(lsh_links).withColumnRenamed("component", "group")
    # Materialize the candidates so Spark knows their actual size when choosing a broadcast join.
    candidates = materialize(nodes.drop("digest").join(groups, "node"), "candidates")
    texts = documents.select(_row_identity(key, text), F.col(text).alias("text"))
    candidate_texts = apply_bloom_filter(texts, candidates, "row.hash").join(
        candidates, "row"
    )
    members = candidate_texts.dropDuplicates(["row"]).drop("row")
    row_weight = F.greatest(F.lit(1 / block_rows), F.octet_length("text") / BLOCK_BYTES)
    links = find_spanning_links(members, scheme.set_matcher, row_weight)

    labels = with_component_totals(
        nodes.drop("signature"), "node", links, {"first": F.min("row")}
    )
    grouped = lookup_join(
        non_empty.drop("signature"), labels.select("digest", "first"), ["digest"]
    )
    singletons = empty.drop("signature").withColumn("first", F.col("row"))
    return grouped.unionByName(singletons).drop("digest")


def _compute_signature(text: str, scheme: MinHashScheme) -> Column:
    def hash_batch(texts: pa.Array) -> pa.Array:
        sets = scheme.shingle_sets(texts)
        matrix = scheme.signatures(sets)
        return to_struct_array(
            n_shingles=np.array([len(shingles) for shingles in sets]),
            digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            signature=to_binary_array(
                matrix, np.arange(len(sets) + 1) * matrix[0].nbytes
            ),
        )

    return map_texts(
        hash_batch, text, "struct<n_shingles: long, digest: binary, signature: binary>"
    )


def _build_lsh_buckets(nodes: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return ``group``, ``node`` and ``signature`` for members of buckets with multiple nodes."""

    def explode_index_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = scheme.index_keys(batch["signature"])
            node_ids = np.repeat(batch["node"].to_numpy(), keys.shape[1])
            yield pa.record_batch({"group": keys.ravel(), "node": node_ids})

    signatures = nodes.select("node", "signature")
    entries = signatures.mapInArrow(explode_index_keys, "group long, node long")
    members_hash = F.bit_xor(F.xxhash64("node")).alias("roster")
    shared = (
        entries.groupBy("group")
        .agg(F.count("*").alias("size"), members_hash)
        .filter("size > 1")
    )
    # Near duplicates share most of their buckets, so deduplicate buckets with the same members.
    buckets = materialize(
        shared.groupBy("roster").agg(F.min("group").alias("group")), "buckets"
    )
    # Both join inputs come directly from a shuffle, so AQE can split skewed buckets.
    members = apply_bloom_filter(entries, buckets, "group").join(
        buckets, "group", "semi"
    )
    return members.join(signatures, "node")
