"""Test that source mixing meets per-source targets and training order follows the schedules."""

from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cratelake.llm.curriculum import (
    named_schedules,
    add_stored_row_index,
    plan_curriculum,
    rotating_schedules,
    build_training_order,
)
from cratelake.llm.queries import source_mix
from tests.llm.corpora import (
    documents,
    make_edge_case_texts,
    generate_prose,
    split_words,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    input_rows,
    get_physical_plan,
    collect_dicts,
    session_settings,
)


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while weights:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            source for source in weights if weights[source] * scale > 3 * sizes[source]
        ]
        for source in capped or list(weights):
            targets[source] = float(min(weights.pop(source) * scale, 3 * sizes[source]))
    return targets


def make_skewed_documents():
    random = Random(11)
    names = ["hot", "", "B", "a", "é", "\uffff", "𐀀", None, "tiny"]
    sources = random.choices(names, [60, 8, 8, 4, 2, 9, 9, 9, 1], k=400)
    rows = [
        (doc_id, generate_prose(doc_id, random.randint(0, 60)), None, source)
        for doc_id, source in enumerate(sources)
    ]
    edge_case_rows = [(*row, None, "odd") for row in make_edge_case_texts()[:-1]]
    return [*rows, *edge_case_rows, (500, None, None, "wordless")]


def assert_meets_targets(spark, data_dir):
    rows = input_rows(data_dir, "documents")
    sizes = Counter()
    for row in rows:
        row["size"] = len(split_words(row["text"]))
        sizes[row["source"]] += row["size"]
    targets = reference_targets(sizes)
    mix = collect_dicts(source_mix(spark, data_dir))
    source_stats = {source: (sizes[source], targets[source]) for source in sizes}
    expected = [
        (row["doc_id"], row["size"], *source_stats[row["source"]]) for row in rows
    ]
    assert_same_rows([list(row.values())[:4] for row in mix], expected)
    source_by_id = {row["doc_id"]: row["source"] for row in rows}
    rows_by_source = defaultdict(list)
    for row in mix:
        assert row["taken"] in [row["size"] * epochs for epochs in range(4)]
        rows_by_source[source_by_id[row["doc_id"]]].append(row)
    for source, source_rows in rows_by_source.items():
        deviation = abs(sum(row["taken"] for row in source_rows) - targets[source])
        assert deviation <= max(row["size"] for row in source_rows) / 2 + 1e-6


def test_sample_sources_meet_their_targets(spark, sample_dir):
    assert_meets_targets(spark, sample_dir)


@pytest.mark.parametrize(
    "rows", [make_skewed_documents(), make_edge_case_texts(), [(1, None)]]
)
def test_small_sources_are_capped_at_three_epochs(spark, tmp_path, rows):
    assert_meets_targets(spark, write_tables(tmp_path, documents=rows))


def test_source_mix_follows_schedules_over_training(spark):
    weights = {"early": [4, 0, 0], "late": [0, 0, 2], None: [1, 1, 1]}
    sources = [*weights, "unnamed"] * 1000
    df = documents(
        spark, [(doc_id, "", None, source, 7) for doc_id, source in enumerate(sources)]
    )
    plan_df = plan_curriculum(
        df, named_schedules(weights), budget=1.25, size=F.col("n_chars")
    )
    ordered_df = build_training_order(plan_df)
    assert "rangepartitioning(position" in get_physical_plan(ordered_df)
    rows = collect_dicts(ordered_df)
    assert np.allclose(
        [row["position"] for row in rows], 7 * np.arange(5000) + 3.5, atol=14
    )
    # Check cumulative counts at 25%, 50% and 100% of the schedule.
    for expected in [1500, 0, 500], [2000, 0, 1000], [2000, 1000, 2000]:
        cumulative_counts = Counter(row["source"] for row in rows[: sum(expected)])
        assert [cumulative_counts[source] for source in weights] == pytest.approx(
            expected, abs=1
        )


def test_plan_depends_on_seed_but_not_partitioning(spark):
    df = documents(spark, make_skewed_documents())
    schedules = rotating_schedules([[1, 3], [2, 0]])
    plan_df = plan_curriculum(df, schedules)
    assert set(plan_df.columns) == set(df.columns)
    expected = collect_dicts(plan_df)
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        assert_same_rows(plan_curriculum(df.repartition(5), schedules), expected)
    assert not plan_curriculum(df, schedules, seed=1).exceptAll(plan_df).isEmpty()


@pytest.mark.parametrize("weights", [[], [[1]], [[1, 2], [1, 2, 3]], [[1, -1]]])
def test_rejects_malformed_schedules(weights):
    with pytest.raises(ValueError):
        rotating_schedules(weights)


def test_row_index_recovers_write_order_when_files_are_read_out_of_order(
    spark, tmp_path
):
    path = str(tmp_path / "sorted")
    text = F.repeat(F.md5(F.col("id").cast("string")), 20)
    df = spark.range(0, 3000, 1, 3).withColumns({"text": text, "sequence": F.lit("x")})
    df.write.options(**{"maxRecordsPerFile": 700, "parquet.block.size": 4096}).parquet(
        path
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        rows = collect_dicts(add_stored_row_index(spark.read.parquet(path)))
    assert [row["id"] for row in rows] != list(range(3000))
    assert sorted((row["sequence"], row["id"]) for row in rows) == [
        (n, n) for n in range(3000)
    ]


def test_row_index_handles_conflicting_column_names(spark, tmp_path):
    names = ["_file", "_index", "_start", "_metadata", "row", "a.b"]
    df = spark.range(0, 9, numPartitions=3).select(
        *(F.col("id").alias(name) for name in names)
    )
    df.withColumn("Sequence", F.lit(-1)).write.parquet(str(tmp_path / "rows"))
    indexed_df = add_stored_row_index(spark.read.parquet(str(tmp_path / "rows")))
    assert indexed_df.columns == [*names, "sequence"]
    assert sorted(indexed_df.collect()) == [(index,) * 7 for index in range(9)]
