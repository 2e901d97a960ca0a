"""Curriculum data mixing with source weights that vary over training.

A source's schedule gives its weight at evenly spaced knots from the start of training to the end,
with linear interpolation between them. Its integral determines how many words the source
contributes. The source's documents are concatenated in a seeded order, once per epoch, and each is
scheduled when the source's cumulative demand reaches its midpoint. Its position is the cumulative
demand of all sources at that time, in words, and a range sort by position gives the training order.

Sources stay in a DataFrame regardless of their number. Each is split into hash ranges of its seeded
order, so that the sums and joins for a skewed source are spread across many tasks.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratelake.llm.expressions import let
from cratelake.llm.words import word_count
from cratelake.operators.ranking import with_row_number
from cratelake.session import get_parallelism
from cratelake.workspace import materialize

# Adds a ``weights`` column of equal-length arrays to a DataFrame with one row per ``source``.
Schedules = Callable[[DataFrame], DataFrame]

RANGES_PER_TASK = 4


def named_schedules(weights: Mapping[str | None, Sequence[float]]) -> Schedules:
    """Assign schedules by source name. Unlisted sources get zero weight."""
    num_knots = _schedule_length(list(weights.values()))
    cases = [
        F.when(F.col("source").eqNullSafe(source), _double_array(schedule))
        for source, schedule in weights.items()
    ]
    weights_col = F.coalesce(*cases, _double_array([0] * num_knots))
    return lambda sources: sources.withColumn("weights", weights_col)


def rotating_schedules(weights: Sequence[Sequence[float]]) -> Schedules:
    """Assign schedules round-robin to the sources, sorted by code point with nulls last."""
    _schedule_length(weights)

    def assign_schedules(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(
            sources.withColumn("last", F.isnull("source")), [], ["last", "source"]
        )
        schedule_index = ((F.col("position") - 1) % len(weights)).cast("int")
        weights_col = F.array(*map(_double_array, weights))[schedule_index]
        return ranked.select(*sources.columns, weights_col.alias("weights"))

    return assign_schedules


def plan_curriculum(
    documents: DataFrame,
    schedules: Schedules,
    *,
    budget: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``positions`` columns to the documents.

    The total budget, ``budget`` times the corpus size, is allocated to sources in proportion to
    their integrated weights. Each target is capped at ``max_epochs`` times the source size, and the
    excess is redistributed. Documents are sampled whole, once per position, so a source deviates
    from its target by at most half a document. The plan is deterministic for the same rows and
    ``seed``, regardless of partitioning.

    ``size`` defaults to the word count of the ``text`` column; pass a token count to mix by tokens.
    A document with a null or non-positive size gets size 0 and no positions. A null source is
    treated like any other. Rows with null or duplicate keys, and duplicate rows, are separate
    documents. Existing columns with any of the four output names are replaced.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "The budget must not be negative, and there must be at least one epoch."
        )
    size = word_count("text") if size is None else size.cast("long")
    sized_docs = documents.select(
        F.struct("*").alias("document"),
        # Wrap the source in a struct to make the join key null-safe.
        F.struct(F.col(source).alias("source")).alias("origin"),
        F.col(key).alias("key"),
        F.greatest(size, F.lit(0)).alias("size"),
    )
    range_bits = math.ceil(
        math.log2(RANGES_PER_TASK * get_parallelism(documents.sparkSession))
    )
    hashed_docs = sized_docs.withColumn("draw", F.xxhash64(F.lit(seed), "key", "size"))
    hashed_docs = hashed_docs.withColumn(
        "range", F.shiftrightunsigned("draw", 64 - range_bits)
    )

    range_sizes = materialize(
        hashed_docs.groupBy("origin", "range").agg(F.sum("size").alias("held")),
        "ranges",
    )
    source_sizes = range_sizes.groupBy("origin.source").agg(
        F.sum("held").alias("source_size")
    )
    sources, total_rates = _compute_source_targets(
        materialize(schedules(source_sizes), "sources"), budget, max_epochs
    )
    range_offsets = range_sizes.withColumn(
        "range_start", _exclusive_running_sum("held", ["origin"], ["range"])
    )
    range_offsets = range_offsets.join(
        sources.withColumn("origin", F.struct("source")), "origin"
    )
    # Materialize so Spark has accurate size statistics when deciding whether to broadcast.
    joined = hashed_docs.join(
        materialize(range_offsets, "ranges"), ["origin", "range"], "left"
    )

    start = F.col("range_start") + _exclusive_running_sum(
        "size", ["origin", "range"], ["draw", "key", "size"]
    )
    plan = joined.withColumn("middle", start + F.col("size") / 2)
    plan = plan.withColumn("positions", _epoch_positions(total_rates, max_epochs))
    added_cols = ["size", "source_size", "target", "positions"]
    passthrough_cols = [
        name for name in documents.columns if name.lower() not in added_cols
    ]
    return plan.select(
        *(F.col("document")[name].alias(name) for name in passthrough_cols), *added_cols
    )


def build_training_order(plan: DataFrame, key: str = "doc_id") -> DataFrame:
    """Explode a plan to one row per ``position``, range-sorted by position and then ``key``."""
    exploded = plan.withColumn("position", F.explode_outer("positions")).drop(
        "positions"
    )
    return exploded.filter(F.col("position").isNotNull()).orderBy("position", key)


def add_stored_row_index(df: DataFrame, name: str = "sequence") -> DataFrame:
    """Add a zero-based row index to a Parquet table that was written sorted and is read in full.

    Spark reads files largest first, so a stored training order would otherwise be lost. Indices
    are derived from file names and row counts, and only those counts are shuffled. Input that is
    not file-backed is materialized first. Duplicate rows get distinct indices, and an existing
    column called ``name`` is replaced.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return add_stored_row_index(materialize(df, "ordered"), name)
    file_path = metadata["file_path"].alias("_file")
    row_index = metadata["row_index"].alias("_index")
    rows = df.select(F.struct("*").alias("row"), file_path, row_index)
    file_counts = rows.groupBy("_file").count().withColumn("digits", F.length("_file"))
    file_offsets = file_counts.select(
        "_file",
        _exclusive_running_sum("count", [], ["digits", "_file"]).alias("_start"),
    )
    # Safe to broadcast: one row per file is smaller than the listing Spark uses to plan the scan.
    joined = rows.join(F.broadcast(materialize(file_offsets, "files")), "_file")
    passthrough_cols = [
        F.col("row")[column].alias(column)
        for column in df.columns
        if column.lower() != name.lower()
    ]
    return joined.select(
        *passthrough_cols, (F.col("_start") + F.col("_index")).alias(name)
    )


def _compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> tuple[DataFrame, list[float]]:
    """Compute each source's ``target`` and ``rates``, its schedule scaled to integrate to the target.

    Also return the rates summed over all sources.
    """
    total_words, num_knots = sources.select(
        F.sum("source_size"), F.max(F.size("weights"))
    ).first()
    weights = [F.col("weights")[knot] for knot in range(num_knots or 2)]
    integral = _cumulative_demand(weights)[-1]
    limit = F.col("source_size") * float(max_epochs)
    words_per_weight = _solve_words_per_weight(
        sources, integral, limit, budget * (total_words or 0)
    )
    target = F.when(
        integral > 0, F.least(integral * words_per_weight, limit)
    ).otherwise(0.0)
    rates = [
        F.zeroifnull(F.try_divide(weight * target, integral)) for weight in weights
    ]
    total_rates = sources.select(*(F.zeroifnull(F.sum(rate)) for rate in rates)).first()
    demand_cols = {"target": target, "rates": F.array(*rates)}
    return sources.withColumns(demand_cols).drop("weights"), list(total_rates)


def _solve_words_per_weight(
    sources: DataFrame, weight: Column, limit: Column, word_budget: float
) -> float:
    """Use water-filling to find the words per unit weight at which capped sources meet the budget."""
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= limit
        num_capped, capped_words, uncapped_weight = sources.select(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, limit)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = (word_budget - (capped_words or 0)) / uncapped_weight
        prev_num_capped = num_capped


def _epoch_positions(total_rates: list[float], max_epochs: int) -> Column:
    """Return a row's position for each epoch in which it falls within its source's target."""
    rates = [F.col("rates")[knot] for knot in range(len(total_rates))]
    epochs = F.sequence(F.lit(0), F.lit(max_epochs - 1))
    offsets = F.transform(
        epochs, lambda epoch: F.col("middle") + epoch * F.col("source_size")
    )
    sampled_offsets = F.filter(
        offsets, lambda offset: (offset < F.col("target")) & (F.col("size") > 0)
    )
    total_rate_cols = [F.lit(rate) for rate in total_rates]
    return F.transform(
        sampled_offsets,
        lambda offset: let(
            _time_at_demand(rates, offset), lambda t: _demand_at(total_rate_cols, t)
        ),
    )


def _cumulative_demand(rates: Sequence[Column]) -> list[Column]:
    """Return the cumulative demand at each knot of a schedule. Knots are one time unit apart."""
    return list(
        accumulate(((a + b) / 2 for a, b in pairwise(rates)), initial=F.lit(0.0))
    )


def _demand_at(rates: Sequence[Column], time: Column) -> Column:
    demand = F.lit(0.0)
    for start, (start_rate, end_rate) in enumerate(pairwise(rates)):
        elapsed = F.least(F.greatest(time - start, F.lit(0.0)), F.lit(1.0))
        demand += elapsed * (start_rate + (end_rate - start_rate) * elapsed / 2)
    return demand


def _time_at_demand(rates: Sequence[Column], demand: Column) -> Column:
    """Invert ``_demand_at`` using a form of the quadratic formula that handles constant rates."""
    time = F.lit(0.0)
    for start, (start_demand, (start_rate, end_rate)) in enumerate(
        zip(_cumulative_demand(rates), pairwise(rates))
    ):
        remaining = demand - start_demand
        rate_at_demand = F.sqrt(
            F.greatest(
                start_rate * start_rate + 2 * (end_rate - start_rate) * remaining,
                F.lit(0.0),
            )
        )
        elapsed = F.least(
            F.try_divide(2 * remaining, start_rate + rate_at_demand), F.lit(1.0)
        )
        time = F.when(remaining > 0, start + elapsed).otherwise(time)
    return time


def _exclusive_running_sum(
    value_col: str, keys: Sequence[str], order: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - F.col(value_col)


def _schedule_length(schedules: Sequence[Sequence[float]]) -> int:
    lengths = {len(schedule) for schedule in schedules}
    if len(lengths) != 1 or min(lengths) < 2:
        raise ValueError(
            "All schedules need the same number of weights, and at least two."
        )
    if not all(0 <= weight < math.inf for schedule in schedules for weight in schedule):
        raise ValueError("Weights must be finite and not negative.")
    return lengths.pop()


def _double_array(values: Sequence[float]) -> Column:
    return F.lit([float(value) for value in values])
