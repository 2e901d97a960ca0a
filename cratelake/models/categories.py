"""Naive Bayes classifier that predicts product categories from names, prices and packages.

The model is stored as two tables, one with a row per category and one with a row per observed
(term, category) pair, so it scales to any number of either. Products are scored by joining to them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratelake.functions.text import empty_to_null
from cratelake.functions.units import is_positive
from cratelake.models.holdout import held_out_by_number, is_training_row
from cratelake.operators.grouping import last_per_key
from cratelake.operators.joins import balanced_join, lookup_join
from cratelake.sources.tables import load
from cratelake.workspace import materialize

SMOOTHING = 0.05

# Terms in at most this many categories generate the first-pass candidates. This affects
# performance only, never the result.
MAX_SELECTIVE_TERM_CATEGORIES = 32


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes parameters in log space.

    ``categories`` holds each category's ``prior`` and the log-probability of an ``unseen`` term.
    ``weights`` holds the ``weight`` that an observed term adds. ``terms`` holds each term's
    category count (``breadth``) and maximum weight (``peak``).
    """

    categories: DataFrame
    weights: DataFrame
    terms: DataFrame
    commonest: str | None

    @classmethod
    def fit(cls, training: DataFrame) -> "CategoryModel":
        """Fit the model on all the given bronze products, which must have a ``category``."""
        # Append a null term to every product, so its count is the category's product count.
        term = F.explode(
            F.array_append(_extract_terms(), F.lit(None).cast("string"))
        ).alias("term")
        counts = training.select("category", term).groupBy("category", "term").count()
        counts = materialize(counts, "term-counts")
        term_counts = counts.filter(F.isnotnull("term"))
        count = F.col("count")
        # Decimal sums are order-independent, so tie-breaking is deterministic across runs.
        weight = F.log1p(count / SMOOTHING).cast("decimal(8, 6)")
        weights = term_counts.select("term", "category", weight.alias("weight"))
        terms = weights.groupBy("term").agg(
            F.count("*").alias("breadth"), F.max("weight").alias("peak")
        )
        smoothed_total = (
            F.sum(F.when(F.isnotnull("term"), count)) + SMOOTHING * terms.count()
        )
        categories = counts.groupBy("category").agg(
            F.log(F.sum(F.when(F.isnull("term"), count))).alias("prior"),
            F.log(SMOOTHING / smoothed_total).alias("unseen"),
        )
        [most_common] = categories.select(
            F.max(F.struct("prior", "category"))["category"]
        ).first()
        return cls(categories, weights, terms, most_common)

    def predict(self, products: DataFrame) -> DataFrame:
        """Add each product's ``predicted_category``; null only if the training set was empty.

        Products with the same known terms share a profile, which is scored once. Products with no
        known terms fall back to the most common category.
        """
        with_terms = products.withColumn("terms", _extract_terms())
        exploded = (
            with_terms.select("terms").distinct().withColumn("term", F.explode("terms"))
        )
        known = F.sort_array(F.collect_list(F.struct("breadth", "term", "peak"))).alias(
            "known"
        )
        profiles = (
            lookup_join(exploded, self.terms, ["term"], "inner")
            .groupBy("terms")
            .agg(known)
        )
        profiles = materialize(
            profiles.withColumn("profile", F.xxhash64("known")), "profiles"
        )
        predictions = self._likeliest(profiles.select("profile", "known").distinct())
        by_terms = lookup_join(
            profiles.select("terms", "profile"), predictions, ["profile"]
        )
        predicted = F.coalesce("likeliest", F.lit(self.commonest)).alias(
            "predicted_category"
        )
        return lookup_join(with_terms, by_terms, ["terms"]).select(
            *products.columns, predicted
        )

    def _likeliest(self, profiles: DataFrame) -> DataFrame:
        """Return each profile's highest-scoring category; ties go to the name that sorts last.

        The first pass scores the category with the highest base score and the categories of the
        most selective terms. The second pass scores the categories of every remaining term whose
        score upper bound is at least the best score so far.
        """
        profiles = materialize(self._with_favourite(profiles), "favourites")
        num_selective = F.size(
            F.filter(
                "known", lambda term: term["breadth"] <= MAX_SELECTIVE_TERM_CATEGORIES
            )
        )
        num_initial_terms = F.greatest(num_selective, F.lit(1))
        term_candidates = self._categories_of(
            profiles, F.slice("known", 1, num_initial_terms)
        )
        base_candidates = profiles.select("profile", "known.term", "favourite")
        first_pass = profiles.join(
            self._best(term_candidates.union(base_candidates)), "profile"
        )

        def can_reach_best_score(_: Column, index: Column) -> Column:
            return (index >= num_initial_terms) & (
                _score_upper_bound(index) >= F.col("score")
            )

        first_pass = first_pass.withColumn(
            "open", F.filter("known", can_reach_best_score)
        )
        first_pass = materialize(first_pass, "leaders")
        second_pass = self._best(self._categories_of(first_pass, F.col("open")))
        candidates = first_pass.select(second_pass.columns).union(second_pass)
        best = last_per_key(candidates, ["profile"], ["score"])
        return best.select("profile", F.col("category").alias("likeliest"))

    def _with_favourite(self, profiles: DataFrame) -> DataFrame:
        """Add the highest base score (``top_base``) and its category (``favourite``).

        This category can score highest overall without sharing any term with the profile.
        """
        with_size = profiles.withColumn("size", F.size("known"))
        pairs = with_size.select("size").distinct().crossJoin(self.categories)
        base_scores = pairs.select(
            "size",
            _base_score(F.col("size")).alias("top_base"),
            F.col("category").alias("favourite"),
        )
        return lookup_join(
            with_size, last_per_key(base_scores, ["size"], ["top_base"]), ["size"]
        )

    def _categories_of(self, profiles: DataFrame, seed_terms: Column) -> DataFrame:
        """Pair each ``profile`` and its ``terms`` with every ``category`` of its ``seed_terms``."""
        exploded = profiles.select(
            "profile",
            F.col("known.term").alias("terms"),
            F.explode(seed_terms["term"]).alias("term"),
        )
        return balanced_join(exploded, self.weights, ["term"]).select(
            "profile", "terms", "category"
        )

    def _best(self, candidates: DataFrame) -> DataFrame:
        """Return each profile's best candidate ``category`` and its ``score`` over all terms."""
        candidates = materialize(candidates.distinct(), "candidates")
        base_score = _base_score(F.size("terms")).alias("base")
        candidate_terms = lookup_join(candidates, self.categories, ["category"]).select(
            "profile", "category", base_score, F.explode("terms").alias("term")
        )
        score = F.max("base") + F.zeroifnull(F.sum("weight"))
        weighted_terms = lookup_join(
            candidate_terms, self.weights, ["term", "category"]
        )
        scores = weighted_terms.groupBy("profile", "category").agg(score.alias("score"))
        return last_per_key(scores, ["profile"], ["score"])


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category, to impute those missing from the shop's data."""
    products = load(spark, data_dir, "raw_products").withColumns(
        {
            "category": empty_to_null(F.col("category")),
            "held_out": held_out_by_number("id"),
        }
    )
    scored = CategoryModel.fit(products.filter(is_training_row("category"))).predict(
        products
    )
    return scored.select("id", "name", "category", "held_out", "predicted_category")


def _base_score(num_terms: Column) -> Column:
    """Return a category's score for ``num_terms`` terms, before adding observed term weights."""
    return F.col("prior") + num_terms * F.col("unseen")


def _score_upper_bound(num_skipped: Column) -> Column:
    """Bound the score of a category that lacks a profile's first ``num_skipped`` known terms."""
    max_weights = F.slice("known.peak", num_skipped + 1, F.size("known"))
    sum_type = "decimal(18, 6)"
    max_gain = F.aggregate(
        max_weights, F.lit(0).cast(sum_type), lambda acc, x: (acc + x).cast(sum_type)
    )
    return F.col("top_base") + max_gain


def _extract_terms() -> Column:
    """Extract name tokens, package types, and a term combining the price band and first type."""
    words = F.regexp_extract_all(F.lower("name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    types = F.transform(
        "packages.typeName", lambda name: F.concat(F.lit("type "), name)
    )
    price_band = F.when(is_positive(F.col("price")), F.floor(F.log2("price")))
    price_term = F.concat_ws(
        " ", F.lit("price"), price_band, F.get("packages.typeName", 0)
    )
    term_arrays = [
        F.coalesce(terms, F.array()) for terms in (words, types, F.array(price_term))
    ]
    return F.sort_array(F.array_distinct(F.array_compact(F.concat(*term_arrays))))
