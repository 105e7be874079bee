"""A five-class naive Bayes model that predicts the star level from the terms present in a comment."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.functions import text
from starshelf.operators.lookups import join_terms
from starshelf.operators.partitioning import repartition_if_small
from starshelf.scratch import materialize

# Pseudo-count added to every term, distributed according to the class prior, which down-weights rare terms.
SHRINKAGE = 10
# Terms must pass the G-test against the prior at the 5% level, for four degrees of freedom.
MIN_G_STATISTIC = 9.49
# Log weights are stored as scaled integers, so identical bodies get identical scores regardless of summation order.
WEIGHT_SCALE = 1e6


@dataclass(frozen=True)
class StarModel:
    """The star levels seen in training, their priors (``shares``), and the selected terms: ``term, uses, weights`` by level."""

    terms: DataFrame
    levels: list[int]
    shares: list[float]


def _explode_distinct_terms(comments: DataFrame) -> DataFrame:
    return comments.withColumn(
        "term", F.explode_outer(F.array_distinct(text.terms(F.col("body"))))
    ).drop("body")


def fit(training: DataFrame) -> StarModel:
    """Train the model on ``doc_id, level, body`` rows."""
    class_counts = dict(sorted(training.groupBy("level").count().collect()))
    priors = {
        level: count / sum(class_counts.values())
        for level, count in class_counts.items()
    }
    term_counts = (
        _explode_distinct_terms(repartition_if_small(training, "doc_id"))
        .dropna(subset="term")
        .groupBy("term")
        .agg(
            F.count("*").alias("n"),
            *(
                F.count_if(F.col("level") == level).alias(f"n{level}")
                for level in priors
            ),
        )
    )

    def g_contribution(level: int) -> Column:
        observed = F.col(f"n{level}")
        return F.zeroifnull(
            2 * observed * F.log(observed / (F.col("n") * priors[level]))
        )

    def log_weight(level: int) -> Column:
        lift = (F.col(f"n{level}") / priors[level] + SHRINKAGE) / (
            F.col("n") + SHRINKAGE
        )
        return F.rint(F.log(lift) * WEIGHT_SCALE)

    significant_terms = term_counts.filter(
        sum(map(g_contribution, priors), F.lit(0.0)) >= MIN_G_STATISTIC
    )
    weights = F.array(*map(log_weight, priors)).cast("array<bigint>")
    terms = significant_terms.select(
        "term", F.col("n").alias("uses"), weights.alias("weights")
    )
    return StarModel(materialize(terms), list(priors), list(priors.values()))


def predict(comments: DataFrame, model: StarModel) -> DataFrame:
    """Replace each comment's body with its most likely star level as ``rating``. An untrained model returns no rows."""
    passthrough_columns = [column for column in comments.columns if column != "body"]
    if not model.levels:
        return comments.select(*passthrough_columns, F.lit(0).alias("rating")).limit(0)
    comment_terms = _explode_distinct_terms(repartition_if_small(comments, "doc_id"))
    weighted_terms = join_terms(comment_terms, model.terms)
    class_scores = [
        F.struct(
            (
                F.zeroifnull(F.sum(F.col("weights")[index]))
                + round(math.log(prior) * WEIGHT_SCALE)
            ).alias("score"),
            F.lit(level).alias("level"),
        )
        for index, (level, prior) in enumerate(zip(model.levels, model.shares))
    ]
    return weighted_terms.groupBy(*passthrough_columns).agg(
        F.array_max(F.array(*class_scores))["level"].alias("rating")
    )
