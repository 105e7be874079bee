"""Measuring a factor model's predictions and lists against real ratings."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.functions.numeric import constant_array, count_sum, power_of_ten_floor
from starshelf.operators import ratings, top_lists
from starshelf.operators.factor_model import FactorModel, predict
from starshelf.operators.lookups import join_lists, join_lookup, key_sample
from starshelf.operators.top_lists import NUMBER_BYTES
from starshelf.scratch import materialize

# An approximate percentile is off by at most one part in this many of the rows.
PERCENTILE_ACCURACY = 2000
FRONT_PAGE = 10


def error() -> Column:
    return F.col("rating") - F.col("prediction")


def mse(where: Column | None = None) -> Column:
    """Aggregate the mean squared error over the rows that have a prediction; null if there are none."""
    squared = F.pow(error(), 2)
    return F.avg(squared if where is None else F.when(where, squared))


def pair_predictions(rows: DataFrame, model: FactorModel) -> DataFrame:
    """Score each pair once: ``user_no, item_id, n_ratings, user_id, prediction``."""
    return predict(
        rows.groupBy(*ratings.PAIR).agg(F.count("*").alias("n_ratings")), model
    )


def beside_predictions(rows: DataFrame, predictions: DataFrame) -> DataFrame:
    """Each rating of a scored pair with the columns of :func:`pair_predictions`."""
    return join_lookup(rows, predictions, ratings.PAIR)


def error_summary(scored: DataFrame, n_ratings: int, n_pairs: int) -> DataFrame:
    """One row of figures for the output of :func:`beside_predictions`.

    ``mse_pair_weighted`` is what results if pairs are scored once per rating and joined back, so
    that a pair rated ``k`` times weighs ``k * k``.
    """
    return scored.agg(
        F.lit(n_ratings).cast("bigint").alias("n_ratings"),
        F.count("*").alias("n_scored"),
        F.lit(n_pairs).cast("bigint").alias("n_pairs"),
        mse().alias("mse"),
        (
            F.sum(scored["n_ratings"] * F.pow(error(), 2)) / F.sum(scored["n_ratings"])
        ).alias("mse_pair_weighted"),
    )


def error_by_activity(rows: DataFrame, model: FactorModel) -> DataFrame:
    """Coverage and error by the orders of magnitude of the user's and the book's numbers of ratings."""
    tallied = materialize(ratings.tally(rows))
    banded = predict(tallied, model, keep_unknown=True)
    for key, band in zip(ratings.PAIR, ("user_band", "item_band")):
        bands = materialize(
            tallied.groupBy(key).agg(power_of_ten_floor(F.sum("n")).alias(band))
        )
        banded = join_lookup(banded, bands, key, sample=key_sample(tallied))
    n_scored = count_sum(F.when(F.isnotnull("prediction"), F.col("n")))
    return banded.groupBy("user_band", "item_band").agg(
        F.sum("n").alias("n_ratings"),
        n_scored.alias("n_scored"),
        F.try_divide(F.sum(F.col("n") * error()), n_scored).alias("mean_error"),
        F.try_divide(F.sum(F.col("n") * F.pow(error(), 2)), n_scored).alias("mse"),
    )


def error_percentiles(scored: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Percentiles of the absolute error per rating value, from mergeable summaries instead of a sort."""
    estimates = F.percentile_approx(
        F.abs(error()), [pct / 100 for pct in percents], PERCENTILE_ACCURACY
    )
    per_rating = scored.groupBy("rating").agg(
        F.count("*").alias("n"), estimates.alias("abs_error")
    )
    unfolded = per_rating.select(
        "rating",
        "n",
        F.inline(F.arrays_zip(F.lit(list(percents)).alias("pct"), "abs_error")),
    )
    return unfolded.select("rating", "pct", "n", "abs_error")


def ranking_metrics(
    relevant: DataFrame, model: FactorModel, cutoffs: Sequence[int]
) -> DataFrame:
    """Mean precision, recall, NDCG and hit rate of the model's lists against distinct relevant pairs."""
    wanted = materialize(relevant)
    lists = top_lists.item_lists(
        model, max(cutoffs), users=top_lists.users_among(model, wanted)
    )
    ranked = join_lists(
        wanted,
        materialize(lists.drop("scores")),
        "user_no",
        max(cutoffs) * NUMBER_BYTES,
    ).select(
        "user_no",
        F.nullifzero(F.array_position("item_ids", F.col("item_id"))).alias("rank"),
    )
    gain = 1 / F.log2(F.col("rank") + 1)
    per_user = ranked.groupBy("user_no").agg(
        F.count("*").alias("n_relevant"),
        *(F.count_if(F.col("rank") <= k).alias(f"hits{k}") for k in cutoffs),
        *(F.sum(F.when(F.col("rank") <= k, gain)).alias(f"gain{k}") for k in cutoffs),
    )
    ideal_gains = constant_array(
        accumulate(1 / math.log2(rank + 1) for rank in range(1, max(cutoffs) + 1)),
        "double",
    )

    def figures(k: int) -> Column:
        n_hits = F.zeroifnull(f"hits{k}")
        ideal_gain = F.element_at(
            ideal_gains, F.least("n_relevant", F.lit(k)).cast("int")
        )
        return F.struct(
            F.lit(k).alias("k"),
            F.count("*").alias("n_users"),
            F.avg(n_hits / k).alias("mean_precision"),
            F.avg(n_hits / F.col("n_relevant")).alias("mean_recall"),
            F.avg(F.zeroifnull(f"gain{k}") / ideal_gain).alias("mean_ndcg"),
            F.avg((n_hits > 0).cast("int")).alias("hit_rate"),
        )

    return per_user.agg(F.array(*map(figures, cutoffs)).alias("cutoffs")).select(
        F.inline("cutoffs")
    )


def exposure(model: FactorModel, rows: DataFrame, length: int) -> DataFrame:
    """How often and how high each of the model's books is listed, beside its number of readers."""
    listings = (
        top_lists.item_rows(top_lists.item_lists(model, length))
        .groupBy("item_id")
        .agg(
            F.count("*").alias("n_lists"),
            F.count_if(F.col("rank") <= FRONT_PAGE).alias("n_top10"),
            F.avg("rank").alias("mean_rank"),
        )
    )
    readers = (
        ratings.distinct_pairs(ratings.complete(rows))
        .groupBy("item_id")
        .agg(F.count("*").alias("n_readers"))
    )
    books = (
        model.items.select("item_id")
        .join(listings, "item_id", "left")
        .join(readers, "item_id", "left")
    )
    return books.fillna(0, ["n_lists", "n_top10", "n_readers"])
