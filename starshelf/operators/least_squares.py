"""The ALS least-squares step: fit the user or item factors while the other side stays fixed.

Each factor vector is solved from its normal equations, which are sums over its ratings. Spark
partially aggregates those sums before the shuffle, so a user's ratings are never collected in one
task, even if that user has a third of all ratings. Input ratings are pre-aggregated counts with
the columns ``user_no, item_id, rating, n``.
"""

from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.functions.numeric import dot_product
from starshelf.operators.factor_model import ALSSettings
from starshelf.operators.lookups import Lookup
from starshelf.operators.vector_kernels import from_matrix, to_matrix
from starshelf.scratch import materialize


def _gram_sums(weight: str, rank: int) -> Column:
    """Aggregate the upper triangle of the weighted Gram matrix of the fixed factors."""
    sum_exprs = (
        f"sum(double({weight}) * features[{i}] * features[{j}])"
        for i, j in zip(*np.triu_indices(rank))
    )
    return F.expr(f"array({', '.join(sum_exprs)})")


def _moment_sums(target: str, rank: int) -> Column:
    sum_exprs = (f"sum({target} * features[{i}])" for i in range(rank))
    return F.expr(f"array({', '.join(sum_exprs)})")


def _solution_column(settings: ALSSettings, global_gram: list[float] | None) -> Column:
    rank, reg = settings.rank, settings.reg

    @F.arrow_udf("array<double>")
    def solve(gram: pa.Array, moments: pa.Array, n_ratings: pa.Array) -> pa.Array:
        rows, columns = np.triu_indices(rank)
        lhs = np.empty((len(gram), rank, rank))
        lhs[:, rows, columns] = lhs[:, columns, rows] = to_matrix(
            gram, len(rows)
        ) + np.array(global_gram or 0)
        lhs += reg * n_ratings.to_numpy()[:, None, None] * np.eye(rank)
        return from_matrix(
            np.linalg.solve(lhs, to_matrix(moments, rank)[..., None])[..., 0]
        )

    return solve("gram", "moments", "n_ratings")


def build_normal_equations(
    observations: DataFrame, key: str, settings: ALSSettings
) -> DataFrame:
    """Aggregate each key's normal equations from rating counts joined to the fixed side's ``features``.

    Supports streaming DataFrames. For an implicit model, ``rating`` is the additional confidence in
    an observed interaction over an unobserved one.
    """
    weight, target = (
        ("n * rating", "n * (1 + double(rating))")
        if settings.implicit
        else ("n", "n * double(rating)")
    )
    return observations.groupBy(key).agg(
        F.sum("n").alias("n_ratings"),
        _gram_sums(weight, settings.rank).alias("gram"),
        _moment_sums(target, settings.rank).alias("moments"),
        F.sum(F.col("n") * F.pow("rating", 2)).alias("rating_squares"),
    )


def solve_normal_equations(
    equations: DataFrame, settings: ALSSettings, global_gram: list[float] | None = None
) -> DataFrame:
    """Replace the aggregated sums with the fitted ``features`` and their ``squared_error`` on explicit ratings."""
    penalty = (
        settings.reg
        * F.col("n_ratings")
        * dot_product("features", "features", settings.rank)
    )
    squared_error = (
        F.col("rating_squares")
        - dot_product("moments", "features", settings.rank)
        - penalty
    )
    solved = equations.withColumn("features", _solution_column(settings, global_gram))
    return solved.withColumn("squared_error", squared_error).drop(
        "gram", "moments", "rating_squares"
    )


class SideFitter:
    """Fits user or item factors to rating counts. A ``with`` block caches the shuffled ratings across iterations."""

    def __init__(self, rating_counts: DataFrame, settings: ALSSettings):
        self._settings = settings
        self._lookups = {
            key: Lookup(rating_counts, key) for key in ("user_no", "item_id")
        }
        self._kept = ExitStack()

    def __enter__(self) -> "SideFitter":
        for lookup in self._lookups.values():
            self._kept.enter_context(lookup)
        return self

    def __exit__(self, *_) -> None:
        self._kept.close()

    def fit_users(self, item_factors: DataFrame) -> DataFrame:
        """Return ``user_no, n_ratings, features, squared_error``, fitted to the ratings of items that have factors."""
        return self._fit("user_no", item_factors, "item_id")

    def fit_items(self, user_factors: DataFrame) -> DataFrame:
        """Return ``item_id, n_ratings, features, squared_error``, fitted to the ratings of users who have factors."""
        return self._fit("item_id", user_factors, "user_no")

    def _fit(self, key: str, fixed_factors: DataFrame, fixed_key: str) -> DataFrame:
        settings = self._settings
        observations = self._lookups[fixed_key].join(
            fixed_factors.select(fixed_key, "features")
        )
        global_gram = (
            fixed_factors.agg(_gram_sums("1", settings.rank)).first()[0]
            if settings.implicit
            else None
        )
        return materialize(
            solve_normal_equations(
                build_normal_equations(observations, key, settings),
                settings,
                global_gram,
            )
        )


def compute_training_mse(last_fitted_factors: DataFrame) -> float | None:
    """Return the training MSE from the most recently fitted side, avoiding another pass over the ratings."""
    return last_fitted_factors.agg(
        F.try_divide(F.sum("squared_error"), F.sum("n_ratings"))
    ).first()[0]
