"""Jobs that evaluate model variants on a time-based train/test split."""

from dataclasses import replace
from decimal import Decimal
from itertools import product

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starshelf.operators import als, model_quality, ratings
from starshelf.operators.factor_model import ALSSettings, predict
from starshelf.operators.lookups import Lookup, join_lookup, sample_for_skew_detection
from starshelf.operators.ratings import SPLIT_TIME
from starshelf.plans import conversion
from starshelf.scratch import materialize
from starshelf.session import local_frame, run_concurrently
from starshelf.sources import models
from starshelf.sources.inputs import Inputs
from starshelf.sources.outputs import Outputs

GRID_SCHEMA = (
    "n_factors INT, reg DECIMAL(3, 2), n_train BIGINT, n_test BIGINT, "
    "baseline_mse DOUBLE, train_mse DOUBLE, test_mse DOUBLE, is_best BOOLEAN"
)
LIFT_SCHEMA = "variant STRING, n_explicit BIGINT, n_derived BIGINT, n_test BIGINT, test_mse DOUBLE"


def _split_train_test(inputs: Inputs, split_time: str) -> DataFrame:
    """Deduplicate the stored ratings and flag those at or after ``split_time`` with ``is_test``."""
    deduplicated = ratings.deduplicate_ratings(inputs.table("book_ratings"), "rated_at")
    return materialize(
        deduplicated.withColumn(
            "is_test", ratings.is_at_or_after("rated_at", split_time)
        ).drop("rated_at")
    )


def _compute_split_errors(predicted: DataFrame) -> Row:
    """Compute train and test MSE, plus the test MSE of a baseline that predicts the mean training rating."""
    is_training = ~F.col("is_test")
    is_scored_test = F.col("is_test") & F.isnotnull("prediction")
    test_rating = F.when(is_scored_test, F.col("rating"))
    mean_diff = F.avg(test_rating) - F.avg(F.when(is_training, F.col("rating")))
    return predicted.agg(
        F.count_if(is_training).alias("n_train"),
        F.count_if(is_scored_test).alias("n_test"),
        (F.var_pop(test_rating) + F.pow(mean_diff, 2)).alias("baseline_mse"),
        model_quality.mse(is_training).alias("train_mse"),
        model_quality.mse(is_scored_test).alias("test_mse"),
    ).first()


def als_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_time: str = SPLIT_TIME,
    settings: ALSSettings = ALSSettings(),
) -> DataFrame:
    """Fit ALS on ratings before ``split_time``, report train and test error, and return the holdout predictions."""
    split_ratings = _split_train_test(Inputs(spark, data_dir), split_time)
    model = als.fit(split_ratings.filter(~F.col("is_test")), settings)
    errors = _compute_split_errors(predict(split_ratings, model, keep_unknown=True))
    Outputs(spark, output_dir).report("als_holdout", **errors.asDict())
    test_predictions = predict(
        split_ratings.filter("is_test"), model, keep_unknown=True
    )
    return test_predictions.select(
        "rating_id", "rating", F.isnotnull("prediction").alias("known"), "prediction"
    )


def als_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_time: str = SPLIT_TIME,
    ranks: tuple[int, ...] = (5, 10, 20),
    regs: tuple[float, ...] = (0.03, 0.1, 0.3),
    settings: ALSSettings = ALSSettings(),
) -> DataFrame:
    """Grid search over rank and regularisation, and save the model with the lowest test MSE.

    Ties are broken by lower rank, then by stronger regularisation.
    """
    split_ratings = _split_train_test(Inputs(spark, data_dir), split_time).drop(
        "rating_id"
    )
    param_grid = [
        replace(settings, rank=rank, reg=reg) for rank, reg in product(ranks, regs)
    ]
    with als.Trainer(split_ratings.filter(~F.col("is_test"))) as trainer:
        fitted_models = run_concurrently(spark, trainer.fit, param_grid)
    with Lookup(split_ratings, "user_no") as user_lookup:
        predictions = [
            predict(split_ratings, model, keep_unknown=True, by_user=user_lookup)
            for model in fitted_models
        ]
        trials = list(
            zip(
                fitted_models,
                run_concurrently(spark, _compute_split_errors, predictions),
            )
        )
    models_by_sort_key = {
        (errors["test_mse"], model.settings.rank, -model.settings.reg): model
        for model, errors in trials
        if errors["n_test"]
    }
    best_model = (
        models_by_sort_key[min(models_by_sort_key)] if models_by_sort_key else None
    )
    if best_model:
        models.save_factor_model(best_model, Outputs(spark, output_dir).folder("model"))
    result_rows = [
        (
            model.settings.rank,
            Decimal(f"{model.settings.reg:.2f}"),
            *errors,
            model is best_model,
        )
        for model, errors in trials
    ]
    return local_frame(spark, result_rows, GRID_SCHEMA)


def augmentation_lift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_time: str = SPLIT_TIME,
    settings: ALSSettings = ALSSettings(),
) -> DataFrame:
    """Compare test MSE with and without ratings derived from training-period comments, for each derivation method.

    All variants share one test set: holdout ratings whose user and item both appear in the explicit training ratings.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    split_ratings = _split_train_test(inputs, split_time)
    explicit_ratings = split_ratings.filter(~F.col("is_test")).select(
        *ratings.RATING_COLUMNS
    )
    n_explicit, test_ratings = explicit_ratings.count(), split_ratings.filter(
        "is_test"
    ).drop("is_test")
    for join_key in ratings.PAIR_COLUMNS:
        test_ratings = join_lookup(
            test_ratings,
            explicit_ratings.select(join_key).distinct(),
            join_key,
            "left_semi",
            sample_for_skew_detection(split_ratings.filter("is_test")),
        )
    test_ratings = materialize(test_ratings)
    comments = conversion.rate_stored_comments_with_both_models(inputs).dropna(
        subset=[*ratings.PAIR_COLUMNS, "posted_at"]
    )
    train_comments = comments.filter(~ratings.is_at_or_after("posted_at", split_time))
    derived_ratings = materialize(
        ratings.exclude_pairs(train_comments, explicit_ratings)
    )

    def evaluate_variant(variant: str) -> tuple:
        train_ratings = explicit_ratings
        if variant != "explicit":
            train_ratings = explicit_ratings.union(
                derived_ratings.select(
                    *ratings.PAIR_COLUMNS, f"{variant}_rating"
                ).dropna()
            )
        predictions = outputs.replace(
            f"test_predictions/{variant}",
            predict(test_ratings, als.fit(train_ratings, settings)),
        )
        n_test, test_mse = predictions.agg(F.count("*"), model_quality.mse()).first()
        return variant, n_explicit, train_ratings.count() - n_explicit, n_test, test_mse

    result_rows = run_concurrently(
        spark, evaluate_variant, ("explicit", "nb", "sentiment")
    )
    return local_frame(spark, result_rows, LIFT_SCHEMA)
