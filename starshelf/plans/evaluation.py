"""Jobs that predict ratings with the saved model and evaluate its quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.operators import model_quality, ratings
from starshelf.operators.factor_model import predict
from starshelf.operators.ratings import SPLIT_TIME
from starshelf.operators.top_lists import LIST_LENGTH
from starshelf.sources.inputs import Inputs
from starshelf.sources.line_formats import accepted
from starshelf.sources.outputs import Outputs


def candidate_pairs(
    spark: SparkSession, data_dir: str, distinct: bool = True
) -> DataFrame:
    """Return the user-item pairs from valid rating lines, deduplicated unless ``distinct`` is False."""
    valid_lines = accepted(Inputs(spark, data_dir).rating_lines())
    return (
        ratings.distinct_pairs(valid_lines)
        if distinct
        else valid_lines.select(*ratings.PAIR_COLUMNS)
    )


def als_predict(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict a rating for each candidate pair whose user and item are both in the saved model."""
    return predict(
        candidate_pairs(spark, data_dir),
        Inputs(spark, data_dir).factor_model(model_dir),
    )


def write_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Overwrite the ``predictions`` table with predictions for the candidate pairs."""
    return Outputs(spark, output_dir).replace(
        "predictions", als_predict(spark, data_dir, model_dir)
    )


def join_ratings_predictions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Join deduplicated stored ratings to their predictions, dropping those the saved model cannot score."""
    inputs = Inputs(spark, data_dir)
    scored = predict(
        ratings.deduplicate_ratings(inputs.table("book_ratings")),
        inputs.factor_model(model_dir),
    )
    return scored.select(
        "rating_id", "user_no", "user_id", "item_id", "rating", "prediction"
    )


def write_rating_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Overwrite the ``rating_predictions`` table with the stored ratings and their predictions."""
    scored = join_ratings_predictions(spark, data_dir, model_dir)
    return Outputs(spark, output_dir).replace("rating_predictions", scored)


def mean_squared_error(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the saved model's mean squared error on the stored ratings that it can score."""
    scored = join_ratings_predictions(spark, data_dir, model_dir)
    return scored.agg(F.count("*").alias("n_scored"), model_quality.mse().alias("mse"))


def evaluate_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Score rating lines with the saved model, write per-pair and per-line predictions, and return error metrics."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    valid_lines = outputs.quarantine(
        "rating_lines", inputs.rating_lines(), strict
    ).select("line_id", *ratings.RATING_COLUMNS)
    scored_pairs = outputs.replace(
        "evaluation/pairs",
        model_quality.predict_pairs(valid_lines, inputs.factor_model(model_dir)),
    )
    scored_lines = outputs.replace(
        "evaluation/ratings", model_quality.join_predictions(valid_lines, scored_pairs)
    )
    return model_quality.summarize_errors(
        scored_lines, valid_lines.count(), scored_pairs.count()
    )


def error_by_activity(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Break down the saved model's prediction error by user activity and item popularity."""
    inputs = Inputs(spark, data_dir)
    return model_quality.error_by_activity(
        inputs.table("book_ratings"), inputs.factor_model(model_dir)
    )


def approx_error_quantiles(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    percents: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute approximate percentiles of the saved model's absolute error for each rating value."""
    return model_quality.error_percentiles(
        join_ratings_predictions(spark, data_dir, model_dir), percents
    )


def ranking_metrics(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    split_time: str = SPLIT_TIME,
    cutoffs: Sequence[int] = (10, 100, LIST_LENGTH),
) -> DataFrame:
    """Compute the saved model's top-k metrics, treating five-star ratings at or after ``split_time`` as relevant."""
    inputs = Inputs(spark, data_dir)
    test_ratings = inputs.table("book_ratings").filter(
        ratings.is_at_or_after("rated_at", split_time)
    )
    return model_quality.ranking_metrics(
        ratings.loved_pairs(test_ratings), inputs.factor_model(model_dir), cutoffs
    )


def item_exposure(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Compare each item's recommendation count with its reader count to identify under- and overexposed items."""
    inputs = Inputs(spark, data_dir)
    return model_quality.compute_item_exposure(
        inputs.factor_model(model_dir), inputs.table("book_ratings"), length
    )
