"""Streaming jobs that process incoming ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.operators import least_squares, model_quality, naive_bayes, ratings
from starshelf.operators.factor_model import predict
from starshelf.operators.lookups import join_costly, join_lookup
from starshelf.operators.partitioning import fits_broadcast
from starshelf.operators.ranking import top_per_group
from starshelf.scratch import materialize
from starshelf.sources import line_formats
from starshelf.sources.growing_tables import (
    AggregatingTable,
    UpsertTable,
    sum_aggregates,
)
from starshelf.sources.line_formats import UNRATED, accepted
from starshelf.streaming.runner import StreamJob, deduplicate_stream


def _read_deduplicated_ratings(job: StreamJob, *columns: str) -> DataFrame:
    """Stream the stored ratings with no nulls in the given columns, deduplicated by ``rating_id``."""
    return deduplicate_stream(
        job.source("book_ratings").select("rating_id", *columns).dropna(), "rating_id"
    )


def stream_ingest_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain the latest rating (highest ``line_id``) per user and book from incoming rating lines."""
    job = StreamJob("ingest_ratings", spark, data_dir, output_dir, follow)
    current_ratings = AggregatingTable(
        job.folder("current_ratings"),
        "user_no STRING, item_id BIGINT, rating INT, line_id BIGINT, n_lines BIGINT",
        key=ratings.PAIR_COLUMNS,
        merge=[
            F.max_by("rating", "line_id").alias("rating"),
            F.max("line_id").alias("line_id"),
            *sum_aggregates("n_lines"),
        ],
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        valid_lines = job.quarantine(
            "rating_lines", line_formats.parse_ratings(lines), batch_id
        )
        current_ratings.add(valid_lines.withColumn("n_lines", F.lit(1)), batch_id)

    job.run_on_lines(["rating_lines"], process_batch)
    return current_ratings.read()


def stream_augment_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Merge the rating and comment streams into one training rating per user and book.

    Explicit ratings take precedence over ratings derived from comments.
    """
    job = StreamJob("augment_ratings", spark, data_dir, output_dir, follow)
    model = job.inputs.sentiment_model(model_dir)
    precedence = F.struct(F.col("origin") == "explicit", "source_id")
    training_ratings = AggregatingTable(
        job.folder("training_ratings"),
        "user_no STRING, item_id BIGINT, rating INT, origin STRING, source_id BIGINT",
        key=ratings.PAIR_COLUMNS,
        merge=[
            F.max_by(column, precedence).alias(column)
            for column in ("rating", "origin", "source_id")
        ],
    )

    def process_batch(
        rating_lines: DataFrame, comment_lines: DataFrame, batch_id: int
    ) -> None:
        explicit_ratings = accepted(line_formats.parse_ratings(rating_lines))
        comments = accepted(line_formats.parse_comments(comment_lines, UNRATED))
        derived_ratings = naive_bayes.score_sentiment(
            comments.select("doc_id", *ratings.PAIR_COLUMNS, "body"), model
        )
        training_ratings.add(
            ratings.union_with_origin(explicit_ratings, derived_ratings), batch_id
        )

    job.run_on_lines(["rating_lines", "comment_lines"], process_batch)
    return training_ratings.read()


def stream_daily_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Monitor the saved model's daily coverage and mean squared error to detect when it needs retraining."""
    job = StreamJob("daily_error", spark, data_dir, output_dir, follow)
    model = job.inputs.factor_model(model_dir)
    daily_metrics = AggregatingTable(
        job.folder("days"),
        "rated_on DATE, n_ratings BIGINT, n_scored BIGINT, squared_error DOUBLE",
        key=["rated_on"],
        merge=sum_aggregates("n_ratings", "n_scored", "squared_error"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metrics = predict(batch_df, model, keep_unknown=True).select(
            F.to_date("rated_at").alias("rated_on"),
            F.lit(1).alias("n_ratings"),
            F.isnotnull("prediction").cast("int").alias("n_scored"),
            F.pow(model_quality.prediction_error(), 2).alias("squared_error"),
        )
        daily_metrics.add(metrics, batch_id)

    job.run_with_state(
        _read_deduplicated_ratings(job, *ratings.RATING_COLUMNS, "rated_at"),
        process_batch,
    )
    return (
        daily_metrics.read()
        .withColumn("mse", F.try_divide("squared_error", "n_scored"))
        .drop("squared_error")
    )


def stream_trending_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
    days: int = 7,
    top: int = 10,
) -> DataFrame:
    """Maintain daily rating counts per book and rank the most-rated books in a trailing window for each date."""
    job = StreamJob("trending_items", spark, data_dir, output_dir, follow)
    daily_counts = AggregatingTable(
        job.folder("daily_counts"),
        "rated_on DATE, item_id BIGINT, n_ratings BIGINT, rating BIGINT",
        key=["rated_on", "item_id"],
        merge=sum_aggregates("n_ratings", "rating"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_counts.add(
            batch_df.withColumns(
                {"rated_on": F.to_date("rated_at"), "n_ratings": F.lit(1)}
            ),
            batch_id,
        )

    job.run_with_state(
        _read_deduplicated_ratings(job, *ratings.RATING_COLUMNS, "rated_at"),
        process_batch,
    )
    exploded_counts = daily_counts.read().withColumn(
        "age", F.explode(F.lit(list(range(days))))
    )
    window_stats = exploded_counts.groupBy(
        F.date_add("rated_on", "age").alias("chart_date"), "item_id"
    ).agg(
        F.sum("n_ratings").alias("n_ratings"),
        (F.sum("rating") / F.sum("n_ratings")).alias("mean_rating"),
    )
    top_items = top_per_group(
        window_stats, ["chart_date"], [F.desc("n_ratings"), "item_id"], top
    )
    return top_items.select("chart_date", "rank", "item_id", "n_ratings", "mean_rating")


def _join_features_by_user(
    new_ratings: DataFrame, item_features: DataFrame
) -> DataFrame:
    """Join ratings to their item ``features`` and partition by user. Spark may still split oversized partitions.

    Each task shuffles a full partial aggregate for every user it sees, which is as large as dozens of ratings.
    It is therefore cheaper to co-locate each user's ratings first, if possible before the vectors are joined.
    """
    rating_rows = new_ratings.select(*ratings.RATING_COLUMNS)
    if item_features.dropna(subset="item_id").isEmpty():
        # Spark would optimize away a join with an empty side, but the batch must be computed to commit streaming state.
        rating_rows = materialize(rating_rows)
    if fits_broadcast(item_features):
        observations = join_lookup(
            rating_rows.hint("rebalance", "user_no"), item_features, "item_id"
        )
    else:
        observations = (
            join_costly(rating_rows, item_features, "item_id")
            .drop("item_id")
            .hint("rebalance", "user_no")
        )
    return observations.select("user_no", "rating", "features")


def stream_user_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update user vectors from incoming ratings, holding the item vectors fixed.

    The state per user is their normal equations, whose size doesn't grow with the number of ratings. Item vectors
    are joined in a separate upstream step, so that a book that becomes a hot key is detected in the same batch.
    """
    job = StreamJob("user_vectors", spark, data_dir, output_dir, follow)
    item_vectors, settings = job.inputs.item_vectors(model_dir)
    user_vectors = UpsertTable(
        job.folder("vectors"),
        "user_no STRING, n_ratings BIGINT, features ARRAY<DOUBLE>",
        key=["user_no"],
    )
    rating_stream = (
        job.source("book_ratings").select("rating_id", *ratings.RATING_COLUMNS).dropna()
    )
    item_features = item_vectors.select("item_id", "features")
    new_ratings = deduplicate_stream(rating_stream, "rating_id")
    observations = job.relay(
        "observations",
        new_ratings,
        lambda batch_df: _join_features_by_user(batch_df, item_features),
    )
    equations = least_squares.build_normal_equations(
        observations.withColumn("n", F.lit(1)), "user_no", settings
    )

    def process_batch(updated_equations: DataFrame, batch_id: int) -> None:
        user_vectors.add(
            least_squares.solve_normal_equations(updated_equations, settings), batch_id
        )

    job.run_with_state(equations, process_batch, "update")
    return user_vectors.read()
