"""Streaming jobs that process incoming comments."""

import math
from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starshelf.operators import keywords, naive_bayes, ratings
from starshelf.operators.lookups import join_lookup
from starshelf.operators.nearest_in_time import RATINGS_PER_TASK, with_nearest_rating
from starshelf.operators.partitioning import fits_broadcast, with_skew_join
from starshelf.scratch import materialize
from starshelf.sources import line_formats, models
from starshelf.sources.growing_tables import (
    AppendTable,
    AggregatingTable,
    UpsertTable,
    sum_aggregates,
)
from starshelf.sources.line_formats import RATED, UNRATED, accepted
from starshelf.streaming.runner import StreamJob

PAIR_PERIOD_KEY = [*ratings.PAIR_COLUMNS, "period"]


def _load_or_fit_term_weights(job: StreamJob) -> keywords.TermWeights:
    """Fit term weights on the stored comments on the job's first run, and reuse them across restarts."""
    folder = job.folder("term_weights")
    if folder.latest() is None:
        models.save_term_weights(job.inputs.term_weights(), folder)
    return models.load_term_weights(folder)


def _load_or_fit_keyword_model(
    job: StreamJob, weights: keywords.TermWeights
) -> naive_bayes.NaiveBayesModel:
    folder = job.folder("keyword_model")
    if folder.latest() is None:
        documents = naive_bayes.build_keyword_documents(
            keywords.rated(job.inputs.table("book_comments")), weights
        )
        models.save_naive_bayes(
            naive_bayes.fit(documents, job.inputs.vocabulary()), folder
        )
    return models.load_naive_bayes(folder)


def stream_ratings_from_nb(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Classify incoming unrated comments as 1 or 5 stars, using a keyword model and weights frozen on the first run."""
    job = StreamJob("ratings_from_nb", spark, data_dir, output_dir, follow)
    weights = _load_or_fit_term_weights(job)
    model = _load_or_fit_keyword_model(job, weights)
    derived_ratings = AppendTable(
        job.folder("ratings"),
        "doc_id BIGINT, user_no STRING, item_id BIGINT, matched_terms INT, rating INT",
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        comments = job.quarantine(
            "comment_lines", line_formats.parse_comments(lines, UNRATED), batch_id
        )
        documents = naive_bayes.build_keyword_documents(
            comments, weights, *ratings.PAIR_COLUMNS
        )
        derived_ratings.add(naive_bayes.classify(documents, model), batch_id)

    job.run_on_lines(["comment_lines"], process_batch)
    return derived_ratings.read()


def stream_keyword_frequency(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain per-class keyword counts from incoming rated comments, for refreshing the vocabulary and classifier."""
    job = StreamJob("keyword_frequency", spark, data_dir, output_dir, follow)
    weights = _load_or_fit_term_weights(job)
    counts = AggregatingTable(
        job.folder("counts"),
        "term STRING, n_pos BIGINT, n_neg BIGINT",
        key=["term"],
        merge=sum_aggregates("n_pos", "n_neg"),
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        comments = accepted(line_formats.parse_comments(lines, RATED))
        batch_counts = naive_bayes.class_term_counts(
            naive_bayes.build_keyword_documents(comments, weights)
        )
        counts.add(
            batch_counts.withColumnsRenamed({"n1": "n_pos", "n0": "n_neg"}), batch_id
        )

    job.run_on_lines(["comment_lines"], process_batch)
    return counts.read().withColumn("freq", F.col("n_pos") + F.col("n_neg"))


def stream_item_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Aggregate comment sentiment per book and week. ``n_harsh`` counts comments with a predicted one-star rating."""
    job = StreamJob("item_sentiment", spark, data_dir, output_dir, follow)
    model = job.inputs.sentiment_model(model_dir)
    weekly_sentiment = AggregatingTable(
        job.folder("weeks"),
        "item_id BIGINT, week_start DATE, n_comments BIGINT, sentiment_sum DOUBLE, n_harsh BIGINT",
        key=["item_id", "week_start"],
        merge=sum_aggregates("n_comments", "sentiment_sum", "n_harsh"),
    )

    def process_batch(comments: DataFrame, batch_id: int) -> None:
        metrics = naive_bayes.score_sentiment(comments, model).selectExpr(
            "item_id",
            "week_start",
            "1 AS n_comments",
            "sentiment AS sentiment_sum",
            "int(rating = 1) AS n_harsh",
        )
        weekly_sentiment.add(metrics, batch_id)

    comment_stream = job.source("book_comments").dropna(subset=["item_id", "posted_at"])
    week_start = F.trunc(F.to_date("posted_at"), "week").alias("week_start")
    job.run(
        comment_stream.select("doc_id", "item_id", week_start, "body"), process_batch
    )
    mean_sentiment = (F.col("sentiment_sum") / F.col("n_comments")).alias(
        "mean_sentiment"
    )
    return weekly_sentiment.read().select(
        "item_id", "week_start", "n_comments", mean_sentiment, "n_harsh"
    )


def stream_match_comment_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
    max_gap_days: int = 7,
) -> DataFrame:
    """Match each unrated comment to the nearest-in-time rating for the same user and book, within ``max_gap_days``.

    Both streams are written to an event log, bucketed into periods of ``max_gap_days``. A batch can only affect
    matches for its own user-book pairs in the same or adjacent periods, so only those are recomputed.
    """
    job = StreamJob("match_comment_ratings", spark, data_dir, output_dir, follow)
    event_log = AppendTable(
        job.folder("events"),
        "user_no STRING, item_id BIGINT, period BIGINT, "
        "doc_id BIGINT, posted_at TIMESTAMP_NTZ, rating_id BIGINT, rating INT, rated_at TIMESTAMP_NTZ",
        sorted_by=["period"],
    )
    matches = UpsertTable(
        job.folder("matches"),
        "doc_id BIGINT, rating_id BIGINT, rating INT, gap_seconds BIGINT",
        key=["doc_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prior_events = event_log.read()
        periods, n_batch_rows = _append_to_event_log(batch_df, event_log, batch_id)
        # Unlike dropna, isnotnull is pushed down to the scan, which then skips files that contain only ratings.
        comments = event_log.read().filter(
            F.isnotnull("doc_id") & _build_period_filter(periods, reach=1)
        )
        if not fits_broadcast(batch_df):
            batch_df = _filter_events_near_comments(batch_df, comments, n_batch_rows)
        matches.add(
            _recompute_matches(
                batch_df, comments, prior_events, timedelta(days=max_gap_days)
            ),
            batch_id,
        )

    comment_stream = (
        keywords.unrated(job.source("book_comments"))
        .select(*ratings.PAIR_COLUMNS, "doc_id", "posted_at")
        .dropna()
    )
    event_stream = comment_stream.unionByName(
        job.source("book_ratings").dropna(), allowMissingColumns=True
    )
    epoch_day = F.unix_date(F.to_date(F.coalesce("posted_at", "rated_at")))
    job.run(
        event_stream.withColumn("period", F.floor(epoch_day / max_gap_days)),
        process_batch,
    )
    return matches.read()


def _append_to_event_log(
    batch_df: DataFrame, event_log: AppendTable, batch_id: int
) -> tuple[list[int], int]:
    """Append a batch to the event log and return its distinct periods and row count, collected in the same pass."""
    metrics = F.collect_set("period").alias("periods"), F.count("*").alias("n_rows")
    if event_log.has_batch(batch_id):
        return tuple(batch_df.agg(*metrics).first())
    observation = Observation()
    event_log.add(batch_df.observe(observation, *metrics), batch_id)
    return observation.get.get("periods", []), observation.get.get("n_rows", 0)


def build_period_filter_from_rows(rows: DataFrame, reach: int) -> Column:
    """Build a filter for periods within ``reach`` of any in ``rows``, using range predicates to allow data skipping."""
    return _build_period_filter(
        (period for (period,) in rows.select("period").distinct().collect()), reach
    )


def _build_period_filter(periods: Iterable[int], reach: int) -> Column:
    ranges: list[list[int]] = []
    for period in sorted(periods):
        if ranges and period - reach <= ranges[-1][1] + 1:
            ranges[-1][1] = period + reach
        else:
            ranges.append([period - reach, period + reach])
    return F.expr(
        " OR ".join(f"period >= {start} AND period <= {end}" for start, end in ranges)
        or "false"
    )


def _expand_to_adjacent_periods(events: DataFrame) -> DataFrame:
    """Expand each user-book pair to its own and adjacent periods. Each output row appears at most three times."""
    distinct_keys = events.select(*PAIR_PERIOD_KEY).distinct()
    return distinct_keys.withColumn(
        "period", F.explode(F.sequence(F.col("period") - 1, F.col("period") + 1))
    )


def _filter_events_near_comments(
    events: DataFrame, comments: DataFrame, n_events: int | None = None
) -> DataFrame:
    """Keep the events within one period of a comment for the same user and book.

    The result is materialized so that downstream steps scan only those events.
    """
    spark = events.sparkSession
    comment_keys = _expand_to_adjacent_periods(comments)
    if not fits_broadcast(comment_keys):
        n_tasks = math.ceil(
            (events.count() if n_events is None else n_events) / RATINGS_PER_TASK
        )
        events = with_skew_join(events, n_tasks)
    return materialize(events.join(comment_keys, PAIR_PERIOD_KEY, "left_semi"), spark)


def _recompute_matches(
    batch_df: DataFrame,
    comments: DataFrame,
    prior_events: DataFrame,
    max_gap: timedelta,
) -> DataFrame:
    """Recompute matches for the comments a batch can affect, using ratings from the batch and ``prior_events``."""
    comment_events = comments.select(*PAIR_PERIOD_KEY, "doc_id", "posted_at")
    affected_comments = materialize(
        join_lookup(
            comment_events,
            _expand_to_adjacent_periods(batch_df),
            PAIR_PERIOD_KEY,
            "left_semi",
        ).distinct()
    )
    candidates = batch_df.filter(F.isnotnull("rating_id")).drop("doc_id", "posted_at")
    if prior_events.inputFiles():
        prior_ratings = prior_events.filter(
            F.isnotnull("rating_id")
            & build_period_filter_from_rows(affected_comments, reach=1)
        )
        candidates = candidates.unionByName(
            _filter_events_near_comments(
                prior_ratings.select(*candidates.columns), affected_comments
            )
        )
    gap = F.col("rated_at") - F.col("posted_at")
    matches = with_nearest_rating(affected_comments.drop("period"), candidates).filter(
        F.abs(gap) <= F.lit(max_gap)
    )
    return matches.select(
        "doc_id", "rating_id", "rating", gap.cast("bigint").alias("gap_seconds")
    )
