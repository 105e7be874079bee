"""Jobs that import, train, update and evaluate sentiment models, which score all terms of a comment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.functions.stars import SENTIMENT_BOUNDS, parse_star_level
from starshelf.operators import classifier_quality, keywords, naive_bayes
from starshelf.session import local_frame
from starshelf.sources import models
from starshelf.sources.inputs import Inputs
from starshelf.sources.line_formats import RATED, accepted, parse_comments
from starshelf.sources.outputs import Outputs


def load_sentiment_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the pretrained sentiment counts as a model, and return the reloaded term log probabilities and prior."""
    pretrained_model = Inputs(spark, data_dir).sentiment_model()
    model = models.save_naive_bayes(
        pretrained_model, Outputs(spark, output_dir).folder("sentiment_model")
    )
    return model.terms.select(
        "term", "log_p0", "log_p1", F.lit(model.prior).alias("prior")
    )


def sentiment_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a sentiment model on the stored rated comments, save it, and score the unrated comments."""
    comments = Inputs(spark, data_dir).table("book_comments")
    trained_model = naive_bayes.fit(
        naive_bayes.build_term_documents(keywords.with_label(keywords.rated(comments)))
    )
    model = models.save_naive_bayes(
        trained_model, Outputs(spark, output_dir).folder("sentiment_model")
    )
    return naive_bayes.score_sentiment(
        keywords.unrated(comments).select("doc_id", "body"), model
    )


def sentiment_to_stars(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    bounds: Sequence[float] = SENTIMENT_BOUNDS,
) -> DataFrame:
    """Score every stored comment with the pretrained sentiment model, and bucket the score into 1 to 5 stars."""
    inputs = Inputs(spark, data_dir)
    comments = inputs.table("book_comments").select("doc_id", "body")
    return naive_bayes.score_sentiment(
        comments, inputs.sentiment_model(model_dir), bounds
    )


def calibrate_star_bounds(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate sentiment scores against actual star ratings, and find bucket bounds that match their distribution."""
    inputs = Inputs(spark, data_dir)
    comments = inputs.table("book_comments").select(
        "doc_id", parse_star_level(F.col("stars")).alias("level"), "body"
    )
    scored = naive_bayes.score_sentiment(
        comments.dropna(subset="level"), inputs.sentiment_model(model_dir)
    )
    return classifier_quality.calibrate_bounds(scored)


def update_sentiment_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge term counts from incoming rated comments into a stored copy of the pretrained counts.

    Processed file names are committed in the same version as the counts, so each file is counted
    exactly once, even if it is redelivered or a run is interrupted.
    """
    inputs = Inputs(spark, data_dir)
    folder = Outputs(spark, output_dir).folder("sentiment_counts")
    if snapshot := folder.latest():
        counts = snapshot.table("sentiment_terms")
        merged_files = snapshot.table("merged_files")
    else:
        counts = inputs.table("sentiment_terms").withColumn(
            "outcome", F.lit("unchanged")
        )
        merged_files = local_frame(spark, [], "file_name STRING")
    for batch in inputs.new_comment_lines(RATED, merged_files):
        documents = naive_bayes.build_term_documents(
            keywords.with_label(accepted(parse_comments(batch)))
        )
        updated_counts = naive_bayes.merge_pretrained_counts(counts, documents)
        batch_files = batch.select("file_name").distinct()
        snapshot = folder.publish(
            {
                "sentiment_terms": updated_counts,
                "merged_files": merged_files.union(batch_files),
            }
        )
        counts = snapshot.table("sentiment_terms")
        merged_files = snapshot.table("merged_files")
    snapshot = snapshot or folder.publish(
        {"sentiment_terms": counts, "merged_files": merged_files}
    )
    return snapshot.table("sentiment_terms")
