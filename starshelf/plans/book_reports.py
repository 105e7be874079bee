"""Jobs that use the catalog to report on books, tags and user preferences."""

from pyspark.sql import DataFrame, SparkSession

from starshelf.operators import catalog_reports, keywords, naive_bayes, ratings
from starshelf.sources.inputs import Inputs
from starshelf.sources.line_formats import accepted


def attach_item_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid rating line with the book's title and tags, which are null for books not in the catalog."""
    inputs = Inputs(spark, data_dir)
    valid_lines = accepted(inputs.rating_lines()).select(
        "line_id", *ratings.RATING_COLUMNS
    )
    return catalog_reports.join_catalog(valid_lines, inputs.catalog(), "title", "tags")


def item_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored ratings for every book that is rated or in the catalog, with its title and tags."""
    inputs = Inputs(spark, data_dir)
    return catalog_reports.summarize_ratings(
        inputs.table("book_ratings"), inputs.catalog()
    )


def item_comment_profile(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    weights_dir: str | None = None,
    n_keywords: int = 10,
) -> DataFrame:
    """Aggregate each book's stored comments into a comment count, mean sentiment and top keywords."""
    inputs = Inputs(spark, data_dir)
    comments = inputs.table("book_comments").select(
        "doc_id", *ratings.PAIR_COLUMNS, "body"
    )
    scored_comments = naive_bayes.score_sentiment(
        comments.dropna(subset="item_id"), inputs.sentiment_model(model_dir)
    )
    top_keywords = keywords.top_keywords_per_item(
        comments, inputs.term_weights(weights_dir), n_keywords
    )
    return catalog_reports.build_comment_profiles(scored_comments, top_keywords)


def top_items_by_tag(
    spark: SparkSession, data_dir: str, top: int = 10, min_ratings: int = 5
) -> DataFrame:
    """Rank the top-rated books for each catalog tag."""
    inputs = Inputs(spark, data_dir)
    return catalog_reports.rank_books_by_tag(
        inputs.table("book_ratings"), inputs.catalog(), top, min_ratings
    )


def user_tag_profile(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Rank the most frequent tags among each user's five-star books."""
    inputs = Inputs(spark, data_dir)
    return catalog_reports.rank_tags_by_user(
        inputs.table("book_ratings"), inputs.catalog(), top
    )


def approx_tag_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct reader count for each catalog tag, per month and overall."""
    inputs = Inputs(spark, data_dir)
    return catalog_reports.estimate_tag_reach(
        inputs.table("book_ratings"), inputs.catalog()
    )
