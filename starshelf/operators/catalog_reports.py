"""Aggregate statistics per book and per tag. A catalog has one row per ``item_id``, with ``attrs, title, tags``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.functions.stars import STAR_LEVELS
from starshelf.operators import ratings
from starshelf.operators.lookups import join_costly, join_lookup
from starshelf.operators.ranking import collect_in_rank_order, top_per_group

# 2 ** 13 registers give a standard error of about 1.2%.
SKETCH_PRECISION = 13
ALL_TIME_PERIOD = "all"


def join_catalog(df: DataFrame, catalog: DataFrame, *columns: str) -> DataFrame:
    """Left join catalog columns on ``item_id``; they are null for books missing from the catalog."""
    return join_costly(
        df, catalog.select("item_id", *columns), "item_id", "left"
    ).select(*df.columns, *columns)


def _explode_tags(df: DataFrame, catalog: DataFrame, *columns: str) -> DataFrame:
    tagged = join_lookup(df, catalog.select("item_id", "tags", *columns), "item_id")
    return tagged.withColumn("tag", F.explode("tags")).drop("tags")


def summarize_ratings(stored_ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute counts, mean rating and a star histogram for every book that is rated or in the catalog."""
    star_counts = F.array(
        *(F.count_if(F.col("rating") == level) for level in STAR_LEVELS)
    )
    rating_stats = (
        ratings.deduplicate_ratings(stored_ratings)
        .groupBy("item_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.count_distinct("user_no").alias("n_users"),
            F.avg("rating").alias("mean_rating"),
            star_counts.alias("star_counts"),
        )
    )
    books = catalog.select("item_id", "title", "tags").join(
        rating_stats, "item_id", "full"
    )
    zero_counts = F.array_repeat(F.lit(0).cast("bigint"), len(STAR_LEVELS))
    return books.fillna(0, ["n_ratings", "n_users"]).withColumn(
        "star_counts", F.coalesce("star_counts", zero_counts)
    )


def rank_books_by_tag(
    stored_ratings: DataFrame, catalog: DataFrame, top_n: int, min_ratings: int
) -> DataFrame:
    """Return the top books per tag by mean rating, among those with at least ``min_ratings`` ratings."""
    rating_stats = (
        ratings.deduplicate_ratings(stored_ratings)
        .groupBy("item_id")
        .agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    )
    candidates = _explode_tags(
        rating_stats.filter(F.col("n_ratings") >= min_ratings), catalog, "title"
    )
    top_books = top_per_group(
        candidates,
        ["tag"],
        [F.desc("mean_rating"), F.desc("n_ratings"), "item_id"],
        top_n,
    )
    return top_books.select(
        "tag", "rank", "item_id", "title", "n_ratings", "mean_rating"
    )


def rank_tags_by_user(
    stored_ratings: DataFrame, catalog: DataFrame, top_n: int
) -> DataFrame:
    """Return each user's most frequent tags among the books they gave the top rating, with each tag's share of them."""
    loved = ratings.loved_pairs(stored_ratings)
    tag_counts = (
        _explode_tags(loved, catalog)
        .groupBy("user_no", "tag")
        .agg(F.count("*").alias("n_books"))
    )
    top_tags = top_per_group(tag_counts, ["user_no"], [F.desc("n_books"), "tag"], top_n)
    return top_tags.join(loved.groupBy("user_no").count(), "user_no").select(
        "user_no",
        "rank",
        "tag",
        "n_books",
        (F.col("n_books") / F.col("count")).alias("share"),
    )


def estimate_tag_reach(stored_ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate each tag's distinct readers per month and overall.

    Ratings are pre-aggregated into one HyperLogLog sketch per book and month before tags are joined, so
    later steps only merge sketches. Keys are hashed first, because a sketch ignores empty strings.
    """
    dated_ratings = stored_ratings.dropna(subset=[*ratings.PAIR_COLUMNS, "rated_at"])
    book_sketches = dated_ratings.groupBy(
        "item_id", F.trunc(F.to_date("rated_at"), "month").alias("month")
    ).agg(F.hll_sketch_agg(F.xxhash64("user_no"), SKETCH_PRECISION).alias("readers"))
    tag_sketches = (
        _explode_tags(book_sketches, catalog)
        .groupBy("tag", "month")
        .agg(F.hll_union_agg("readers").alias("readers"))
    )
    periods = F.explode(
        F.array(F.date_format("month", "yyyy-MM"), F.lit(ALL_TIME_PERIOD))
    )
    return (
        tag_sketches.withColumn("period", periods)
        .groupBy("tag", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("readers")).alias("n_readers"))
    )


def build_comment_profiles(
    scored_comments: DataFrame, top_keywords: DataFrame
) -> DataFrame:
    """Return each book's comment and commenter counts, mean ``sentiment`` and top keywords in rank order."""
    comment_stats = scored_comments.groupBy("item_id").agg(
        F.count("*").alias("n_comments"),
        F.count_distinct("user_no").alias("n_users"),
        F.avg("sentiment").alias("mean_sentiment"),
    )
    keyword_lists = top_keywords.groupBy("item_id").agg(
        collect_in_rank_order("term").alias("top_keywords")
    )
    return comment_stats.join(keyword_lists, "item_id", "left").withColumn(
        "top_keywords", F.coalesce("top_keywords", F.array())
    )


def build_item_tokens(catalog: DataFrame, top_keywords: DataFrame) -> DataFrame:
    """Return the tags and top keywords of every book in the catalog as distinct ``item_id, token`` rows."""
    tags = catalog.select("item_id", F.explode("tags").alias("token"))
    terms = top_keywords.join(catalog, "item_id", "left_semi").select(
        "item_id", F.col("term").alias("token")
    )
    return tags.unionByName(terms).distinct()
