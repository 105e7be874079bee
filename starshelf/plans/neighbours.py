"""Jobs that find similar items and similar users."""

from pyspark.sql import DataFrame, SparkSession

from starshelf.operators import (
    catalog_reports,
    keywords,
    ratings,
    set_similarity,
    taste_segments,
    vector_search,
)
from starshelf.operators.vector_search import ApproxSearchConfig
from starshelf.scratch import materialize
from starshelf.sources.inputs import Inputs
from starshelf.sources.outputs import Outputs

N_NEIGHBOURS = 10


def similar_items(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    k: int = N_NEIGHBOURS,
) -> DataFrame:
    """Find each item's ``k`` nearest neighbours by cosine similarity of the factor vectors."""
    item_vectors, settings = Inputs(spark, data_dir).item_vectors(model_dir)
    neighbours = vector_search.nearest_by_cosine(
        item_vectors, "item_id", settings.rank, k
    )
    return vector_search.explode_ranked_lists(
        neighbours, "item_id", "other_id", "cosine"
    )


def approx_similar_users(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    k: int = N_NEIGHBOURS,
    shortcut: ApproxSearchConfig = ApproxSearchConfig(recall=0.95),
) -> DataFrame:
    """Find each user's approximate nearest neighbours by cosine similarity, searching only nearby clusters."""
    user_vectors, settings = Inputs(spark, data_dir).user_vectors(model_dir)
    neighbours = vector_search.nearest_by_cosine(
        user_vectors, "user_no", settings.rank, k, shortcut
    )
    return vector_search.explode_ranked_lists(
        neighbours, "user_no", "other_no", "cosine"
    )


def co_rated_items(
    spark: SparkSession, data_dir: str, k: int = N_NEIGHBOURS, min_shared: int = 2
) -> DataFrame:
    """Find each item's ``k`` nearest neighbours by Jaccard similarity of the sets of users who rated them."""
    complete_ratings = ratings.drop_incomplete(
        Inputs(spark, data_dir).table("book_ratings")
    )
    return set_similarity.top_k_by_jaccard(
        complete_ratings.selectExpr("item_id", "user_no AS token"), k, min_shared
    )


def similar_items_by_content(
    spark: SparkSession,
    data_dir: str,
    weights_dir: str | None = None,
    k: int = N_NEIGHBOURS,
    n_keywords: int = 10,
) -> DataFrame:
    """Find similar items by tags and top comment keywords, which also works for items without a factor vector."""
    inputs = Inputs(spark, data_dir)
    top_keywords = keywords.top_keywords_per_item(
        inputs.table("book_comments"), inputs.term_weights(weights_dir), n_keywords
    )
    neighbours = set_similarity.top_k_by_jaccard(
        materialize(catalog_reports.build_item_tokens(inputs.catalog(), top_keywords)),
        k,
    )
    return neighbours.withColumn("n_shared", neighbours["n_shared"].cast("int"))


def taste_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    n_segments: int = 12,
) -> DataFrame:
    """Cluster users into taste segments by their factor vectors, and save the segment centroids."""
    user_vectors, settings = Inputs(spark, data_dir).user_vectors(model_dir)
    assignments = taste_segments.assign_segments(
        user_vectors, n_segments, settings.seed
    )
    centroids = Outputs(spark, output_dir).replace(
        "segment_centres", taste_segments.centres(assignments, settings.rank)
    )
    return taste_segments.compute_centroid_distances(
        assignments, centroids, settings.rank
    )
