"""Jobs that recommend the top-N books for users and the top-N users for books."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.functions.numeric import TIE_DECIMALS
from starshelf.operators import als, catalog_reports, explanations, ratings, top_lists
from starshelf.operators.factor_model import ALSSettings
from starshelf.operators.least_squares import SideFitter
from starshelf.operators.lookups import join_lists, join_lookup
from starshelf.operators.ratings import SPLIT_TIME
from starshelf.operators.top_lists import JSON_BYTES, LIST_LENGTH, NUMBER_BYTES
from starshelf.operators.vector_search import ApproxSearchConfig
from starshelf.scratch import materialize
from starshelf.sources.growing_tables import UpsertTable
from starshelf.sources.inputs import Inputs
from starshelf.sources.line_formats import accepted
from starshelf.sources.outputs import Outputs

SHORT_LIST_LENGTH = 10


def _load_interactions(inputs: Inputs) -> DataFrame:
    """Return the union of stored ratings and comments as ``user_no, item_id, time``."""
    rated = inputs.table("book_ratings").select(
        *ratings.PAIR_COLUMNS, F.col("rated_at").alias("time")
    )
    commented = inputs.table("book_comments").select(
        *ratings.PAIR_COLUMNS, F.col("posted_at").alias("time")
    )
    return rated.unionByName(commented).dropna(subset=ratings.PAIR_COLUMNS)


def top_items_for_user(
    spark: SparkSession,
    data_dir: str,
    user_no: str = "guest",
    model_dir: str | None = None,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Return one user's top-N books joined with the catalog. The result is empty for an unknown user."""
    inputs = Inputs(spark, data_dir)
    recs = top_lists.recommend_items_for_user(
        inputs.factor_model(model_dir), user_no, length
    )
    return catalog_reports.join_catalog(recs, inputs.catalog(), "attrs")


def top_items_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Compute the top-N books for every user and overwrite the ``top_items`` table."""
    rec_lists = top_lists.recommend_item_lists(
        Inputs(spark, data_dir).factor_model(model_dir), length
    )
    return Outputs(spark, output_dir).replace(
        "top_items", top_lists.explode_item_lists(rec_lists)
    )


def top_items_json(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    length: int = LIST_LENGTH,
    user_no: str | None = None,
) -> DataFrame:
    """Serialize the top-N books of every user, or only of ``user_no``, as a JSON array for a serving cache."""
    model = Inputs(spark, data_dir).factor_model(model_dir)
    users = (
        model.users
        if user_no is None
        else model.users.filter(F.col("user_no") == user_no)
    )
    rec_lists = top_lists.recommend_item_lists(model, length, users)
    return rec_lists.select("user_no", top_lists.item_list_to_json().alias("response"))


def answer_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Build a JSON response with the user's top-N books for each request.

    Requests with a null or unknown user are written to ``set_aside``. Recommendations are computed
    once per user, regardless of the number of requests.
    """
    inputs = Inputs(spark, data_dir)
    model = inputs.factor_model(model_dir)
    requests = inputs.table("user_requests").select("request_id", "user_no").distinct()
    rec_lists = top_lists.recommend_item_lists(
        model, length, users=top_lists.filter_model_users(model, requests)
    )
    user_responses = materialize(
        rec_lists.select(
            "user_no", "item_ids", top_lists.item_list_to_json().alias("response")
        )
    )
    matched = join_lists(
        requests, user_responses, "user_no", length * (NUMBER_BYTES + JSON_BYTES)
    )
    responses = matched.select("request_id", *user_responses.columns)
    reason = F.when(F.isnull("user_no"), "null_user").otherwise("unknown_user")
    unmatched = join_lookup(
        requests, model.users.select("user_no"), "user_no", "left_anti"
    )
    tables = {
        "responses": responses,
        "set_aside": unmatched.withColumn("reason", reason),
    }
    return (
        Outputs(spark, output_dir).folder("answers").publish(tables).table("responses")
    )


def top_unread_items(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Return each requesting user's top-N books, excluding those they have rated or commented on."""
    inputs = Inputs(spark, data_dir)
    model = inputs.factor_model(model_dir)
    request_users = materialize(
        top_lists.filter_model_users(model, inputs.table("user_requests"))
    )
    seen = join_lookup(
        _load_interactions(inputs).drop("time"),
        request_users.select("user_no"),
        "user_no",
        "left_semi",
    )
    return top_lists.explode_item_lists(
        top_lists.recommend_item_lists(model, length, users=request_users, seen=seen)
    )


def explain_top_items(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Explain each requesting user's top-N unread books with the most similar book they rated five stars."""
    inputs = Inputs(spark, data_dir)
    item_factors, settings = inputs.item_vectors(model_dir)
    five_star_pairs = ratings.loved_pairs(inputs.table("book_ratings"))
    recs = top_unread_items(spark, data_dir, model_dir, length)
    return explanations.find_most_similar_loved(
        recs, five_star_pairs, item_factors, settings.rank
    )


def cold_start_items(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend popular books to requesting users who are not in the model, excluding books they have rated.

    Popularity is the number of distinct users who rated the book five stars.
    """
    inputs = Inputs(spark, data_dir)
    request_users = inputs.table("user_requests").select("user_no").dropna().distinct()
    known_users, _ = inputs.user_vectors(model_dir)
    cold_start_users = materialize(
        request_users.join(known_users, "user_no", "left_anti")
    )
    return top_lists.recommend_popular_unseen(
        cold_start_users, inputs.table("book_ratings"), length
    )


def top_users_for_item(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Return the top-N users for each book by predicted score, excluding users who have already rated it."""
    inputs = Inputs(spark, data_dir)
    return top_lists.recommend_users_for_items(
        inputs.factor_model(model_dir), length, seen=inputs.table("book_ratings")
    )


def refresh_top_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Refit factors only for the users in the incoming rating lines, and upsert their published recommendations.

    The first run initializes the published table with the saved model's recommendations.
    """
    inputs = Inputs(spark, data_dir)
    model = inputs.factor_model(model_dir)
    published = UpsertTable(
        Outputs(spark, output_dir).folder("published_lists"),
        "user_no STRING, refreshed BOOLEAN, item_ids ARRAY<BIGINT>",
        key=["user_no"],
    )
    if not published.exists():
        published.add(
            top_lists.recommend_item_lists(model, length).withColumn(
                "refreshed", F.lit(False)
            )
        )

    new_ratings = accepted(inputs.rating_lines()).select(*ratings.RATING_COLUMNS)
    known_item_ratings = join_lookup(
        new_ratings, model.items.select("item_id"), "item_id", "left_semi"
    )
    active_users = materialize(known_item_ratings.select("user_no").distinct())
    all_ratings = (
        inputs.table("book_ratings")
        .select(*ratings.RATING_COLUMNS)
        .unionByName(new_ratings)
    )
    active_ratings = ratings.materialize_rating_counts(
        join_lookup(all_ratings, active_users, "user_no", "left_semi")
    )
    user_factors = SideFitter(active_ratings, model.settings).fit_users(model.items)
    rec_lists = top_lists.recommend_item_lists(
        model, length, users=user_factors, decimals=TIE_DECIMALS
    )
    published.add(rec_lists.withColumn("refreshed", F.lit(True)))
    return published.read()


def approx_top_items(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    length: int = SHORT_LIST_LENGTH,
    shortcut: ApproxSearchConfig = ApproxSearchConfig(),
) -> DataFrame:
    """Return approximate top-N books for every user by scoring only the best-matching clusters of a large catalog."""
    model = Inputs(spark, data_dir).factor_model(model_dir)
    return top_lists.explode_item_lists(
        top_lists.recommend_item_lists(model, length, shortcut=shortcut)
    )


def implicit_top_items(
    spark: SparkSession,
    data_dir: str,
    split_time: str = SPLIT_TIME,
    length: int = SHORT_LIST_LENGTH,
    settings: ALSSettings = ALSSettings(implicit=True),
) -> DataFrame:
    """Recommend unseen books, treating ratings and comments before ``split_time`` as implicit feedback.

    Confidence is log-scaled in each user-item pair's interaction count, so heavily repeated pairs cannot dominate.
    """
    interactions = _load_interactions(Inputs(spark, data_dir)).filter(
        ~ratings.is_at_or_after("time", split_time)
    )
    feedback = materialize(
        interactions.groupBy(*ratings.PAIR_COLUMNS).agg(
            (1 + F.log(F.count("*"))).alias("rating")
        )
    )
    return top_lists.explode_item_lists(
        top_lists.recommend_item_lists(
            als.fit(feedback, settings), length, seen=feedback
        )
    )
