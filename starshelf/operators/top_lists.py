"""Ranked lists of books for users, and of users for books."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.functions.numeric import dot
from starshelf.operators import ratings, vector_search
from starshelf.operators.factor_model import FactorModel
from starshelf.operators.lookups import join_lookup
from starshelf.operators.ranking import number_rows, top_per_group, top_rows
from starshelf.operators.vector_search import keyed
from starshelf.scratch import materialize

LIST_LENGTH = 300
# The members of each object in a JSON response.
JSON_BOOK, JSON_SCORE = "bookId", "score"
PLACES_PER_STRIDE = 1000
# The most memory that one place of a list takes: its book or its score, and both as JSON.
NUMBER_BYTES, JSON_BYTES = 8, 65


def users_among(model: FactorModel, rows: DataFrame) -> DataFrame:
    """The model's users whose ``user_no`` occurs in ``rows``."""
    return model.users.join(rows.select("user_no").distinct(), "user_no", "left_semi")


def item_lists(
    model: FactorModel,
    length: int = LIST_LENGTH,
    users: DataFrame | None = None,
    seen: DataFrame | None = None,
    decimals: int | None = None,
    shortcut: vector_search.Shortcut | None = None,
) -> DataFrame:
    """The best books of the model's users, or of the given user vectors: ``user_no, item_ids, scores``.

    Pairs of user and book that occur in ``seen`` are passed over and use up no places.
    """
    queries = keyed(model.users if users is None else users, "user_no", "query")
    exclude = (
        None
        if seen is None
        else seen.select(*ratings.PAIR).dropna().toDF("query", "candidate")
    )
    candidates = keyed(model.items, "item_id", "candidate")
    lists = vector_search.search(
        queries, candidates, model.settings.rank, length, exclude, decimals, shortcut
    )
    return lists.toDF("user_no", "item_ids", "scores")


def items_of_one_user(model: FactorModel, user_no: str, length: int) -> DataFrame:
    """``rank, item_id, score`` for a single user, whose vector becomes a constant in a scan of the books."""
    user = model.users.filter(F.col("user_no") == user_no).first()
    taste = F.lit(user["features"] if user else None).cast("array<double>")
    scored = model.items.withColumn("taste", taste).dropna(subset="taste")
    scored = scored.select(
        "item_id", dot("taste", "features", model.settings.rank).alias("score")
    )
    return top_rows(scored, [-F.col("score"), "item_id"], length)


def item_rows(lists: DataFrame) -> DataFrame:
    """Unfold :func:`item_lists` into ``user_no, rank, item_id, score``."""
    return vector_search.ranked_rows(
        lists.toDF("query", "matches", "scores"), "user_no", "item_id"
    )


def user_rows(model: FactorModel, length: int, seen: DataFrame) -> DataFrame:
    """Every book's best users outside the pairs in ``seen``: ``item_id, rank, user_no, score``."""
    exclude = seen.select(*ratings.PAIR).dropna().toDF("candidate", "query")
    queries = keyed(model.items, "item_id", "query")
    candidates = keyed(model.users, "user_no", "candidate")
    lists = vector_search.search(
        queries, candidates, model.settings.rank, length, exclude
    )
    return vector_search.ranked_rows(lists, "item_id", "user_no")


def json_response() -> Column:
    """A row of :func:`item_lists` as a JSON array of objects, best book first."""
    return F.to_json(
        F.arrays_zip(
            F.col("item_ids").alias(JSON_BOOK), F.col("scores").alias(JSON_SCORE)
        )
    )


def best_loved_unseen(
    users: DataFrame, stored_ratings: DataFrame, length: int
) -> DataFrame:
    """For each distinct ``user_no``, the books with most fans that they have no rating row for.

    All users share one chart. Someone who knows ``m`` of its books needs only its first
    ``length + m`` places, so the work grows with the output and never with users times books.
    """
    fans = (
        ratings.loved_pairs(stored_ratings)
        .groupBy("item_id")
        .agg(F.count("*").alias("n_fans"))
    )
    chart = number_rows(fans, [F.desc("n_fans"), "item_id"], "place", start=1)
    seen = ratings.distinct_pairs(
        join_lookup(stored_ratings.select(*ratings.PAIR), users, "user_no", "left_semi")
    )
    taken = materialize(
        join_lookup(seen, chart.select("item_id", "place"), "item_id").select(
            "user_no", "place"
        )
    )

    depths = users.join(taken.groupBy("user_no").count(), "user_no", "left").select(
        "user_no", (F.zeroifnull("count") + length).alias("depth")
    )
    strides = depths.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "depth", F.lit(PLACES_PER_STRIDE)))
    )
    last = F.least("depth", F.col("first") + (PLACES_PER_STRIDE - 1))
    places = strides.select(
        "user_no", F.explode(F.sequence("first", last)).alias("place")
    )
    free = top_per_group(
        places.join(taken, ["user_no", "place"], "left_anti"),
        ["user_no"],
        ["place"],
        length,
    )
    return join_lookup(free, chart, "place").select(
        "user_no", "rank", "item_id", "n_fans"
    )
