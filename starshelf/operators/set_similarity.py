"""Exact nearest neighbours of each book by the Jaccard index of its token set, such as its readers or tags.

Books are assigned to blocks by popularity, so that most tokens span few blocks, and :mod:`overlap_matrix`
multiplies the blocks. A token shared by ``d`` books costs ``d * d`` operations there, so the hottest
tokens of a large catalog are excluded from the product. Each book records its hot tokens in the ``hubs`` bitmask,
which completes the overlap count of any pair the product finds. Among neighbours that share only hot tokens, those
with the smallest sets score highest, so a short candidate list per combination of hot tokens is sufficient.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.operators import overlap_matrix
from starshelf.operators.lookups import join_lookup
from starshelf.operators.ranking import add_row_numbers, top_per_group
from starshelf.scratch import materialize

# The candidate lists have at most 2 ** MAX_HUBS * MAX_HUBS * (k + 1) rows, regardless of the input.
MAX_HUBS = 10


def _assign_block_slots(item_tokens: DataFrame, min_shared: int) -> DataFrame:
    """Assign a ``block`` and ``slot`` to every book that has enough rows to have a neighbour."""
    books = item_tokens.groupBy("item_id").count().filter(F.col("count") >= min_shared)
    block_size = overlap_matrix.BOOKS_PER_BLOCK
    return add_row_numbers(books, [F.desc("count"), "item_id"], "place").selectExpr(
        "item_id",
        f"int(place div {block_size}) AS block",
        f"smallint(place % {block_size}) AS slot",
    )


def _find_hot_tokens(posting_lists: DataFrame) -> list:
    """Return up to ``MAX_HUBS`` of the most frequent tokens that occur in more books than fit in a block."""
    token_counts = posting_lists.groupBy("token").agg(
        F.sum(F.size("slots")).alias("n_books")
    )
    hot_tokens = token_counts.filter(
        F.col("n_books") > overlap_matrix.BOOKS_PER_BLOCK
    ).orderBy(F.desc("n_books"), "token")
    return [row["token"] for row in hot_tokens.take(MAX_HUBS)]


def _explode_hot_token_subsets(mask: str, min_shared: int) -> Column:
    def is_valid_subset(subset: Column) -> Column:
        return (subset.bitwiseAND(F.col(mask)) == subset) & (
            F.bit_count(subset) >= min_shared
        )

    return F.explode(F.filter(F.sequence(F.lit(1), mask), is_valid_subset)).alias(
        "subset"
    )


def _find_hot_token_neighbours(books: DataFrame, k: int, min_shared: int) -> DataFrame:
    """Find each book's top neighbours, counting only hot tokens as shared. Scores are lower bounds on the true similarity."""
    eligible_books = books.filter(F.bit_count("hubs") >= min_shared)
    other_books = eligible_books.selectExpr(
        "item_id AS other_id", "size AS other_size", "hubs AS other_hubs"
    )

    def keep_smallest_sets(df: DataFrame, *group: str) -> DataFrame:
        return top_per_group(df, group, ["other_size", "other_id"], k + 1).drop("rank")

    per_subset = keep_smallest_sets(
        keep_smallest_sets(other_books, "other_hubs").select(
            "*", _explode_hot_token_subsets("other_hubs", min_shared)
        ),
        "subset",
    )
    mask_subsets = (
        eligible_books.select("hubs")
        .distinct()
        .select("hubs", _explode_hot_token_subsets("hubs", min_shared))
    )
    is_exact_intersection = F.col("hubs").bitwiseAND(F.col("other_hubs")) == F.col(
        "subset"
    )
    candidates = mask_subsets.join(F.broadcast(per_subset), "subset").filter(
        is_exact_intersection
    )
    top_candidates = keep_smallest_sets(
        candidates.withColumn("n_shared", F.bit_count("subset").cast("bigint")),
        "hubs",
        "n_shared",
    )
    pairs = eligible_books.join(F.broadcast(top_candidates), "hubs").filter(
        F.col("item_id") != F.col("other_id")
    )
    return pairs.selectExpr(
        "item_id",
        "other_id",
        "n_shared",
        "n_shared / (size + other_size - n_shared) AS jaccard",
    )


def _top_k_neighbours(neighbours: DataFrame, k: int) -> DataFrame:
    return top_per_group(neighbours, ["item_id"], [F.desc("jaccard"), "other_id"], k)


def top_k_by_jaccard(item_tokens: DataFrame, k: int, min_shared: int = 1) -> DataFrame:
    """Return each book's top ``k`` neighbours as ``item_id, rank, other_id, n_shared, jaccard``.

    ``item_tokens`` holds materialized ``item_id, token`` rows and may contain duplicates. Neighbours must
    share at least ``min_shared`` tokens (minimum 1). Ties are broken by the lower ``other_id``.
    """
    block_slots = _assign_block_slots(item_tokens, min_shared)
    n_books = block_slots.count()
    tokens_with_slots = join_lookup(item_tokens, block_slots, "item_id")
    posting_lists = materialize(
        tokens_with_slots.groupBy("token", "block").agg(
            F.collect_set("slot").alias("slots")
        )
    )
    hot_tokens = (
        _find_hot_tokens(posting_lists)
        if n_books > overlap_matrix.BOOKS_PER_BLOCK
        else []
    )

    hot_token_bit = F.coalesce(
        *(
            F.when(F.col("token") == token, 1 << bit)
            for bit, token in enumerate(hot_tokens)
        ),
        F.lit(0),
    )
    tokens_by_book = posting_lists.withColumn("slot", F.explode("slots")).groupBy(
        "block", "slot"
    )
    books = block_slots.join(
        tokens_by_book.agg(
            F.count("*").alias("size"), F.bit_or(hot_token_bit).alias("hubs")
        ),
        ["block", "slot"],
    )
    neighbours = overlap_matrix.top_neighbours_per_tile(
        posting_lists.filter(~F.col("token").isin(hot_tokens)),
        books,
        n_books,
        k,
        min_shared,
    )
    if len(hot_tokens) >= min_shared:
        combined = (
            _top_k_neighbours(neighbours, k)
            .drop("rank")
            .unionByName(_find_hot_token_neighbours(materialize(books), k, min_shared))
        )
        # For a pair found by both methods, keep the exact (higher) values from the matrix product.
        neighbours = combined.groupBy("item_id", "other_id").agg(
            *(F.max(c).alias(c) for c in ("n_shared", "jaccard"))
        )
    return _top_k_neighbours(neighbours, k).select(
        "item_id", "rank", "other_id", "n_shared", "jaccard"
    )
