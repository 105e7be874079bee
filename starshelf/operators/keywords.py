"""Term counts, IDF weights and TF-IDF keyword extraction for comments.

A comments DataFrame has a unique ``doc_id`` and a ``body``. Its other columns are passed through, so
select only those that are needed.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starshelf.functions import text
from starshelf.functions.numeric import rounded_sort_key
from starshelf.functions.stars import stars_to_label
from starshelf.operators.lookups import join_terms
from starshelf.operators.partitioning import (
    with_shuffle_partitions,
    repartition_if_small,
    text_task_count,
)
from starshelf.operators.ranking import collect_in_rank_order, top_per_group
from starshelf.scratch import materialize

KEYWORDS_PER_COMMENT = 10
# A frequent-items sketch with m counters overcounts by at most 3.5 / m of the total count.
SKETCH_ERROR_FACTOR = 3.5
SKETCH_MERGE_GROUPS = 256


@dataclass(frozen=True)
class TermWeights:
    """Inverse document frequencies (``term, df, idf``) and the number of comments they were fitted on."""

    table: DataFrame
    n_comments: int

    @property
    def unseen_idf(self) -> float:
        return math.log(self.n_comments + 1)


def _passthrough_columns(comments: DataFrame) -> list[str]:
    return [column for column in comments.columns if column != "body"]


def _explode_terms(comments: DataFrame) -> DataFrame:
    """Return one row per term occurrence. A comment without terms keeps one row, with a null term."""
    return comments.select(
        *_passthrough_columns(comments),
        F.explode_outer(text.terms(F.col("body"))).alias("term"),
    )


def _count_terms(comments: DataFrame, n_partitions: int) -> DataFrame:
    # Shuffling whole comments is cheaper than shuffling their terms, and later per-comment steps reuse the partitioning.
    occurrences = _explode_terms(comments.repartition(n_partitions, "doc_id"))
    return occurrences.groupBy(*occurrences.columns).agg(F.count("*").alias("n"))


def term_counts(comments: DataFrame) -> DataFrame:
    """Return one row per comment and distinct ``term``, with its number of occurrences ``n``."""
    return _count_terms(comments, text_task_count(comments, "body")).filter(
        F.col("term").isNotNull()
    )


def fit_term_weights(comments: DataFrame) -> TermWeights:
    """Compute ``idf = ln((comments + 1) / (comments with the term + 1))`` for every term, in one pass."""
    distinct_terms = F.array_append(
        F.array_distinct(text.terms(F.col("body"))), text.EVERY_TEXT
    )
    doc_terms = repartition_if_small(
        comments.select("doc_id", "body"), "doc_id"
    ).select(F.explode(distinct_terms).alias("term"))
    doc_freqs = materialize(doc_terms.groupBy("term").agg(F.count("*").alias("df")))
    is_total = F.col("term") == text.EVERY_TEXT
    n_comments = sum(row["df"] for row in doc_freqs.filter(is_total).collect())
    idf = F.log((n_comments + 1) / (F.col("df") + 1))
    return TermWeights(doc_freqs.filter(~is_total).withColumn("idf", idf), n_comments)


def rank_terms_by_tfidf(comments: DataFrame, weights: TermWeights) -> DataFrame:
    """Return term counts with their TF-IDF ``weight`` and their ``rank`` by weight within the comment.

    A comment without terms keeps one row, with a null term.
    """
    n_partitions = text_task_count(comments, "body")
    counts = join_terms(
        _count_terms(comments, n_partitions),
        weights.table.selectExpr("term", "idf", "df AS uses"),
    )
    weighted = counts.withColumn(
        "weight", F.col("n") * F.coalesce("idf", F.lit(weights.unseen_idf))
    ).drop("idf")
    rank_window = Window.partitionBy("doc_id").orderBy(
        rounded_sort_key(F.col("weight")).desc(), "term"
    )
    # Spark optimizes this shuffle away unless the join changed the partitioning.
    return weighted.repartition(n_partitions, "doc_id").withColumn(
        "rank", F.row_number().over(rank_window)
    )


def extract_keyword_rows(
    comments: DataFrame, weights: TermWeights, top_n: int = KEYWORDS_PER_COMMENT
) -> DataFrame:
    """Return one row per comment and keyword, with ``term, weight, rank``."""
    return (
        rank_terms_by_tfidf(comments, weights)
        .filter(F.col("rank") <= top_n)
        .dropna(subset="term")
        .drop("n")
    )


def extract_keyword_lists(
    comments: DataFrame,
    weights: TermWeights,
    top_n: int = KEYWORDS_PER_COMMENT,
    ordered: bool = True,
) -> DataFrame:
    """Replace each comment's body with a possibly empty ``keywords`` array, sorted by rank if ``ordered`` is set."""
    top_terms = rank_terms_by_tfidf(comments, weights).filter(F.col("rank") <= top_n)
    keyword_list = (
        F.array_compact(collect_in_rank_order("term"))
        if ordered
        else F.collect_list("term")
    )
    return top_terms.groupBy(*_passthrough_columns(comments)).agg(
        keyword_list.alias("keywords")
    )


def rated(comments: DataFrame) -> DataFrame:
    """Return the comments whose ``stars`` is not null, regardless of its value."""
    return comments.filter(F.isnotnull("stars"))


def unrated(comments: DataFrame) -> DataFrame:
    return comments.filter(F.isnull("stars"))


def with_label(comments: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Replace ``stars`` with the class ``label``, which is null for unrated comments."""
    return comments.select(
        "doc_id",
        *passthrough_cols,
        stars_to_label(F.col("stars")).alias("label"),
        "body",
    )


def top_keywords_per_item(
    comments: DataFrame, weights: TermWeights, top_n: int
) -> DataFrame:
    """Return each book's top keywords as ``item_id, term, rank``, ranked by how many of its comments have them."""
    item_comments = comments.select("doc_id", "item_id", "body").dropna(
        subset="item_id"
    )
    # Most book-keyword pairs are rare, so their cardinality grows with the volume of text.
    item_comments = with_shuffle_partitions(
        item_comments, text_task_count(item_comments, "body")
    )
    keyword_counts = (
        extract_keyword_rows(item_comments, weights).groupBy("item_id", "term").count()
    )
    top_keywords = top_per_group(
        keyword_counts, ["item_id"], [F.desc("count"), "term"], top_n
    )
    return materialize(top_keywords.drop("count"), comments.sparkSession)


def estimate_frequent_terms(
    comments: DataFrame, min_share: float, max_error: float
) -> DataFrame:
    """Return ``term, estimate, total`` for each term estimated to make up at least ``min_share`` of all occurrences.

    Each task builds a fixed-size sketch and the sketches are merged in two stages, so individual terms are
    never shuffled. An estimate never undercounts, and overcounts by at most ``max_error`` of the total.
    """
    n_counters = math.ceil(SKETCH_ERROR_FACTOR / max_error)
    max_terms = math.ceil(1 / (min_share - max_error))
    occurrences = repartition_if_small(
        comments.select("doc_id", "body"), "doc_id"
    ).select(
        (F.spark_partition_id() % SKETCH_MERGE_GROUPS).alias("merge_group"),
        F.explode(text.terms(F.col("body"))).alias("term"),
    )
    partial_sketches = occurrences.groupBy("merge_group").agg(
        F.expr(f"approx_top_k_accumulate(term, {n_counters})").alias("sketch"),
        F.count("*").alias("n"),
    )
    # Spark cannot combine zero sketches; grouping by a constant returns no rows in that case.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
        F.sum("n").alias("total"),
    )
    estimates = merged_sketch.select(
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_terms})")), "total"
    )
    return estimates.toDF("term", "estimate", "total").filter(
        F.col("estimate") / F.col("total") >= min_share
    )
