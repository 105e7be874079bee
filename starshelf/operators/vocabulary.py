"""Ranking, capping and indexing vocabularies, and matching comments against them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.functions import text
from starshelf.operators import keywords
from starshelf.operators.lookups import join_lookup
from starshelf.operators.partitioning import repartition_if_small
from starshelf.operators.ranking import (
    collect_in_rank_order,
    add_row_numbers,
    top_per_group,
    top_rows,
)

MAX_VOCABULARY_SIZE = 1000


def keyword_frequencies(keyword_rows: DataFrame) -> DataFrame:
    """Count the comments that have each term as a keyword, returning ``term, freq``."""
    return keyword_rows.groupBy("term").agg(F.count("*").alias("freq"))


def rank_terms(frequencies: DataFrame) -> DataFrame:
    """Rank all terms from 1 by descending frequency, breaking ties by term."""
    return add_row_numbers(
        frequencies, [F.desc("freq"), "term"], "rank", start=1
    ).select("rank", "term", "freq")


def cap_terms(
    frequencies: DataFrame, max_terms: int = MAX_VOCABULARY_SIZE
) -> DataFrame:
    """Return the first ``max_terms`` rows of :func:`rank_terms` without a full sort."""
    return top_rows(frequencies, [-F.col("freq"), "term"], max_terms)


def remove_blocked_terms(frequencies: DataFrame, blocklist: DataFrame) -> DataFrame:
    return frequencies.join(blocklist.select("term").distinct(), "term", "left_anti")


def index_terms(terms: DataFrame) -> DataFrame:
    """Assign a feature index (``term_id``) in sorted order to any number of distinct terms."""
    return add_row_numbers(terms, ["term"], "term_id")


def index_capped_terms(terms: DataFrame, max_terms: int) -> DataFrame:
    """Assign a feature index (``term_id``) in sorted order to at most ``max_terms`` distinct terms."""
    return (
        top_rows(terms, ["term"], max_terms)
        .withColumn("term_id", F.col("rank") - 1)
        .drop("rank")
    )


def filter_known_keywords(keyword_rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Keep the keyword rows whose term is in the vocabulary and add its ``term_id``."""
    return join_lookup(keyword_rows, vocabulary.select("term", "term_id"), "term")


def with_known_terms(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``known_terms``: each document's in-vocabulary ``terms``, in their original order."""
    in_vocabulary = filter_known_keywords(
        documents.select("doc_id", F.posexplode("terms").alias("rank", "term")),
        vocabulary,
    )
    term_lists = in_vocabulary.groupBy("doc_id").agg(
        collect_in_rank_order("term").alias("known_terms")
    )
    return documents.join(term_lists, "doc_id", "left").withColumn(
        "known_terms", F.coalesce("known_terms", F.array())
    )


def summarize_oov_terms(keyword_rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """For each out-of-vocabulary keyword, return its labelled and unlabelled comment counts and its lowest ``doc_id``."""
    term_stats = keyword_rows.groupBy("term").agg(
        F.count("label").alias("n_rated"),
        F.count_if(F.isnull("label")).alias("n_unrated"),
        F.min("doc_id").alias("first_doc_id"),
    )
    return term_stats.join(vocabulary, "term", "left_anti")


def build_sparse_vectors(
    comments: DataFrame, weights: keywords.TermWeights, vocabulary: DataFrame
) -> DataFrame:
    """Encode each comment as sorted feature indices: one array for its keywords, and one for all its terms with counts."""
    ranked = keywords.rank_terms_by_tfidf(comments.select("doc_id", "body"), weights)
    indexed = join_lookup(ranked, vocabulary.select("term", "term_id"), "term", "left")
    # Keep each comment's top-ranked term even if it is out of vocabulary, so that the comment is not dropped.
    filtered = indexed.filter(F.isnotnull("term_id") | (F.col("rank") == 1))
    is_keyword = F.col("rank") <= keywords.KEYWORDS_PER_COMMENT
    vectors = filtered.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.when(is_keyword, F.col("term_id")))).alias(
            "keyword_ids"
        ),
        F.sort_array(
            F.collect_list(F.when(F.isnotnull("term_id"), F.struct("term_id", "n")))
        ).alias("entries"),
    )
    return vectors.select(
        "doc_id",
        F.lit(vocabulary.count()).alias("n_features"),
        "keyword_ids",
        F.col("entries.term_id").alias("term_ids"),
        F.col("entries.n").alias("counts"),
    )


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(18, 0)")


def select_discriminative_terms(
    labelled_comments: DataFrame, top_n: int, min_comments: int
) -> DataFrame:
    """Return the ``top_n`` terms most associated with each class, by a chi-square test of term presence against label."""
    is_positive = F.col("label") == 1
    is_negative = F.col("label") == 0
    total_pos, total_neg = labelled_comments.agg(
        F.count_if(is_positive), F.count_if(is_negative)
    ).first()
    distinct_terms = F.explode(F.array_distinct(text.terms(F.col("body")))).alias(
        "term"
    )
    occurrences = repartition_if_small(labelled_comments, "doc_id").select(
        "label", distinct_terms
    )
    counts = occurrences.groupBy("term").agg(
        F.count_if(is_positive).alias("n_pos"), F.count_if(is_negative).alias("n_neg")
    )

    n_total = float(total_pos + total_neg)
    doc_freq = F.col("n_pos") + F.col("n_neg")
    association = _to_decimal(F.col("n_pos")) * _to_decimal(
        F.lit(total_neg)
    ) - _to_decimal(F.col("n_neg")) * _to_decimal(F.lit(total_pos))
    chi2 = F.try_divide(
        n_total * F.pow(association, 2),
        doc_freq * (n_total - doc_freq) * float(total_pos * total_neg),
    )
    scored = counts.filter((doc_freq >= min_comments) & (association != 0)).withColumns(
        {"label": (association > 0).cast("int"), "chi2": chi2}
    )
    ranked = top_per_group(
        scored, ["label"], [F.round("chi2", 6).desc(), "term"], top_n
    )
    return ranked.select("label", "rank", "term", "n_pos", "n_neg", "chi2")
