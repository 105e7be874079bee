"""Binary multinomial naive Bayes, implemented as a join against a term table.

Documents are rows with a unique ``doc_id`` and an array of ``terms``, which may be keywords or all
the terms of a body. Training documents also have a ``label`` of 0 or 1.

This differs from ``pyspark.ml``'s estimator: class totals are smoothed by 2 instead of the vocabulary
size, and the prior is not smoothed at all. The two can predict different labels.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.functions import text
from starshelf.functions.numeric import TIE_DECIMALS
from starshelf.functions.stars import (
    SENTIMENT_BOUNDS,
    label_to_rating,
    sentiment_to_rating,
)
from starshelf.operators import keywords
from starshelf.operators.lookups import join_lookup, join_terms
from starshelf.operators.partitioning import repartition_texts, repartition_if_small
from starshelf.scratch import materialize
from starshelf.session import local_frame

# Additive smoothing pseudocounts for each term count and each class total.
TERM_SMOOTHING = 1
TOTAL_SMOOTHING = 2
# The log odds must exceed this for a positive label, so ties are classified as negative.
TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NaiveBayesModel:
    """A term table (``term, n0, n1, log_p0, log_p1``) and the prior probability of class 1.

    A model trained on no documents has no prior and no terms, and produces no predictions.
    """

    terms: DataFrame
    prior: float | None


def prior_to_log_odds(prior: float) -> float:
    """Convert a prior to log odds, which are infinite if only one class was seen."""
    if prior in (0, 1):
        return math.inf if prior else -math.inf
    return math.log(prior) - math.log(1 - prior)


def build_keyword_documents(
    comments: DataFrame, weights: keywords.TermWeights, *passthrough_columns: str
) -> DataFrame:
    """Convert comments to documents of their keywords. Unrated comments get a null ``label``."""
    keyword_lists = keywords.extract_keyword_lists(
        keywords.with_label(comments, *passthrough_columns), weights, ordered=False
    )
    return keyword_lists.withColumnRenamed("keywords", "terms")


def _with_terms(comments: DataFrame) -> DataFrame:
    return comments.withColumn("terms", text.terms(F.col("body"))).drop("body")


def build_term_documents(comments: DataFrame) -> DataFrame:
    """Convert comments to documents of all their terms, including duplicates."""
    return _with_terms(repartition_if_small(comments, "doc_id"))


def filter_unlabelled(documents: DataFrame) -> DataFrame:
    return documents.filter(F.isnull("label"))


def class_prior(documents: DataFrame) -> DataFrame:
    """Return one row with the labelled and positive document counts and the positive fraction, ``prior``."""
    return documents.agg(
        F.count("label").alias("n_comments"),
        F.count_if(F.col("label") == 1).alias("n_positive"),
        F.avg("label").alias("prior"),
    )


def class_term_counts(
    documents: DataFrame, vocabulary: DataFrame | None = None
) -> DataFrame:
    """Count each term's occurrences per class, returning ``term, n0, n1``.

    If a vocabulary is given, the result has exactly its terms, including those that never occur.
    """
    occurrences = documents.dropna(subset="label").select(
        "label", F.explode_outer("terms").alias("term")
    )
    class_counts = [
        F.count_if(F.col("label") == label).alias(f"n{label}") for label in (0, 1)
    ]
    if vocabulary is not None:
        terms = vocabulary.select("term")
        in_vocabulary = join_lookup(occurrences, terms, "term", "left_semi")
        occurrences = in_vocabulary.unionByName(terms, allowMissingColumns=True)
    return occurrences.dropna(subset="term").groupBy("term").agg(*class_counts)


def with_log_probabilities(
    counts: DataFrame, total0: Column, total1: Column
) -> DataFrame:
    """Add the smoothed ``log_p0`` and ``log_p1`` to term counts, given both class totals."""
    return counts.withColumns(
        {
            f"log_p{label}": F.log(
                (F.col(f"n{label}").cast("double") + TERM_SMOOTHING)
                / (total + TOTAL_SMOOTHING)
            )
            for label, total in enumerate((total0, total1))
        }
    )


def _class_totals(condition: Column) -> list[Column]:
    return [
        F.zeroifnull(F.sum(F.when(condition, F.col(column).cast("double"))))
        for column in ("n0", "n1")
    ]


def fit(documents: DataFrame, vocabulary: DataFrame | None = None) -> NaiveBayesModel:
    """Train in one pass over the labelled documents. Documents without terms still count towards the prior."""
    if vocabulary is not None:
        sentinel = local_frame(
            documents.sparkSession, [(text.EVERY_TEXT,)], "term STRING"
        )
        vocabulary = vocabulary.select("term").union(sentinel)
    with_sentinel = documents.withColumn(
        "terms", F.array_append("terms", text.EVERY_TEXT)
    )
    counts = materialize(class_term_counts(with_sentinel, vocabulary))
    is_term = F.col("term") != text.EVERY_TEXT
    total0, total1, n_negative, n_positive = counts.agg(
        *_class_totals(is_term), *_class_totals(~is_term)
    ).first()
    terms = with_log_probabilities(counts.filter(is_term), F.lit(total0), F.lit(total1))
    if not n_negative + n_positive:
        return NaiveBayesModel(terms.limit(0), None)
    return NaiveBayesModel(terms, n_positive / (n_negative + n_positive))


def from_pretrained_counts(sentiment_terms: DataFrame) -> NaiveBayesModel:
    """Build a model from ``term, neg_count, pos_count``.

    Document counts are unavailable, so the prior is the positive fraction of the term counts.
    """
    counts = sentiment_terms.select(
        "term", F.col("neg_count").alias("n0"), F.col("pos_count").alias("n1")
    )
    neg_total, pos_total = counts.agg(*_class_totals(F.lit(True))).first()
    prior = pos_total / (neg_total + pos_total) if neg_total + pos_total else 0.5
    return NaiveBayesModel(
        with_log_probabilities(counts, F.lit(neg_total), F.lit(pos_total)), prior
    )


def merge_pretrained_counts(
    existing_counts: DataFrame, documents: DataFrame
) -> DataFrame:
    """Upsert the term counts of labelled documents into ``term, neg_count, pos_count, outcome``.

    ``outcome`` stays relative to the original counts, so incremental merges are equivalent to a single one.
    """
    merged = existing_counts.join(class_term_counts(documents), "term", "full")
    outcome = (
        F.when(F.isnull("outcome"), "inserted")
        .when((F.col("outcome") == "unchanged") & F.isnotnull("n0"), "updated")
        .otherwise(F.col("outcome"))
    )
    return merged.select(
        "term",
        (F.zeroifnull("neg_count") + F.zeroifnull("n0")).alias("neg_count"),
        (F.zeroifnull("pos_count") + F.zeroifnull("n1")).alias("pos_count"),
        outcome.alias("outcome"),
    )


def compute_evidence(
    documents: DataFrame, model_terms: DataFrame, model_keys: Sequence[str] = ()
) -> DataFrame:
    """Replace each document's terms with ``matched_terms`` and ``evidence``, the log-likelihood ratio for class 1.

    ``model_keys`` are extra join keys, present in both DataFrames, that identify the model when one
    table holds several.
    """
    passthrough_columns = [column for column in documents.columns if column != "terms"]
    occurrences = documents.select(
        *passthrough_columns, F.explode_outer("terms").alias("term")
    )
    log_ratios = model_terms.selectExpr(
        *model_keys, "term", "log_p1 - log_p0 AS leaning", "double(n0) + n1 AS uses"
    )
    joined = join_terms(occurrences, log_ratios, [*model_keys, "term"])
    return joined.groupBy(*passthrough_columns).agg(
        F.count("leaning").cast("int").alias("matched_terms"),
        F.zeroifnull(F.sum("leaning")).alias("evidence"),
    )


def predict_labels(evidence_df: DataFrame, prior_log_odds: Column) -> DataFrame:
    """Convert ``evidence`` to ``log_odds``, ``label`` and ``rating``. Infinite log odds are returned as null."""
    log_odds = F.round(prior_log_odds + F.col("evidence"), TIE_DECIMALS)
    label = (log_odds > TIE_TOLERANCE).cast("int")
    return evidence_df.withColumns(
        {
            "log_odds": F.when(F.abs(log_odds) < math.inf, log_odds),
            "label": label,
            "rating": label_to_rating(label),
        }
    ).drop("evidence")


def _compute_model_evidence(
    documents: DataFrame, model: NaiveBayesModel
) -> tuple[DataFrame, Column]:
    if model.prior is None:
        return compute_evidence(documents.limit(0), model.terms), F.lit(0.0)
    return compute_evidence(documents, model.terms), F.lit(
        prior_to_log_odds(model.prior)
    )


def classify(documents: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Add ``matched_terms, log_odds, label, rating`` to each document, falling back to the prior if no terms match."""
    return predict_labels(*_compute_model_evidence(documents.drop("label"), model))


def score_sentiment(
    comments: DataFrame,
    model: NaiveBayesModel,
    bounds: Sequence[float] = SENTIMENT_BOUNDS,
) -> DataFrame:
    """Replace each comment's body with ``sentiment``, the probability of class 1, and a ``rating`` of 1 to 5."""
    # A task holds an aggregation buffer per comment, so repartition to keep comments per task bounded as the corpus grows.
    evidence_df, prior_log_odds = _compute_model_evidence(
        _with_terms(repartition_texts(comments, "doc_id", "body")), model
    )
    sentiment = F.round(
        1 / (1 + F.exp(-(prior_log_odds + F.col("evidence")))), TIE_DECIMALS
    )
    scored = evidence_df.withColumn("sentiment", sentiment).drop(
        "matched_terms", "evidence"
    )
    return scored.withColumn("rating", sentiment_to_rating(F.col("sentiment"), bounds))


def self_train(
    documents: DataFrame,
    vocabulary: DataFrame,
    n_iterations: int,
    confidence_threshold: float,
) -> DataFrame:
    """Classify the unlabelled documents after iteratively retraining on high-confidence pseudo-labels.

    Each iteration reselects the documents whose absolute log odds exceed ``confidence_threshold``;
    ``adopted`` flags those selected in the last one. The result is empty unless both classes have
    labelled documents.
    """
    labelled = documents.dropna(subset="label").select("label", "terms")
    unlabelled = filter_unlabelled(documents).select("doc_id", "label", "terms")
    model = fit(labelled, vocabulary)
    if model.prior in (None, 0, 1):
        unlabelled, n_iterations = unlabelled.limit(0), 0
    pseudo_labelled = unlabelled
    for _ in range(n_iterations):
        predictions = classify(
            unlabelled.withColumn("kept_terms", F.col("terms")), model
        )
        confident_label = F.when(
            F.abs("log_odds") > confidence_threshold, F.col("label")
        )
        pseudo_labelled = predictions.select(
            "doc_id", confident_label.alias("label"), F.col("kept_terms").alias("terms")
        )
        model = fit(labelled.unionByName(pseudo_labelled.drop("doc_id")), vocabulary)
    return classify(pseudo_labelled.withColumn("adopted", F.isnotnull("label")), model)
