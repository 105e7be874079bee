"""Toxicity scoring on deobfuscated text, using a lexicon and a calibration learned from labels."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.llm.arrays import split_batches
from starshelf.llm.character_model import (
    counts_from_table,
    counts_to_table,
    fit_character_model,
)
from starshelf.llm.deobfuscation import deobfuscate
from starshelf.llm.frames import select_id_and_text, ensure_parallelism, stored
from starshelf.llm.workers import apply_text_udf, broadcast_model
from starshelf.operators.partitioning import task_count
from starshelf.operators.ranking import top_per_group
from starshelf.sources.versions import VersionedFolder

THRESHOLD = 0.7
BATCH_BYTES = 4 << 20
# A word's terms are the word with a trailing space, plus its prefixes of these lengths.
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
N_FEATURES = 3
N_FOLDS = 5
L2_PENALTY = 0.1
NEWTON_STEPS = 30


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. At most ``rows_per_class`` labelled documents per class are sampled, by hash.

    A term is added to the lexicon if it is at least ``min_ratio`` times as frequent in toxic texts, with a
    likelihood-ratio statistic of at least ``min_significance``. Only the ``max_terms`` most frequent are considered.
    """

    rows_per_class: int = 10_000
    min_ratio: float = 10.0
    min_significance: float = 20.0
    max_terms: int = 100_000


class Lexicon(NamedTuple):
    terms: pa.Array
    weights: np.ndarray

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return the intercept, log lexicon score and log word count of each deobfuscated text. A word takes
        the maximum weight of its terms, and repeated occurrences are scaled sublinearly.
        """
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        padded = pc.binary_join_element_wise(words.dictionary, "", " ")
        weights = np.zeros(len(padded))
        term_weights = np.append(self.weights, 0)
        for terms in (
            padded,
            *(pc.utf8_slice_codeunits(padded, 0, n) for n in STEM_LENGTHS),
        ):
            weights = np.maximum(
                weights,
                term_weights[
                    pc.index_in(terms, value_set=self.terms).fill_null(-1).to_numpy()
                ],
            )
        word_ids = words.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        hits = np.flatnonzero((weights > 0)[word_ids])
        pairs, counts = np.unique(
            np.searchsorted(offsets, hits, "right") - 1 << 32 | word_ids[hits],
            return_counts=True,
        )
        lexicon_scores = np.bincount(
            pairs >> 32, weights[pairs & 0xFFFFFFFF] * np.sqrt(counts), len(texts)
        )
        return np.stack(
            (np.ones(len(texts)), np.log1p(lexicon_scores), np.log1p(np.diff(offsets))),
            1,
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class ToxicityModel:
    characters: Callable[[], np.ndarray]
    lexicon: Lexicon
    coefficients: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityModel":
        version = VersionedFolder(spark, folder).current()
        counts, terms = (
            version.table(name).toArrow() for name in ("characters", "lexicon")
        )
        lexicon = Lexicon(terms["term"].combine_chunks(), terms["weight"].to_numpy())
        char_model = broadcast_model(spark, np.asarray, counts_from_table(counts))
        return cls(char_model, lexicon, np.array(version.notes["coefficients"]))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Publish all three components as the folder's next version, so that later batches get comparable scores."""
        tables = {
            "characters": spark.createDataFrame(counts_to_table(self.characters())),
            "lexicon": spark.createDataFrame(
                pa.table({"term": self.lexicon.terms, "weight": self.lexicon.weights})
            ),
        }
        VersionedFolder(spark, folder).publish(
            tables, coefficients=self.coefficients.tolist()
        )

    def restored(self, text: Column | str = "text") -> Column:
        return _deobfuscate_column(self.characters, text)

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic, assuming equal class priors.

        Null and empty texts are scored as having no lexicon matches. If the labels lacked a class, all scores are 0.5.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    self.lexicon.features(deobfuscate(texts, self.characters()))
                    @ self.coefficients
                )
            )

        return apply_text_udf(score_batch, text, "double", BATCH_BYTES)

    def classify(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0) per row."""
        scored = ensure_parallelism(docs).select("doc_id", self.score().alias("score"))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _deobfuscate_column(
    char_model: Callable[[], np.ndarray], text: Column | str
) -> Column:
    return apply_text_udf(
        lambda texts: deobfuscate(texts, char_model()), text, "string", BATCH_BYTES
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, rows_per_class: int
) -> DataFrame:
    """Return a bounded sample, deduplicated by text, with a ``toxic`` label and a ``fold`` for each row."""
    doc_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .dropna()
    )
    clean, toxic = (
        doc_labels.filter(f"toxic = {c}")
        .orderBy(F.xxhash64("doc_id"))
        .limit(rows_per_class)
        for c in (0, 1)
    )
    labelled = (
        select_id_and_text(docs)
        .join(F.broadcast(clean.union(toxic)), "doc_id")
        .withColumn("hash", F.xxhash64("text"))
    )
    deduped_by_id = top_per_group(labelled, ["doc_id"], ["hash"], 1)
    deduped_by_text = top_per_group(deduped_by_id, ["hash"], [F.desc("toxic")], 1)
    return deduped_by_text.select(
        "text", "toxic", F.pmod("hash", N_FOLDS).cast("int").alias("fold")
    )


def _count_terms(
    examples: DataFrame, config: TrainingConfig
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the candidate toxic terms, their counts by class and fold, and the corresponding total word counts.

    Each word is counted once per text, so that a single text cannot promote a term by repeating it.
    """
    strata = {
        f"n_{label}_{fold}": f"toxic = {label} AND fold = {fold}"
        for label in (0, 1)
        for fold in range(N_FOLDS)
    }
    words = examples.select(
        "toxic",
        "fold",
        F.explode(F.array_distinct(F.split("restored", " "))).alias("word"),
    )
    by_word = (
        words.filter("word != ''")
        .groupBy("word")
        .agg(*(F.count_if(F.expr(c)).alias(n) for n, c in strata.items()))
    )
    padded = F.concat("word", F.lit(" "))
    terms = F.array_distinct(
        F.array(padded, *(F.substring(padded, 1, n) for n in (0, *STEM_LENGTHS)))
    )
    sums = [F.sum(name).alias(name) for name in strata]
    by_term = by_word.withColumn("term", F.explode(terms)).groupBy("term").agg(*sums)
    n_clean, n_toxic = (
        sum(F.col(f"n_{label}_{fold}") for fold in range(N_FOLDS)) for label in (0, 1)
    )
    by_term = stored(by_term.filter((n_toxic > 2) | (F.col("term") == "")))

    totals = np.array(
        by_term.filter("term = ''").drop("term").first() or [0] * len(strata)
    ).reshape(2, N_FOLDS)
    min_odds = config.min_ratio / 2 * totals[1].sum() / max(totals[0].sum(), 1)
    candidates = (
        by_term.filter(n_toxic >= n_clean * float(min_odds))
        .orderBy(n_toxic.desc(), "term")
        .limit(config.max_terms)
    )
    table = candidates.toArrow()
    counts = np.array([table[name].to_numpy() for name in strata]).reshape(
        2, N_FOLDS, len(table)
    )
    return table["term"].combine_chunks(), counts, totals


def _build_lexicon(
    terms: pa.Array, counts: np.ndarray, totals: np.ndarray, config: TrainingConfig
) -> Lexicon:
    """Select the significant terms and weight each by the log ratio of its toxic rate to its clean rate."""
    counts = counts.sum(1)
    class_shares = ((totals.sum(1) + 1) / (totals.sum() + 2))[:, None]
    expected = np.maximum(counts.sum(0), 1) * class_shares
    significance = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(0)
    clean_rate, toxic_rate = counts / class_shares + 1
    ratio = toxic_rate / clean_rate
    selected = (ratio >= config.min_ratio) & (significance >= config.min_significance)
    return Lexicon(terms.filter(selected), np.log(ratio[selected]))


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with balanced class weights using Newton's method."""
    coefficients = np.zeros(features.shape[1])
    class_counts = np.bincount(labels, minlength=2)
    for _ in range(NEWTON_STEPS if class_counts.all() else 0):
        weights = class_counts.min() / class_counts[labels]
        scores = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (scores - labels)) + L2_PENALTY * coefficients
        )
        hessian = (
            features.T * (weights * scores * (1 - scores))
        ) @ features + L2_PENALTY * np.eye(len(coefficients))
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the character model on all texts, and the classifier on the deobfuscated labelled texts.

    ``labels`` has ``doc_id`` and ``toxic``. Null ids and labels other than 0 and 1 are ignored, and a
    text with both labels counts as toxic. Calibration uses out-of-fold features: each text is scored
    with a lexicon built without it, as unseen texts will be.
    """
    spark = docs.sparkSession
    char_model = broadcast_model(spark, np.asarray, fit_character_model(docs))
    sample = _sample_training_examples(docs, labels, config.rows_per_class).repartition(
        min(task_count(spark), 16)
    )
    examples = stored(
        sample.select(
            "toxic", "fold", _deobfuscate_column(char_model, "text").alias("restored")
        )
    )
    terms, counts, totals = _count_terms(examples, config)
    out_of_fold_lexicons = [
        _build_lexicon(
            terms, np.delete(counts, fold, 1), np.delete(totals, fold, 1), config
        )
        for fold in range(N_FOLDS)
    ]

    def compute_out_of_fold_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES, "restored"):
            for fold, lexicon in enumerate(out_of_fold_lexicons):
                held_out = batch.filter(pc.equal(batch["fold"], fold))
                features = pa.array(
                    list(lexicon.features(held_out["restored"])), pa.list_(pa.float64())
                )
                yield pa.record_batch(
                    {"toxic": held_out["toxic"].cast(pa.int32()), "features": features}
                )

    rows = sorted(
        examples.mapInArrow(
            compute_out_of_fold_features, "toxic int, features array<double>"
        ).collect()
    )
    features = np.array([row.features for row in rows]).reshape(-1, N_FEATURES)
    targets = np.array([row.toxic for row in rows], int)
    return ToxicityModel(
        char_model,
        _build_lexicon(terms, counts, totals, config),
        _fit_logistic_regression(features, targets),
    )
