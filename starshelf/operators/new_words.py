"""Discovery of out-of-vocabulary Chinese words.

The segmenter splits an unknown word into several tokens. Two statistics identify such phrases:
their tokens co-occur far more often than chance (normalised mutual information; Bouma, 2009), and
the phrase as a whole has many different neighbours (branching entropy; Jin and Tanaka-Ishii, 2006).
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.functions import text
from starshelf.functions.numeric import sum_counts
from starshelf.operators import segmentation
from starshelf.operators.lookups import join_lookup, sample_for_skew_detection
from starshelf.operators.partitioning import repartition_if_small
from starshelf.scratch import materialize

# Minimum cohesion (normalised PMI) and branching entropy for a phrase of any length to count as a word.
MIN_COHESION = 0.5
MIN_ENTROPY = 1.0
# Maximum phrase length in tokens for the first pass. It doubles as long as any phrase can be extended.
INITIAL_MAX_PHRASE_LENGTH = 4
# A character repeated three or more times, as in laughter, is treated as a separator rather than a word.
REPEATED_CHAR_PATTERN = r"(.)\1\1++"


def _slice_phrase(
    tokens: Column | str, start: Column | int, length: Column | int
) -> Column:
    return F.array_join(F.slice(tokens, start, length), " ")


def _extract_phrases(runs: DataFrame, min_length: int, max_length: int) -> DataFrame:
    """Extract the n-grams in the length range at each run's ``starts``, with the token ``before`` and ``after`` each."""
    start, length = F.col("start"), F.col("length")
    available_length = F.least(F.size("words") - start + 1, F.lit(max_length))
    starts = runs.withColumn("start", F.explode("starts")).filter(
        available_length >= min_length
    )
    return starts.withColumn(
        "length", F.explode(F.sequence(F.lit(min_length), available_length))
    ).select(
        *("doc_id", "copies", "start", "length"),
        _slice_phrase("words", start, length).alias("phrase"),
        F.get("words", start - 2).alias("before"),
        F.get("words", start + length - 1).alias("after"),
    )


def _find_extendable_starts(occurrences: DataFrame) -> DataFrame:
    """Return, per run, the ``starts`` of the phrases that could be the prefix of a longer word.

    A phrase cannot have more distinct left neighbours than its prefix, so prefixes with too few are
    pruned. Phrases that consist mostly of repeated tokens are dropped as noise.
    """
    n_neighbours = F.count_distinct("before") + F.count_if(F.isnull("before"))
    has_diverse_tokens = 2 * F.size(F.array_distinct(F.split("phrase", " "))) >= F.col(
        "length"
    )
    neighbour_counts = (
        occurrences.filter(has_diverse_tokens)
        .groupBy("phrase")
        .agg(n_neighbours.alias("n"))
    )
    prefixes = neighbour_counts.filter(F.col("n") >= math.exp(MIN_ENTROPY)).select(
        "phrase"
    )
    return (
        join_lookup(occurrences, prefixes, "phrase")
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("starts"))
    )


def _find_frequent_phrases(
    runs: DataFrame, min_count: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``phrase, n, n_uses`` for the frequent phrases, and the occurrences of the multi-token ones."""
    counts, occurrences, min_length, max_length = [], [], 1, INITIAL_MAX_PHRASE_LENGTH
    active_runs = runs.withColumn("starts", F.sequence(F.lit(1), F.size("words")))
    while not counts or not active_runs.isEmpty():
        phrases, sample = (
            _extract_phrases(df, min_length, max_length)
            for df in (active_runs, sample_for_skew_detection(active_runs))
        )
        phrase_counts = phrases.groupBy("phrase").agg(
            F.count("*").alias("n"), F.sum("copies").alias("n_uses")
        )
        counts.append(materialize(phrase_counts.filter(F.col("n") >= min_count)))
        frequent = join_lookup(
            phrases.filter("length > 1"),
            counts[-1].select("phrase"),
            "phrase",
            "left_semi",
            sample,
        )
        occurrences.append(materialize(frequent))
        active_runs = materialize(
            runs.join(
                _find_extendable_starts(
                    occurrences[-1].filter(F.col("length") == max_length)
                ),
                "doc_id",
            )
        )
        min_length, max_length = max_length + 1, 2 * max_length
    return reduce(DataFrame.union, counts), reduce(DataFrame.union, occurrences)


def _filter_by_cohesion(counts: DataFrame, n_tokens: int) -> DataFrame:
    """Return ``phrase, n_uses, cohesion`` for phrases whose normalised PMI reaches ``MIN_COHESION`` at every split."""
    head = _slice_phrase("pieces", 1, F.col("joint"))
    tail = _slice_phrase("pieces", F.col("joint") + 1, F.size("pieces"))
    splits = (
        counts.withColumn("pieces", F.split("phrase", " "))
        .filter(F.size("pieces") > 1)
        .withColumn("joint", F.explode(F.sequence(F.lit(1), F.size("pieces") - 1)))
        .select("phrase", "n", "n_uses", head.alias("head"), tail.alias("tail"))
    )
    for part in ("head", "tail"):
        splits = join_lookup(
            splits, counts.drop("n_uses").toDF(part, f"n_{part}"), part
        )
    npmi = F.log(F.col("n") / F.col("n_head") * (n_tokens / F.col("n_tail"))) / F.log(
        n_tokens / F.col("n")
    )
    cohesion_scores = splits.groupBy("phrase", "n_uses").agg(
        F.min(npmi).alias("cohesion")
    )
    return cohesion_scores.filter(F.col("cohesion") >= MIN_COHESION)


def _compute_branching_entropy(occurrences: DataFrame) -> DataFrame:
    """Return the lower of each phrase's left and right ``entropy``. Every run boundary counts as a distinct neighbour."""
    neighbours = occurrences.unpivot("phrase", ["before", "after"], "side", "piece")
    neighbour_counts = neighbours.groupBy("phrase", "side", "piece").count()
    weighted_log_sum = F.sum(
        F.when(F.isnotnull("piece"), F.col("count") * F.log("count")).otherwise(0.0)
    )
    entropy = F.log(F.sum("count")) - weighted_log_sum / F.sum("count")
    entropy_per_side = neighbour_counts.groupBy("phrase", "side").agg(
        entropy.alias("entropy")
    )
    return entropy_per_side.groupBy("phrase").agg(F.min("entropy").alias("entropy"))


def discover_words(
    comments: DataFrame, lexicon: DataFrame, min_count: int
) -> DataFrame:
    """Find words missing from the lexicon, returning ``word, n_uses, cohesion, entropy, freq, weight``.

    Identical character runs are deduplicated before scoring and applying ``min_count``, so duplicate
    posts and boilerplate do not produce false positives. ``n_uses`` includes the duplicates. ``freq`` is
    the word's relative frequency in the comments scaled to the lexicon's total, and ``weight`` is the
    negative log of that relative frequency.
    """
    run = F.explode(
        text.extract_han_runs(F.regexp_replace("body", REPEATED_CHAR_PATTERN, " "))
    )
    distinct_runs = (
        repartition_if_small(comments, "doc_id")
        .select(run.alias("body"))
        .groupBy("body")
        .agg(F.count("*").alias("copies"))
    )
    runs_with_ids = materialize(
        distinct_runs.withColumn("doc_id", F.monotonically_increasing_id())
    )
    runs = materialize(
        segmentation.segment(runs_with_ids, lexicon).join(
            runs_with_ids.drop("body"), "doc_id"
        )
    )
    n_tokens, n_raw_tokens = runs.agg(
        sum_counts(F.size("words")), sum_counts(F.size("words") * F.col("copies"))
    ).first()
    counts, occurrences = _find_frequent_phrases(runs, min_count)
    candidates = (
        _filter_by_cohesion(counts, n_tokens)
        .join(_compute_branching_entropy(occurrences), "phrase")
        .filter(F.col("entropy") >= MIN_ENTROPY)
    )

    words = candidates.groupBy(F.replace("phrase", F.lit(" ")).alias("word")).agg(
        F.sum("n_uses").alias("n_uses"),
        F.max("cohesion").alias("cohesion"),
        F.max("entropy").alias("entropy"),
    )
    relative_freq = F.col("n_uses") / n_raw_tokens
    lexicon_total = (
        lexicon.agg(F.sum(F.col("freq").cast("double"))).first()[0] or n_tokens
    )
    new_words = words.join(lexicon, "word", "left_anti")
    return materialize(
        new_words.withColumns(
            {
                "freq": F.ceil(relative_freq * lexicon_total),
                "weight": -F.log(relative_freq),
            }
        )
    )
