"""Class balancing and evaluation for the comment classifiers."""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starshelf.functions.numeric import sum_counts
from starshelf.functions.stars import STAR_LEVELS, sentiment_to_rating
from starshelf.operators import naive_bayes, vocabulary
from starshelf.operators.lookups import join_lookup
from starshelf.operators.ranking import add_row_numbers, add_running_totals
from starshelf.scratch import materialize

# Number of leading bits of the sampling hash that determine its histogram bucket.
SAMPLING_BUCKET_BITS = 12


def balance_classes(labelled: DataFrame, seed: int) -> DataFrame:
    """Keep the whole minority class and uniformly downsample the majority class to the same size.

    Comments are sampled by a hash of their id, so the result does not depend on row order. A histogram locates
    the hash bucket that contains the cutoff, and only that bucket is sorted; the comments are then just filtered.
    """
    sample_hash = F.xxhash64("doc_id", F.lit(seed))
    bucket = F.shiftright(sample_hash, 64 - SAMPLING_BUCKET_BITS)
    class_counts = [
        F.count_if(F.col("label") == label).alias(f"n{label}") for label in (0, 1)
    ]
    histogram = sorted(
        labelled.groupBy(bucket.alias("range")).agg(*class_counts).collect()
    )
    class_sizes = [sum(row[f"n{label}"] for row in histogram) for label in (0, 1)]
    if min(class_sizes) == 0:
        return labelled.limit(0)
    majority_label = int(class_sizes[1] > class_sizes[0])
    bucket_offsets = list(
        accumulate((row[f"n{majority_label}"] for row in histogram), initial=0)
    )
    cutoff_idx = bisect_left(bucket_offsets, min(class_sizes)) - 1

    is_majority = F.col("label") == majority_label
    candidates = labelled.filter(
        is_majority & (bucket == histogram[cutoff_idx]["range"])
    ).select(sample_hash.alias("lot"), "doc_id")
    ranked = add_row_numbers(
        candidates, ["lot", "doc_id"], "place", start=bucket_offsets[cutoff_idx] + 1
    )
    cutoff = ranked.filter(F.col("place") == min(class_sizes)).first()
    return labelled.filter(
        ~is_majority
        | (sample_hash < cutoff["lot"])
        | ((sample_hash == cutoff["lot"]) & (F.col("doc_id") <= cutoff["doc_id"]))
    )


def fold_index(n_folds: int) -> Column:
    """Return a column that assigns each document to exactly one cross-validation fold."""
    return F.pmod("doc_id", F.lit(n_folds)).cast("int").alias("fold")


def _build_variant_models(counts: DataFrame, variant_col: str) -> DataFrame:
    """Build the term tables of several models over capped vocabularies, one per value of ``variant_col``."""
    model_window = Window.partitionBy(variant_col)
    return materialize(
        naive_bayes.with_log_probabilities(
            counts, F.sum("n0").over(model_window), F.sum("n1").over(model_window)
        )
    )


def _leave_fold_out_counts(
    documents: DataFrame, terms: DataFrame, folds: list[int]
) -> DataFrame:
    """Return ``fold, term, n0, n1``, where each fold's counts are taken over all the other folds."""
    occurrences = documents.select("fold", "truth", F.explode("terms").alias("term"))
    placeholders = terms.withColumn("fold", F.explode(F.lit(folds).cast("array<int>")))
    fold_counts = (
        join_lookup(occurrences, terms, "term", "left_semi")
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("fold", "term")
        .agg(
            *(
                F.count_if(F.col("truth") == label).alias(f"n{label}")
                for label in (0, 1)
            )
        )
    )
    return fold_counts.withColumns(
        {
            name: F.sum(name).over(Window.partitionBy("term")) - F.col(name)
            for name in ("n0", "n1")
        }
    )


def cross_validate(
    documents: DataFrame, vocabulary_terms: DataFrame, n_folds: int
) -> DataFrame:
    """Compute the confusion matrix, accuracy and F1 for each fold of the labelled documents.

    Counts are additive, so each fold's model is the total minus that fold, and a single pass trains them all.
    """
    labelled = documents.dropna(subset="label").select(
        "doc_id", fold_index(n_folds), F.col("label").alias("truth"), "terms"
    )
    fold_sizes = (
        labelled.groupBy("fold")
        .agg(F.count("*").alias("n"), F.sum("truth").alias("n_positive"))
        .collect()
    )
    n_total = sum(row["n"] for row in fold_sizes)
    n_positive = sum(row["n_positive"] for row in fold_sizes)
    priors = {
        row["fold"]: (n_positive - row["n_positive"]) / (n_total - row["n"])
        for row in fold_sizes
        if row["n"] < n_total
    }
    prior_log_odds = F.lit(
        [
            naive_bayes.prior_to_log_odds(priors.get(fold, 0.5))
            for fold in range(n_folds)
        ]
    )

    models = _build_variant_models(
        _leave_fold_out_counts(labelled, vocabulary_terms.select("term"), list(priors)),
        "fold",
    )
    evidence = naive_bayes.compute_evidence(
        labelled.filter(F.col("fold").isin(list(priors))), models, ["fold"]
    )
    predictions = naive_bayes.predict_labels(evidence, prior_log_odds[F.col("fold")])
    outcomes = {"tp": (1, 1), "fp": (1, 0), "tn": (0, 0), "fn": (0, 1)}
    confusion = predictions.groupBy("fold").agg(
        *(
            F.count_if(
                (F.col("label") == predicted) & (F.col("truth") == actual)
            ).alias(outcome)
            for outcome, (predicted, actual) in outcomes.items()
        )
    )
    tp, fp, tn, fn = map(F.col, outcomes)
    accuracy = (tp + tn) / (tp + fp + tn + fn)
    f1 = F.try_divide(2 * tp, 2 * tp + fp + fn)
    return confusion.withColumns({"accuracy": accuracy, "f1": f1})


def sweep_vocabulary_caps(
    train_set: DataFrame, test_set: DataFrame, caps: Sequence[int]
) -> DataFrame:
    """Compute test-set coverage and accuracy for each vocabulary cap. Terms are counted and ranked only once."""
    exploded_caps = F.explode(F.lit(list(caps))).alias("cap")
    prior = naive_bayes.class_prior(train_set).first()["prior"]
    counts = naive_bayes.class_term_counts(train_set).withColumn(
        "freq", F.col("n0") + F.col("n1")
    )
    ranked = vocabulary.cap_terms(counts, max(caps)).select("*", exploded_caps)
    models = _build_variant_models(ranked.filter(F.col("rank") <= F.col("cap")), "cap")
    n_ranked = models.filter(F.col("cap") == max(caps)).count()

    test_rows = test_set.select(
        "doc_id", F.col("label").alias("truth"), "terms", exploded_caps
    )
    predictions = naive_bayes.predict_labels(
        naive_bayes.compute_evidence(test_rows, models, ["cap"]),
        F.lit(naive_bayes.prior_to_log_odds(prior or 0)),
    )

    def build_metrics(cap: int) -> Column:
        matches_cap = F.col("cap") == cap
        return F.struct(
            F.lit(cap).alias("cap"),
            F.lit(min(cap, n_ranked)).alias("n_terms"),
            F.count_if(matches_cap).alias("n_test"),
            F.count_if(matches_cap & (F.col("matched_terms") > 0)).alias("n_covered"),
            F.count_if(matches_cap & (F.col("label") == F.col("truth"))).alias(
                "n_correct"
            ),
        )

    metrics = predictions.agg(F.array(*map(build_metrics, caps)).alias("caps")).select(
        F.inline("caps")
    )
    metrics = metrics.withColumn("accuracy", F.try_divide("n_correct", "n_test"))
    return metrics.limit(0) if prior is None else metrics


def calibrate_bounds(scored: DataFrame) -> DataFrame:
    """Compare ``sentiment`` with the true star ``level`` at each of the four thresholds between levels.

    The exact quantile and the area under the ROC curve both come from running totals over the
    distinct scores, which avoids a pairwise comparison of comments.
    """
    thresholds = STAR_LEVELS[:-1]
    low_cols = [f"low{k}" for k in thresholds]
    score_counts = scored.groupBy("sentiment").agg(
        F.count("*").alias("n"),
        *(
            F.count_if(F.col("level") <= k).alias(low_col)
            for k, low_col in zip(thresholds, low_cols)
        ),
    )
    cumulative_counts = add_running_totals(
        score_counts, ["sentiment"], ["n", *low_cols]
    )
    totals = cumulative_counts.agg(
        *(sum_counts(name).alias(name) for name in ("n", *low_cols))
    ).first()

    def build_metrics(k: int, low_col: str) -> Column:
        n_low = totals[low_col]
        n_high = totals["n"] - totals[low_col]
        concordant_pairs = (F.col("n") - F.col(low_col)) * (
            F.col(f"{low_col}_so_far") - F.col(low_col) / 2
        )
        reaches_quantile = (F.col("n_so_far") >= n_low) & F.lit(n_low > 0)
        return F.struct(
            F.lit(k).alias("k"),
            F.lit(n_low).cast("bigint").alias("n_low"),
            F.lit(n_high).cast("bigint").alias("n_high"),
            sum_counts(
                F.when(sentiment_to_rating(F.col("sentiment")) <= k, F.col("n"))
            ).alias("n_bucketed_low"),
            F.min(F.when(reaches_quantile, F.col("sentiment"))).alias("upper_bound"),
            F.try_divide(F.sum(concordant_pairs), F.lit(float(n_low * n_high))).alias(
                "auc"
            ),
        )

    return cumulative_counts.agg(
        F.array(*map(build_metrics, thresholds, low_cols)).alias("cuts")
    ).select(F.inline("cuts"))
