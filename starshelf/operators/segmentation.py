"""Dictionary-based Chinese word segmentation and keyword extraction.

A lexicon has the columns ``word, freq, weight``. If it fits the broadcast threshold, it is broadcast so
that the comments need no shuffle. Otherwise, a join finds the lexicon words that occur in each
comment. In both cases :mod:`word_cuts` selects the most probable segmentation from those words.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.functions import text
from starshelf.functions.numeric import rounded_sort_key
from starshelf.operators.keywords import KEYWORDS_PER_COMMENT
from starshelf.operators.lookups import (
    join_costly,
    join_lookup,
    sample_for_skew_detection,
)
from starshelf.operators.partitioning import (
    fits_broadcast,
    repartition_texts,
    repartition_if_small,
)
from starshelf.operators.ranking import (
    collect_in_rank_order,
    add_row_numbers,
    top_per_group,
)
from starshelf.operators.word_cuts import TrieSegmenter

DEFAULT_IDF = 1.0


def _split_script_runs(comments: DataFrame) -> DataFrame:
    runs = comments.select(
        "doc_id", text.extract_alnum_runs(F.col("body")).alias("runs")
    )
    return runs.withColumn("is_han", F.transform("runs", text.starts_with_han))


def _segment_by_broadcast(
    comments: DataFrame, entries: DataFrame, unknown: float
) -> DataFrame:
    broadcast_lexicon = comments.sparkSession.sparkContext.broadcast(
        dict(entries.collect())
    )

    @F.arrow_udf("array<string>")
    def segment_runs(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        segmenter = TrieSegmenter(broadcast_lexicon.value, unknown)
        for runs, is_han in batches:
            yield segmenter.cut(runs, is_han)

    return _split_script_runs(repartition_if_small(comments, "doc_id")).select(
        "doc_id", segment_runs("runs", "is_han").alias("words")
    )


def _segment_by_join(
    comments: DataFrame, entries: DataFrame, unknown: float
) -> DataFrame:
    word_lengths = sorted({1, *entries.agg(F.collect_set(F.length("word"))).first()[0]})

    def explode_substrings(df: DataFrame) -> DataFrame:
        windows = df.select(
            "doc_id",
            F.explode(text.extract_han_windows(F.col("body"), word_lengths[-1])).alias(
                "window"
            ),
        )
        spans = windows.withColumn("room", F.length("window")).withColumn(
            "length", F.explode(F.lit(word_lengths))
        )
        return spans.filter(F.col("length") <= F.col("room")).select(
            "doc_id", F.left("window", "length").alias("word")
        )

    @F.arrow_udf("array<string>")
    def segment_runs(
        runs: pa.Array, is_han: pa.Array, words: pa.Array, log_probs: pa.Array
    ) -> pa.Array:
        word_log_probs = dict(
            zip(words.flatten().to_pylist(), log_probs.flatten().to_pylist())
        )
        return TrieSegmenter(word_log_probs, unknown).cut(runs, is_han)

    partitioned = repartition_texts(comments, "doc_id", "body")
    matched_words = (
        join_lookup(
            explode_substrings(partitioned),
            entries,
            "word",
            sample=explode_substrings(sample_for_skew_detection(comments)),
        )
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("word", "log_probability")).alias("found"))
    )
    # Both sides are already partitioned by doc_id, so the sort-merge join needs no shuffle.
    joined = _split_script_runs(partitioned).join(
        matched_words.hint("merge"), "doc_id", "left"
    )
    return joined.select(
        "doc_id",
        segment_runs("runs", "is_han", "found.word", "found.log_probability").alias(
            "words"
        ),
    )


def segment(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Segment each comment into ``words``, in text order. Non-Han runs of letters and digits are not split."""
    unknown_log_prob = -math.log(
        lexicon.agg(F.sum(F.col("freq").cast("double"))).first()[0] or 1
    )
    han_words = lexicon.filter(text.is_han(F.col("word")))
    entries = han_words.select(
        "word", (F.log("freq") + unknown_log_prob).alias("log_probability")
    )
    segment_fn = _segment_by_broadcast if fits_broadcast(entries) else _segment_by_join
    return segment_fn(comments.select("doc_id", "body"), entries, unknown_log_prob)


def compute_median_idf(lexicon: DataFrame) -> float:
    """Return the exact median of the lexicon's weights, using the upper middle value for an even count."""
    weights = add_row_numbers(
        lexicon.select("weight", "word").dropna(), ["weight", "word"], "place"
    )
    median_row = weights.filter(F.col("place") == weights.count() // 2).first()
    return DEFAULT_IDF if median_row is None else median_row["weight"]


def _is_candidate(word: Column) -> Column:
    return F.length(word) >= 2


def extract_lexicon_keywords(
    comments: DataFrame, lexicon: DataFrame, top_n: int = KEYWORDS_PER_COMMENT
) -> DataFrame:
    """Return each comment's ``top_n`` words of two or more characters, ranked by TF-IDF."""
    term_counts = (
        segment(repartition_texts(comments, "doc_id", "body"), lexicon)
        .select("doc_id", F.filter("words", _is_candidate).alias("candidates"))
        .select(
            "doc_id",
            F.size("candidates").alias("n_all"),
            F.explode_outer("candidates").alias("word"),
        )
        .dropna(subset="word")
        .groupBy("doc_id", "n_all", "word")
        .count()
    )
    weighted = join_costly(
        term_counts, lexicon.select("word", "weight"), "word", "left"
    )
    idf = F.coalesce("weight", F.lit(compute_median_idf(lexicon)))
    scored = weighted.withColumn("score", idf * F.col("count") / F.col("n_all"))
    ranked = top_per_group(
        scored, ["doc_id"], [rounded_sort_key(F.col("score")).desc(), "word"], top_n
    )
    return ranked.select("doc_id", "rank", "word", "score")


def extract_lexicon_keyword_lists(
    comments: DataFrame, lexicon: DataFrame, top_n: int = KEYWORDS_PER_COMMENT
) -> DataFrame:
    """Replace each comment's body with a ranked, possibly empty ``keywords`` array from :func:`extract_lexicon_keywords`."""
    keyword_lists = (
        extract_lexicon_keywords(comments, lexicon, top_n)
        .groupBy("doc_id")
        .agg(collect_in_rank_order("word").alias("keywords"))
    )
    return (
        comments.drop("body")
        .join(keyword_lists, "doc_id", "left")
        .withColumn("keywords", F.coalesce("keywords", F.array()))
    )
