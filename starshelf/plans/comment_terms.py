"""Jobs for comment tokenization, word segmentation and keyword extraction."""

from pyspark.sql import DataFrame, SparkSession

from starshelf.operators import keywords, new_words, segmentation
from starshelf.operators.keywords import KEYWORDS_PER_COMMENT
from starshelf.sources import models
from starshelf.sources.inputs import Inputs
from starshelf.sources.outputs import Outputs


def _load_comment_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table("book_comments").select("doc_id", "body")


def tokenize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the terms in each stored comment: Han character bigrams, and whole words in other scripts."""
    return keywords.term_counts(_load_comment_bodies(spark, data_dir))


def term_idf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit IDF weights on all stored comments and save them for the keyword jobs."""
    weights = keywords.fit_term_weights(_load_comment_bodies(spark, data_dir))
    return models.save_term_weights(
        weights, Outputs(spark, output_dir).folder("term_weights")
    ).table


def extract_keywords(
    spark: SparkSession,
    data_dir: str,
    weights_dir: str | None = None,
    top: int = KEYWORDS_PER_COMMENT,
) -> DataFrame:
    """Extract each stored comment's top terms by TF-IDF, using saved or newly fitted weights."""
    weights = Inputs(spark, data_dir).term_weights(weights_dir)
    return keywords.extract_keyword_rows(
        _load_comment_bodies(spark, data_dir), weights, top
    ).select("doc_id", "rank", "term", "weight")


def labelled_keywords(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build a training set of labels and keyword lists from rated comment lines; IDF weights also use unrated lines."""
    comments = Outputs(spark, output_dir).quarantine(
        "comment_lines", Inputs(spark, data_dir).comment_lines(), strict
    )
    return keywords.extract_keyword_lists(
        keywords.with_label(keywords.rated(comments)),
        keywords.fit_term_weights(comments),
    )


def approx_frequent_terms(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.0005,
    max_error: float = 0.0001,
) -> DataFrame:
    """Estimate the most frequent terms across all stored comments, as candidates for the blocklist."""
    return keywords.estimate_frequent_terms(
        _load_comment_bodies(spark, data_dir), min_share, max_error
    )


def segment_comments(
    spark: SparkSession, data_dir: str, lexicon_dir: str | None = None
) -> DataFrame:
    """Segment each stored comment into its most probable sequence of lexicon words."""
    return segmentation.segment(
        _load_comment_bodies(spark, data_dir),
        Inputs(spark, data_dir).lexicon(lexicon_dir),
    )


def lexicon_keywords(
    spark: SparkSession,
    data_dir: str,
    lexicon_dir: str | None = None,
    top: int = KEYWORDS_PER_COMMENT,
) -> DataFrame:
    """Extract each stored comment's top words using the lexicon's weights, independently of other comments."""
    return segmentation.extract_lexicon_keywords(
        _load_comment_bodies(spark, data_dir),
        Inputs(spark, data_dir).lexicon(lexicon_dir),
        top,
    )


def discover_new_words(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, min_uses: int = 5
) -> DataFrame:
    """Find out-of-vocabulary Chinese words and names in the comments, and publish a lexicon extended with them."""
    lexicon = Inputs(spark, data_dir).table("lexicon")
    discovered_words = new_words.discover_words(
        _load_comment_bodies(spark, data_dir), lexicon, min_uses
    )
    extended_lexicon = lexicon.unionByName(
        discovered_words.select("word", "freq", "weight")
    )
    Outputs(spark, output_dir).folder("extended_lexicon").publish(
        {"lexicon": extended_lexicon}
    )
    return discovered_words
