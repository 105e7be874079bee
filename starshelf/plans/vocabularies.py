"""Jobs that build, curate and analyze the classifier's vocabulary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.operators import keywords, vocabulary
from starshelf.operators.vocabulary import MAX_VOCABULARY_SIZE
from starshelf.scratch import materialize
from starshelf.sources import line_formats
from starshelf.sources.inputs import Inputs
from starshelf.sources.outputs import Outputs


def _training_frequencies(
    comments: DataFrame, weights: keywords.TermWeights
) -> DataFrame:
    training_docs = keywords.rated(comments).select("doc_id", "body")
    return vocabulary.keyword_frequencies(
        keywords.extract_keyword_rows(training_docs, weights)
    )


def _labelled_keyword_rows(inputs: Inputs, weights_dir: str | None) -> DataFrame:
    return keywords.extract_keyword_rows(
        keywords.with_label(inputs.table("book_comments")),
        inputs.term_weights(weights_dir),
    )


def keyword_frequency(
    spark: SparkSession, data_dir: str, weights_dir: str | None = None
) -> DataFrame:
    """For each term, count the stored rated comments in which it is a keyword."""
    inputs = Inputs(spark, data_dir)
    return _training_frequencies(
        inputs.table("book_comments"), inputs.term_weights(weights_dir)
    )


def rank_vocabulary(
    spark: SparkSession, data_dir: str, weights_dir: str | None = None
) -> DataFrame:
    """Rank all keywords of the stored rated comments by descending frequency."""
    return vocabulary.rank_terms(keyword_frequency(spark, data_dir, weights_dir))


def cap_vocabulary(
    spark: SparkSession,
    data_dir: str,
    weights_dir: str | None = None,
    cap: int = MAX_VOCABULARY_SIZE,
) -> DataFrame:
    """Return the ``cap`` most frequent keywords of the stored rated comments."""
    return vocabulary.cap_terms(keyword_frequency(spark, data_dir, weights_dir), cap)


def vocabulary_index(
    spark: SparkSession,
    data_dir: str,
    weights_dir: str | None = None,
    cap: int = MAX_VOCABULARY_SIZE,
) -> DataFrame:
    """Assign feature indices to the ``cap`` most frequent keywords of the stored rated comments."""
    return vocabulary.index_capped_terms(
        cap_vocabulary(spark, data_dir, weights_dir, cap).select("term"), cap
    )


def distinct_vocabulary(
    spark: SparkSession, data_dir: str, weights_dir: str | None = None
) -> DataFrame:
    """Assign a feature index to every keyword of the stored rated comments, with no vocabulary size limit."""
    return vocabulary.index_terms(
        keyword_frequency(spark, data_dir, weights_dir).select("term")
    )


def write_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weights_dir: str | None = None,
) -> DataFrame:
    """Write the ranked keywords of the stored rated comments as a vocabulary file, and read its lines back."""
    outputs = Outputs(spark, output_dir)
    outputs.replace_vocabulary_lines(rank_vocabulary(spark, data_dir, weights_dir))
    return Inputs(spark, outputs.root).table("vocabulary_lines")


def build_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build a vocabulary file from rated comment lines, ranked by keyword frequency.

    Term weights are fitted on both rated and unrated lines.
    """
    outputs = Outputs(spark, output_dir)
    comments = outputs.quarantine(
        "comment_lines", Inputs(spark, data_dir).comment_lines(), strict
    )
    ranked_terms = vocabulary.rank_terms(
        _training_frequencies(comments, keywords.fit_term_weights(comments))
    )
    outputs.replace_vocabulary_lines(ranked_terms)
    return ranked_terms.select("*", line_formats.format_vocabulary_line())


def curate_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weights_dir: str | None = None,
    cap: int = MAX_VOCABULARY_SIZE,
) -> DataFrame:
    """Write a vocabulary file of the most frequent non-blocked keywords, and flag those not in the active vocabulary."""
    inputs = Inputs(spark, data_dir)
    allowed_terms = vocabulary.remove_blocked_terms(
        keyword_frequency(spark, data_dir, weights_dir), inputs.table("blocked_terms")
    )
    top_terms = materialize(vocabulary.cap_terms(allowed_terms, cap))
    Outputs(spark, output_dir).replace_vocabulary_lines(top_terms)
    joined = top_terms.join(inputs.vocabulary(), "term", "left")
    return joined.select("rank", "term", "freq", F.isnull("term_id").alias("is_new"))


def in_vocab_terms(
    spark: SparkSession, data_dir: str, weights_dir: str | None = None
) -> DataFrame:
    """Return the stored comments' keywords that are in the active vocabulary, with their feature indices."""
    inputs = Inputs(spark, data_dir)
    known_keywords = vocabulary.filter_known_keywords(
        _labelled_keyword_rows(inputs, weights_dir), inputs.vocabulary()
    )
    return known_keywords.select("doc_id", "rank", "term", "term_id")


def out_of_vocab_terms(
    spark: SparkSession, data_dir: str, weights_dir: str | None = None
) -> DataFrame:
    """Report the keywords missing from the active vocabulary, with the number of comments affected by each."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.summarize_oov_terms(
        _labelled_keyword_rows(inputs, weights_dir), inputs.vocabulary()
    )


def term_count_vectors(
    spark: SparkSession, data_dir: str, weights_dir: str | None = None
) -> DataFrame:
    """Build the sparse document-term matrix of the stored comments over the active vocabulary."""
    inputs = Inputs(spark, data_dir)
    weights = inputs.term_weights(weights_dir)
    return vocabulary.build_sparse_vectors(
        inputs.table("book_comments"), weights, inputs.vocabulary()
    )


def polar_terms(
    spark: SparkSession, data_dir: str, top: int = 500, min_comments: int = 5
) -> DataFrame:
    """Select the terms that best discriminate five-star comments from the rest, to guide vocabulary curation."""
    labelled_comments = keywords.with_label(
        keywords.rated(Inputs(spark, data_dir).table("book_comments"))
    )
    return vocabulary.select_discriminative_terms(labelled_comments, top, min_comments)
