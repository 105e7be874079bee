"""Jobs that convert unrated comments into ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.functions.numeric import sum_counts
from starshelf.functions.stars import SENTIMENT_BOUNDS
from starshelf.operators import keywords, naive_bayes, ratings, segmentation, vocabulary
from starshelf.operators.nearest_in_time import with_nearest_rating
from starshelf.scratch import materialize
from starshelf.sources import line_formats, models, text_files
from starshelf.sources.inputs import MAX_FILES_PER_INGEST, Inputs
from starshelf.sources.line_formats import UNRATED, accepted
from starshelf.sources.outputs import Outputs
from starshelf.sources.versions import VersionedFolder

# Schemas of the tables written for each batch of converted files.
BATCH_TABLE_SCHEMAS = {
    "files": "file_name STRING, n_lines BIGINT",
    "ratings": "doc_id BIGINT, file_name STRING, user_no STRING, item_id BIGINT, sentiment DOUBLE, rating INT",
    "quarantine": "doc_id BIGINT, file_name STRING, kind STRING, line_text STRING, reason STRING",
}


def rate_lines_by_keywords(
    inputs: Inputs, outputs: Outputs, strict: bool = False
) -> DataFrame:
    """Train the keyword model on the rated comment lines, save it and predict ratings for the unrated lines."""
    comments = outputs.quarantine("comment_lines", inputs.comment_lines(), strict)
    weights = keywords.fit_term_weights(comments)
    documents = materialize(
        naive_bayes.build_keyword_documents(comments, weights, *ratings.PAIR_COLUMNS)
    )
    fitted_model = naive_bayes.fit(documents, inputs.vocabulary())
    model = models.save_keyword_model(
        fitted_model, weights, outputs.folder("keyword_model")
    )
    return naive_bayes.classify(naive_bayes.filter_unlabelled(documents), model).drop(
        "log_odds", "label"
    )


def rate_lines_by_sentiment(
    inputs: Inputs,
    outputs: Outputs,
    strict: bool = False,
    model_dir: str | None = None,
    bounds: Sequence[float] = SENTIMENT_BOUNDS,
) -> DataFrame:
    """Predict ratings for the unrated comment lines with the pretrained sentiment model, or with a saved one."""
    comments = outputs.quarantine(
        "unrated_comment_lines", inputs.comment_lines(UNRATED), strict
    )
    comment_bodies = comments.select("doc_id", *ratings.PAIR_COLUMNS, "body")
    return naive_bayes.score_sentiment(
        comment_bodies, inputs.sentiment_model(model_dir), bounds
    )


def rate_stored_comments_with_both_models(inputs: Inputs) -> DataFrame:
    """Return the keys, timestamp, ``nb_rating`` and ``sentiment_rating`` of each stored unrated comment."""
    comments = inputs.table("book_comments")
    documents = materialize(
        naive_bayes.build_keyword_documents(comments, inputs.term_weights())
    )
    keyword_model = naive_bayes.fit(documents, inputs.vocabulary())
    keyword_predictions = naive_bayes.classify(
        naive_bayes.filter_unlabelled(documents), keyword_model
    )
    sentiment_predictions = naive_bayes.score_sentiment(
        keywords.unrated(comments).drop("stars"), inputs.sentiment_model()
    )
    return materialize(
        sentiment_predictions.selectExpr(
            "doc_id", *ratings.PAIR_COLUMNS, "posted_at", "rating AS sentiment_rating"
        ).join(
            keyword_predictions.selectExpr("doc_id", "rating AS nb_rating"),
            "doc_id",
            "left",
        )
    )


def ratings_from_nb(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Predict and append 1- or 5-star ratings for unrated comment lines, using a keyword model fitted on rated lines."""
    outputs = Outputs(spark, output_dir)
    derived_ratings = materialize(
        rate_lines_by_keywords(Inputs(spark, data_dir), outputs, strict)
    )
    outputs.append_rating_lines(derived_ratings)
    return derived_ratings


def ratings_from_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    bounds: Sequence[float] = SENTIMENT_BOUNDS,
    strict: bool = False,
) -> DataFrame:
    """Predict and append 1- to 5-star ratings for unrated comment lines from their sentiment, and report the count."""
    outputs = Outputs(spark, output_dir)
    derived_ratings = materialize(
        rate_lines_by_sentiment(
            Inputs(spark, data_dir), outputs, strict, model_dir, bounds
        )
    )
    outputs.append_rating_lines(derived_ratings)
    outputs.report("ratings_from_sentiment", n_converted=derived_ratings.count())
    return derived_ratings


def ratings_from_edited_words(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    edited_file: str | None = None,
    lexicon_dir: str | None = None,
    cap: int = vocabulary.MAX_VOCABULARY_SIZE,
    strict: bool = False,
) -> DataFrame:
    """Predict and append 1- or 5-star ratings for unrated comment lines, using an edited vocabulary of whole words.

    The lexicon keywords of the rated lines are ranked and written to ``vocabulary_lines``. A manually
    edited copy of that list can be passed as ``edited_file``, which is never modified. By default, the
    ranked list is used with blocked terms removed. The model is trained on the words in the first
    ``cap`` lines of the edited list.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    comments = keywords.with_label(
        outputs.quarantine("comment_lines", inputs.comment_lines(), strict),
        *ratings.PAIR_COLUMNS,
    )
    lexicon = inputs.lexicon(lexicon_dir)
    keyword_lists = segmentation.extract_lexicon_keyword_lists(comments, lexicon)
    documents = materialize(keyword_lists.withColumnRenamed("keywords", "terms"))
    term_occurrences = documents.dropna(subset="label").select(
        F.explode("terms").alias("term")
    )
    ranked_terms = vocabulary.rank_terms(
        vocabulary.keyword_frequencies(term_occurrences)
    )
    outputs.replace_vocabulary_lines(ranked_terms)
    if edited_file is None:
        allowed_terms = vocabulary.remove_blocked_terms(
            ranked_terms, inputs.table("blocked_terms")
        )
        edited_file = outputs.replace_vocabulary_lines(
            allowed_terms, "edited_vocabulary_lines"
        ).path
    edited_lines = text_files.build_line_table(
        "vocabulary_lines", text_files.read_raw_lines(spark, edited_file)
    )
    vocabulary_df = materialize(line_formats.parse_vocabulary(edited_lines, cap))

    model = models.save_word_model(
        naive_bayes.fit(documents, vocabulary_df), lexicon, outputs.folder("word_model")
    )
    predictions = naive_bayes.classify(
        vocabulary.with_known_terms(
            naive_bayes.filter_unlabelled(documents), vocabulary_df
        ),
        model,
    )
    derived_ratings = materialize(
        predictions.selectExpr(
            "doc_id", *ratings.PAIR_COLUMNS, "known_terms AS matched_words", "rating"
        )
    )
    outputs.append_rating_lines(derived_ratings)
    return derived_ratings


def converted_count(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Dry-run the sentiment conversion of unrated comment lines, returning the count and mean of the ratings."""
    inputs = Inputs(spark, data_dir)
    comment_bodies = accepted(inputs.comment_lines(UNRATED)).select("doc_id", "body")
    derived_ratings = naive_bayes.score_sentiment(
        comment_bodies, inputs.sentiment_model(model_dir)
    )
    return derived_ratings.agg(
        F.count("rating").alias("n_converted"), F.avg("rating").alias("mean_rating")
    )


def append_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    line_end: str = "\n",
) -> DataFrame:
    """Append the deduplicated stored ratings to a directory of rating files, and return all lines in that directory."""
    outputs = Outputs(spark, output_dir)
    outputs.append_rating_lines(
        ratings.deduplicate_ratings(Inputs(spark, data_dir).table("book_ratings")),
        line_end,
    )
    return spark.read.text(outputs.path("rating_lines")).toDF("line_text")


def augment_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write training ratings: the explicit ones, plus those derived from comments where no explicit one exists."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    explicit_ratings = outputs.quarantine("rating_lines", inputs.rating_lines(), strict)
    derived_ratings = rate_lines_by_keywords(inputs, outputs, strict)
    return outputs.replace(
        "training_ratings", ratings.augment(explicit_ratings, derived_ratings)
    )


def compare_converters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate both models' predictions against the commenter's nearest-in-time explicit rating of the book."""
    inputs = Inputs(spark, data_dir)
    matched_ratings = with_nearest_rating(
        rate_stored_comments_with_both_models(inputs), inputs.table("book_ratings")
    )
    grouped_ratings = matched_ratings.groupBy(
        "nb_rating", "sentiment_rating", F.col("rating").alias("explicit_rating")
    )
    return grouped_ratings.agg(F.count("*").alias("n_comments"))


def delivered(batch_folder: VersionedFolder, table_name: str) -> DataFrame:
    """Read one of the tables in ``BATCH_TABLE_SCHEMAS`` across all committed batches."""
    return batch_folder.read(
        table_name,
        [version.number for version in batch_folder.newest_first()],
        BATCH_TABLE_SCHEMAS[table_name],
    )


def convert_comment_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    files_per_delivery: int = MAX_FILES_PER_INGEST,
    one_delivery: bool = False,
) -> DataFrame:
    """Incrementally convert new unrated comment files by sentiment, and return a summary of every processed file.

    Each batch's ratings, rejected lines and file names are committed atomically. A run can therefore stop
    at any point, or after one batch with ``one_delivery``, and the next run neither skips nor repeats a file.
    """
    inputs = Inputs(spark, data_dir)
    batch_folder = Outputs(spark, output_dir).folder("converted_comments")
    processed_files = delivered(batch_folder, "files")
    next_id = processed_files.agg(sum_counts("n_lines")).first()[0] + 1
    for lines in inputs.new_comment_lines(
        UNRATED, processed_files, files_per_delivery, next_id
    ):
        batch_folder.publish(
            _build_batch_tables(lines, inputs.sentiment_model(model_dir))
        )
        if one_delivery:
            break
    return _summarize_files(batch_folder)


def _build_batch_tables(
    lines: DataFrame, model: naive_bayes.NaiveBayesModel
) -> dict[str, DataFrame]:
    """Build the tables in ``BATCH_TABLE_SCHEMAS`` from the lines of one batch of files."""
    file_line_counts = lines.groupBy("file_name").agg(F.count("*").alias("n_lines"))
    parsed_lines = line_formats.parse_comments(lines)
    derived_ratings = naive_bayes.score_sentiment(
        accepted(parsed_lines).drop("kind", "stars"), model
    )
    return {
        "files": file_line_counts,
        "ratings": derived_ratings,
        "quarantine": line_formats.get_rejected_lines(parsed_lines),
    }


def _summarize_files(batch_folder: VersionedFolder) -> DataFrame:
    combined_df = delivered(batch_folder, "files")
    for table_name, column in (("quarantine", "reason"), ("ratings", "rating")):
        lines = delivered(batch_folder, table_name).select("file_name", column)
        combined_df = combined_df.unionByName(lines, allowMissingColumns=True)
    return combined_df.groupBy("file_name").agg(
        F.sum("n_lines").alias("n_lines"),
        F.count("reason").alias("n_rejected"),
        F.count("rating").alias("n_converted"),
        sum_counts("rating").alias("rating_sum"),
    )


def resume_comment_conversion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate recovery of the file conversion: stop it partway, resume it, then rerun it to exercise idempotency."""
    output_root = Outputs(spark, output_dir).root
    if first_batch_size := min(
        Inputs(spark, data_dir).comment_files(UNRATED).count() // 2,
        MAX_FILES_PER_INGEST,
    ):
        convert_comment_files(
            spark,
            data_dir,
            output_root,
            files_per_delivery=first_batch_size,
            one_delivery=True,
        )
    convert_comment_files(spark, data_dir, output_root)
    return convert_comment_files(spark, data_dir, output_root)
