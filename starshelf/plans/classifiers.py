"""Jobs that train, apply and evaluate classifiers on the stored comments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.functions.numeric import sum_counts
from starshelf.functions.stars import POSITIVE_STARS, stars_to_label, parse_star_level
from starshelf.operators import (
    classifier_quality,
    keywords,
    naive_bayes,
    segmentation,
    star_model,
    vocabulary,
)
from starshelf.operators.vocabulary import MAX_VOCABULARY_SIZE
from starshelf.scratch import materialize
from starshelf.sources import models
from starshelf.sources.inputs import Inputs
from starshelf.sources.outputs import Outputs
from starshelf.sources.versions import VersionedFolder

N_FOLDS = 5


def _build_training_documents(inputs: Inputs, weights_dir: str | None) -> DataFrame:
    rated_comments = keywords.rated(inputs.table("book_comments"))
    return naive_bayes.build_keyword_documents(
        rated_comments, inputs.term_weights(weights_dir)
    )


def _build_all_documents(inputs: Inputs, weights: keywords.TermWeights) -> DataFrame:
    """Materialize the keywords of all comments so that training and classification can reuse them."""
    return materialize(
        naive_bayes.build_keyword_documents(inputs.table("book_comments"), weights)
    )


def _is_holdout() -> Column:
    """Return a predicate for the holdout fold, used to evaluate a model trained on the other folds."""
    return classifier_quality.fold_index(N_FOLDS) == 0


def binarize_label(
    spark: SparkSession, data_dir: str, positive: Sequence[str] = POSITIVE_STARS
) -> DataFrame:
    """Label each stored rated comment 1 if ``stars`` exactly matches a value in ``positive``, and 0 otherwise."""
    rated_comments = keywords.rated(Inputs(spark, data_dir).table("book_comments"))
    return rated_comments.select(
        "doc_id", "stars", stars_to_label(F.col("stars"), positive).alias("label")
    )


def balance_classes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Write a training set with equal numbers of positive and negative comments."""
    rated_comments = keywords.rated(Inputs(spark, data_dir).table("book_comments"))
    balanced_comments = classifier_quality.balance_classes(
        keywords.with_label(rated_comments, "user_no", "item_id", "stars"), seed
    )
    return (
        Outputs(spark, output_dir)
        .replace("balanced_comments", balanced_comments)
        .select("doc_id", "label")
    )


def class_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of stored rated comments that are positive."""
    return naive_bayes.class_prior(binarize_label(spark, data_dir))


def class_term_counts(
    spark: SparkSession, data_dir: str, weights_dir: str | None = None
) -> DataFrame:
    """Count the rated comments per class that have each vocabulary term as a keyword, with add-one smoothing."""
    inputs = Inputs(spark, data_dir)
    counts = naive_bayes.class_term_counts(
        _build_training_documents(inputs, weights_dir), inputs.vocabulary()
    )
    return counts.withColumns(
        {
            f"smoothed_{column}": F.col(column) + naive_bayes.TERM_SMOOTHING
            for column in ("n0", "n1")
        }
    )


def class_token_totals(
    spark: SparkSession, data_dir: str, weights_dir: str | None = None
) -> DataFrame:
    """Compute the keyword model's denominators: each class's total vocabulary keyword count, plus 2 for smoothing."""
    return class_term_counts(spark, data_dir, weights_dir).agg(
        *(
            (sum_counts(f"n{label}") + naive_bayes.TOTAL_SMOOTHING).alias(
                f"smoothed_total{label}"
            )
            for label in (0, 1)
        )
    )


def nb_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weights_dir: str | None = None,
) -> DataFrame:
    """Fit naive Bayes on the keywords of the stored rated comments, save it and return the reloaded term table."""
    inputs = Inputs(spark, data_dir)
    weights = inputs.term_weights(weights_dir)
    rated_comments = keywords.rated(inputs.table("book_comments"))
    fitted_model = naive_bayes.fit(
        naive_bayes.build_keyword_documents(rated_comments, weights),
        inputs.vocabulary(),
    )
    model = models.save_keyword_model(
        fitted_model, weights, Outputs(spark, output_dir).folder("keyword_model")
    )
    return model.terms.withColumn("prior", F.lit(model.prior).cast("double"))


def nb_classify(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    weights_dir: str | None = None,
) -> DataFrame:
    """Classify the stored unrated comments with a saved keyword model, including each prediction's log odds.

    A saved model includes the term weights that it was trained with. Without ``model_dir``, a model is
    first trained on the stored rated comments and saved.
    """
    inputs = Inputs(spark, data_dir)
    weights = inputs.term_weights(weights_dir or model_dir)
    if model_dir:
        documents = naive_bayes.build_keyword_documents(
            keywords.unrated(inputs.table("book_comments")), weights
        )
        return naive_bayes.classify(
            documents, models.load_naive_bayes(VersionedFolder(spark, model_dir))
        )
    documents = _build_all_documents(inputs, weights)
    fitted_model = naive_bayes.fit(documents, inputs.vocabulary())
    model = models.save_keyword_model(
        fitted_model, weights, Outputs(spark, output_dir).folder("keyword_model")
    )
    return naive_bayes.classify(naive_bayes.filter_unlabelled(documents), model)


def nb_classify_by_words(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lexicon_dir: str | None = None,
    cap: int = MAX_VOCABULARY_SIZE,
    seed: int = 42,
    model_dir: str | None = None,
) -> DataFrame:
    """Classify the stored unrated comments by their lexicon keywords, with a model trained on balanced classes.

    The vocabulary consists of the training set's most frequent keywords. Since these are whole words, it
    is also written as a human-readable file alongside the saved model. With ``model_dir``, a saved word
    model and its lexicon are applied instead.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    comments = keywords.with_label(inputs.table("book_comments"))
    lexicon = inputs.lexicon(model_dir or lexicon_dir)
    keyword_lists = segmentation.extract_lexicon_keyword_lists(
        naive_bayes.filter_unlabelled(comments) if model_dir else comments, lexicon
    )
    documents = materialize(keyword_lists.withColumnRenamed("keywords", "terms"))
    if model_dir:
        return naive_bayes.classify(
            documents, models.load_naive_bayes(VersionedFolder(spark, model_dir))
        )
    train_df = classifier_quality.balance_classes(
        documents.dropna(subset="label"), seed
    )
    frequencies = vocabulary.keyword_frequencies(
        train_df.select(F.explode("terms").alias("term"))
    )
    vocabulary_df = materialize(vocabulary.cap_terms(frequencies, cap))
    outputs.replace_vocabulary_lines(vocabulary_df)
    model = models.save_word_model(
        naive_bayes.fit(train_df, vocabulary_df), lexicon, outputs.folder("word_model")
    )
    return naive_bayes.classify(naive_bayes.filter_unlabelled(documents), model)


def class_to_stars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    weights_dir: str | None = None,
) -> DataFrame:
    """Count the stored unrated comments by predicted class and corresponding star rating."""
    predictions = nb_classify(spark, data_dir, output_dir, model_dir, weights_dir)
    return predictions.groupBy("label", "rating").agg(F.count("*").alias("n_comments"))


def nb_cross_validation(
    spark: SparkSession,
    data_dir: str,
    weights_dir: str | None = None,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Cross-validate the keyword model's classification of five-star comments."""
    inputs = Inputs(spark, data_dir)
    documents = materialize(_build_training_documents(inputs, weights_dir))
    return classifier_quality.cross_validate(documents, inputs.vocabulary(), n_folds)


def vocabulary_size_sweep(
    spark: SparkSession,
    data_dir: str,
    weights_dir: str | None = None,
    caps: Sequence[int] = (100, 300, 1000, 3000, 10000),
) -> DataFrame:
    """Evaluate coverage and accuracy on the holdout set for each vocabulary size cap."""
    documents = materialize(
        _build_training_documents(Inputs(spark, data_dir), weights_dir)
    )
    return classifier_quality.sweep_vocabulary_caps(
        documents.filter(~_is_holdout()), documents.filter(_is_holdout()), caps
    )


def nb_self_training(
    spark: SparkSession,
    data_dir: str,
    weights_dir: str | None = None,
    passes: int = 3,
    confidence: float = 2.0,
) -> DataFrame:
    """Rate the stored unrated comments with a keyword model self-trained on their high-confidence pseudo-labels."""
    inputs = Inputs(spark, data_dir)
    documents = _build_all_documents(inputs, inputs.term_weights(weights_dir))
    predictions = naive_bayes.self_train(
        documents, materialize(inputs.vocabulary()), passes, confidence
    )
    return predictions.select("doc_id", "adopted", "log_odds", "rating")


def star_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a five-class text classifier and predict stars for the unrated comments and a 20% holdout of the rated ones.

    With ``model_dir``, a saved star model is applied instead of training a new one.
    """
    outputs = Outputs(spark, output_dir)
    comments = (
        Inputs(spark, data_dir)
        .table("book_comments")
        .withColumn("level", parse_star_level(F.col("stars")))
    )
    comments = comments.withColumn("is_test", F.isnotnull("level") & _is_holdout())
    if model_dir:
        model = models.load_star_model(VersionedFolder(spark, model_dir))
    else:
        train_df = comments.filter(F.isnotnull("level") & ~F.col("is_test")).select(
            "doc_id", "level", "body"
        )
        model = models.save_star_model(
            star_model.fit(train_df), outputs.folder("star_model")
        )

    inference_df = comments.filter(F.col("is_test") | F.isnull("stars")).select(
        "doc_id", "is_test", "level", "body"
    )
    predictions = outputs.replace(
        "star_ratings", star_model.predict(inference_df, model)
    )
    n_test, accuracy = predictions.agg(
        F.count("level"), F.avg((F.col("rating") == F.col("level")).cast("int"))
    ).first()
    outputs.report("star_classifier", n_test=n_test, accuracy=accuracy)
    return predictions.drop("level")
