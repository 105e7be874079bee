"""Test the comment classifiers on hand-computed cases and holdout accuracy. All comments are synthetic."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starshelf.functions.stars import stars_to_label, sentiment_to_rating
from starshelf.operators import classifier_quality, naive_bayes
from starshelf.plans import (
    classifiers,
    classifiers_sql,
    comment_terms,
    line_files,
    sentiment,
)
from starshelf.session import local_frame
from starshelf.sources.outputs import Outputs
from tests.dirty_data import generate_dirty_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    collect_sql_rows,
    write_tables,
)

TRAINING_EXAMPLES = [
    (1, ["good", "plot"]),
    (1, ["good", "superb"]),
    (0, ["plot", "bad"]),
    (0, ["bad", "dull"]),
    (0, ["good"]),
]


def make_documents_df(spark, labelled_terms):
    rows = [(doc_id, *document) for doc_id, document in enumerate(labelled_terms)]
    return local_frame(spark, rows, "doc_id BIGINT, label INT, terms ARRAY<STRING>")


def train_naive_bayes(spark, examples):
    vocabulary_df = local_frame(
        spark, [("good",), ("plot",), ("bad",), ("dull",)], "term STRING"
    )
    return naive_bayes.fit(make_documents_df(spark, examples), vocabulary_df)


def test_class_totals_are_smoothed_by_two_and_prior_is_unsmoothed(spark):
    model = train_naive_bayes(spark, TRAINING_EXAMPLES)
    assert model.prior == 2 / 5
    assert_rows_equal(
        model.terms.select("term", F.exp("log_p0"), F.exp("log_p1")),
        [
            ("good", 2 / 7, 3 / 5),
            ("plot", 2 / 7, 2 / 5),
            ("bad", 3 / 7, 1 / 5),
            ("dull", 2 / 7, 1 / 5),
        ],
    )


def test_sentiment_score_counts_repeated_terms_and_stays_in_unit_interval(spark):
    texts = [
        "Good plot",
        "bad dull unknown",
        "good good plot bad dull",
        "good " * 5000,
        "bad " * 5000,
        None,
    ]
    scored_df = naive_bayes.score_sentiment(
        local_frame(spark, enumerate(texts), "doc_id BIGINT, body STRING"),
        train_naive_bayes(spark, TRAINING_EXAMPLES),
    )
    assert [
        (round(score, 4), rating) for _, score, rating in collect_rows(scored_df)
    ] == [
        (0.6622, 4),
        (0.1788, 1),
        (0.5735, 3),
        (1.0, 5),
        (0.0, 1),
        (0.4, 2),
    ]


@pytest.mark.parametrize(
    "training, wanted",
    [
        (TRAINING_EXAMPLES[:4], [(0, 0, 0.0, 0, 1), (1, 1, math.log(3 / 5 * 6), 1, 5)]),
        (TRAINING_EXAMPLES[:2], [(0, 0, None, 1, 5), (1, 1, None, 1, 5)]),
        (TRAINING_EXAMPLES[2:], [(0, 0, None, 0, 1), (1, 1, None, 0, 1)]),
        ([], []),
    ],
    ids=["a tie is negative", "only positive", "only negative", "no training"],
)
def test_classification_edge_cases(spark, training, wanted):
    assert_rows_equal(
        naive_bayes.classify(
            make_documents_df(spark, [(None, []), (None, ["good"])]),
            train_naive_bayes(spark, training),
        ),
        wanted,
    )


def test_star_buckets_are_right_closed(spark):
    scores = [0.0, 0.2, 0.2001, 0.4, 0.6, 0.8, 0.8001, 1.0, 1.1, math.nan, None]
    ratings_df = local_frame(spark, enumerate(scores), "n INT, score DOUBLE").select(
        "n", sentiment_to_rating(F.col("score"))
    )
    assert [rating for _, rating in collect_rows(ratings_df)] == [
        1,
        1,
        2,
        2,
        3,
        4,
        5,
        5,
        None,
        None,
        None,
    ]


def test_only_exact_five_is_labelled_positive(spark):
    stars_df = local_frame(
        spark, enumerate(["5", "4", "5.0", " 5", "５", "", None]), "n INT, stars STRING"
    )
    assert [
        label
        for _, label in collect_rows(
            stars_df.select("n", stars_to_label(F.col("stars")))
        )
    ] == [1, 0, 0, 0, 0, 0, None]


def test_scoring_jobs_accept_trained_or_imported_sentiment_model(
    spark, dirty_dir, output_dir
):
    model_dir = f"{output_dir}/sentiment_model"
    trained_scores = collect_rows(
        sentiment.sentiment_score(spark, dirty_dir, output_dir)
    )
    assert set(trained_scores) <= set(
        collect_rows(sentiment.sentiment_to_stars(spark, dirty_dir, model_dir))
    )
    sentiment.load_sentiment_model(spark, dirty_dir, output_dir)
    assert_rows_equal(
        sentiment.sentiment_to_stars(spark, dirty_dir, model_dir),
        collect_rows(sentiment.sentiment_to_stars(spark, dirty_dir)),
    )


def test_updated_counts_and_custom_bounds_change_ratings(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path,
        sentiment_terms=[("dull", 3, 0)],
        comment_lines=[
            (1, "new.txt", "rated", "u##*##1##*##5##*##gripping gripping gripping")
        ],
        book_comments=[(1, "v", 1, None, "gripping", None)],
    )
    sentiment.update_sentiment_model(spark, data_dir, output_dir)
    model_dir = f"{output_dir}/sentiment_counts"
    assert_rows_equal(sentiment.sentiment_to_stars(spark, data_dir), [(1, 0.0, 1)])
    assert_rows_equal(
        sentiment.sentiment_to_stars(spark, data_dir, model_dir), [(1, 0.8, 4)]
    )
    assert_rows_equal(
        sentiment.sentiment_to_stars(
            spark, data_dir, model_dir, bounds=(0.5, 0.9, 0.95, 0.99)
        ),
        [(1, 0.8, 2)],
    )


def test_saved_keyword_model_classifies_without_rated_comments(
    spark, dirty_dir, tmp_path, output_dir
):
    weights_dir = f"{output_dir}/term_weights"
    model_dir = f"{output_dir}/keyword_model"
    comment_terms.term_idf(spark, dirty_dir, output_dir)
    classifiers.nb_train(spark, dirty_dir, output_dir, weights_dir)
    unrated_dir = write_tables(
        tmp_path,
        book_comments=[
            row for row in generate_dirty_tables()["book_comments"] if row[3] is None
        ],
    )
    classified_df = classifiers.nb_classify(
        spark, unrated_dir, model_dir=model_dir, weights_dir=weights_dir
    )
    assert_matches_sql(classified_df, classifiers_sql.CLASSIFIED_COMMENTS, dirty_dir)


def test_word_classifier_matches_reference_implementation(spark, dirty_dir, output_dir):
    words_by_doc = defaultdict(list)
    for doc_id, word in collect_rows(
        comment_terms.lexicon_keywords(spark, dirty_dir), "doc_id", "word"
    ):
        words_by_doc[doc_id].append(word)
    train_rows = collect_rows(classifiers.balance_classes(spark, dirty_dir))
    counts = [
        Counter(
            word
            for doc_id, label in train_rows
            if label == target
            for word in words_by_doc[doc_id]
        )
        for target in (0, 1)
    ]
    total_counts = counts[0] + counts[1]
    vocabulary = sorted(total_counts, key=lambda word: (-total_counts[word], word))[:8]

    def log_likelihood(word, label):
        return math.log(
            (counts[label][word] + 1)
            / (sum(counts[label][term] for term in vocabulary) + 2)
        )

    expected = []
    for (doc_id,) in collect_sql_rows(
        "SELECT doc_id FROM book_comments WHERE stars IS NULL", dirty_dir
    ):
        log_ratios = [
            log_likelihood(word, 1) - log_likelihood(word, 0)
            for word in words_by_doc[doc_id]
            if word in vocabulary
        ]
        expected.append(
            (
                doc_id,
                len(log_ratios),
                math.fsum(log_ratios),
                *((1, 5) if sum(log_ratios) > 1e-9 else (0, 1)),
            )
        )
    assert_rows_equal(
        classifiers.nb_classify_by_words(spark, dirty_dir, output_dir, cap=8), expected
    )
    assert collect_rows(
        line_files.load_vocabulary(spark, output_dir), "line_no", "term"
    ) == list(enumerate(vocabulary, 1))


def test_balanced_sample_is_exact_uniform_and_independent_of_row_order(spark):
    labelled_df = spark.range(-5000, 15000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 5 != 0).cast("int").alias("label")
    )
    sample = collect_rows(classifier_quality.balance_classes(labelled_df, seed=1))
    assert Counter(label for _, label in set(sample)) == {0: 4000, 1: 4000}
    bucket_counts = Counter(
        (doc_id + 5000) // 2000 for doc_id, label in sample if label == 1
    )
    assert all(
        abs(bucket_counts[bucket] - 400) <= 5 * math.sqrt(400) for bucket in range(10)
    )
    assert (
        collect_rows(
            classifier_quality.balance_classes(
                labelled_df.orderBy(F.desc("doc_id")), seed=1
            )
        )
        == sample
    )
    assert classifier_quality.balance_classes(
        labelled_df.filter("label = 1"), seed=1
    ).isEmpty()


def test_balanced_comments_are_stored_with_their_text(spark, dirty_dir, output_dir):
    sample = collect_rows(classifiers.balance_classes(spark, dirty_dir, output_dir))
    stored_rows = collect_rows(
        Outputs(spark, output_dir).read("balanced_comments"), "doc_id", "body"
    )
    texts = dict(collect_sql_rows("SELECT doc_id, body FROM book_comments", dirty_dir))
    assert stored_rows == [(doc_id, texts[doc_id]) for doc_id, _ in sample]
    assert [(len(sample) / 2,)] == collect_sql_rows(
        "SELECT count(*) FROM book_comments WHERE stars = '5'", dirty_dir
    )


def test_star_classifier_beats_majority_class_baseline(spark, medium_dir, output_dir):
    labels = dict(
        collect_sql_rows(
            "SELECT doc_id, stars FROM book_comments WHERE stars IN ('1', '2', '3', '4', '5')",
            medium_dir,
        )
    )
    test_rows = collect_rows(
        classifiers.star_classifier(spark, medium_dir, output_dir).filter("is_test"),
        "doc_id",
        "rating",
    )
    assert [doc_id for doc_id, _ in test_rows] == [
        doc_id for doc_id in labels if doc_id % 5 == 0
    ]
    [(majority_class, _)] = Counter(
        label for doc_id, label in labels.items() if doc_id % 5
    ).most_common(1)
    accuracy = sum(labels[doc_id] == str(rating) for doc_id, rating in test_rows) / len(
        test_rows
    )
    assert (
        accuracy
        >= sum(labels[doc_id] == majority_class for doc_id, _ in test_rows)
        / len(test_rows)
        + 0.2
    )
    report = (
        Outputs(spark, output_dir).folder("reports/star_classifier").current().notes
    )
    assert report["accuracy"] == pytest.approx(accuracy)


def test_star_classifier_uses_only_comment_text_from_test_set(
    spark, dirty_dir, tmp_path
):
    comments = generate_dirty_tables()["book_comments"]
    relabelled_comments = [
        (
            doc_id,
            user,
            item,
            "1" if doc_id % 5 == 0 and stars in list("2345") else stars,
            *rest,
        )
        for doc_id, user, item, stars, *rest in comments
    ]
    predictions = collect_rows(classifiers.star_classifier(spark, dirty_dir))
    assert predictions == collect_rows(
        classifiers.star_classifier(
            spark, write_tables(tmp_path, book_comments=relabelled_comments)
        )
    )
    texts = {comment[0]: comment[4] for comment in comments}
    assert len({(texts[doc_id], rating) for doc_id, _, rating in predictions}) == len(
        {texts[doc_id] for doc_id, _, _ in predictions}
    )
    assert {doc_id for doc_id, is_test, _ in predictions if not is_test} == {
        comment[0] for comment in comments if comment[3] is None
    }
