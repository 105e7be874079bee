"""Check every job that can be expressed in SQL against its reference query."""

import pytest

from starshelf.plans import (
    book_reports,
    book_reports_sql,
    classifiers,
    classifiers_sql,
    comment_terms,
    comment_terms_sql,
    conversion,
    conversion_sql,
    evaluation,
    evaluation_sql,
    line_files,
    line_files_sql,
    neighbours,
    neighbours_sql,
    rating_tables,
    rating_tables_sql,
    sentiment,
    sentiment_sql,
    suggestions,
    suggestions_sql,
    training,
    training_sql,
    vocabularies,
    vocabularies_sql,
)
from starshelf.streaming import (
    comment_streams,
    comment_streams_sql,
    rating_streams,
    rating_streams_sql,
    request_streams,
    request_streams_sql,
)
from tests.support import assert_matches_sql, running_ahead

SQL_BY_JOB = {
    line_files.scan_ratings: line_files_sql.PARSED_RATING_LINES,
    line_files.scan_rated_comments: line_files_sql.PARSED_RATED_LINES,
    line_files.scan_unrated_comments: line_files_sql.PARSED_UNRATED_LINES,
    line_files.scan_item_catalog: line_files_sql.CATALOG,
    line_files.load_vocabulary: line_files_sql.ACTIVE_VOCABULARY,
    line_files.split_rated_unrated: line_files_sql.EXPORTED_COMMENT_LINES,
    rating_tables.project_user_keys: rating_tables_sql.USER_KEYS,
    rating_tables.user_dictionary: rating_tables_sql.USER_DICTIONARY,
    rating_tables.encode_users: rating_tables_sql.ENCODED_RATINGS,
    rating_tables.prepare_ratings: rating_tables_sql.PREPARED_RATINGS,
    rating_tables.extend_user_dictionary: rating_tables_sql.EXTENDED_DICTIONARY,
    rating_tables.upsert_ratings: rating_tables_sql.MERGED_RATINGS,
    rating_tables.audit_ratings: rating_tables_sql.RATING_AUDIT_FINDINGS,
    comment_terms.tokenize_comments: comment_terms_sql.TERM_COUNTS,
    comment_terms.term_idf: comment_terms_sql.TERM_WEIGHTS,
    comment_terms.extract_keywords: comment_terms_sql.KEYWORDS,
    comment_terms.labelled_keywords: comment_terms_sql.LABELLED_KEYWORDS,
    vocabularies.keyword_frequency: vocabularies_sql.KEYWORD_FREQUENCIES,
    vocabularies.rank_vocabulary: vocabularies_sql.RANKED_VOCABULARY,
    vocabularies.cap_vocabulary: vocabularies_sql.CAPPED_VOCABULARY,
    vocabularies.vocabulary_index: vocabularies_sql.CAPPED_TERM_POSITIONS,
    vocabularies.distinct_vocabulary: vocabularies_sql.ALL_TERM_POSITIONS,
    vocabularies.write_vocabulary: vocabularies_sql.VOCABULARY_FILE,
    vocabularies.build_vocabulary: vocabularies_sql.VOCABULARY_FROM_LINES,
    vocabularies.curate_vocabulary: vocabularies_sql.CURATED_VOCABULARY,
    vocabularies.in_vocab_terms: vocabularies_sql.KNOWN_KEYWORDS,
    vocabularies.out_of_vocab_terms: vocabularies_sql.OOV_KEYWORDS,
    vocabularies.term_count_vectors: vocabularies_sql.SPARSE_VECTORS,
    vocabularies.polar_terms: vocabularies_sql.DISCRIMINATIVE_TERMS,
    classifiers.binarize_label: classifiers_sql.LABELS,
    classifiers.class_prior: classifiers_sql.CLASS_PRIOR,
    classifiers.class_term_counts: classifiers_sql.CLASS_TERM_COUNTS,
    classifiers.class_token_totals: classifiers_sql.CLASS_TOTALS,
    classifiers.nb_train: classifiers_sql.KEYWORD_MODEL,
    classifiers.nb_classify: classifiers_sql.CLASSIFIED_COMMENTS,
    classifiers.class_to_stars: classifiers_sql.STARS_PER_CLASS,
    classifiers.nb_cross_validation: classifiers_sql.FOLD_METRICS,
    classifiers.vocabulary_size_sweep: classifiers_sql.CAP_METRICS,
    classifiers.nb_self_training: classifiers_sql.SELF_TRAINED_RATINGS,
    sentiment.load_sentiment_model: sentiment_sql.PRETRAINED_MODEL,
    sentiment.sentiment_score: sentiment_sql.LEARNED_SENTIMENTS,
    sentiment.sentiment_to_stars: sentiment_sql.PRETRAINED_SENTIMENTS,
    sentiment.calibrate_star_bounds: sentiment_sql.CALIBRATED_BOUNDS,
    sentiment.update_sentiment_model: sentiment_sql.UPDATED_COUNTS,
    conversion.ratings_from_nb: conversion_sql.KEYWORD_RATINGS,
    conversion.ratings_from_sentiment: conversion_sql.SENTIMENT_RATINGS,
    conversion.converted_count: conversion_sql.CONVERSION_TOTALS,
    conversion.append_ratings: conversion_sql.STORED_RATING_LINES,
    conversion.augment_ratings: conversion_sql.AUGMENTED_RATINGS,
    conversion.compare_converters: conversion_sql.CONVERTER_AGREEMENT,
    conversion.convert_comment_files: conversion_sql.FILE_SUMMARIES,
    conversion.resume_comment_conversion: conversion_sql.FILE_SUMMARIES,
    training.load_als_model: training_sql.SAVED_VECTORS,
    training.save_als_model: training_sql.SAVED_VECTORS,
    evaluation.candidate_pairs: evaluation_sql.RATED_PAIRS,
    evaluation.als_predict: evaluation_sql.PAIR_PREDICTIONS,
    evaluation.write_predictions: evaluation_sql.PAIR_PREDICTIONS,
    evaluation.join_ratings_predictions: evaluation_sql.RATING_PREDICTIONS,
    evaluation.write_rating_predictions: evaluation_sql.RATING_PREDICTIONS,
    evaluation.mean_squared_error: evaluation_sql.STORED_RATINGS_ERROR,
    evaluation.evaluate_model: evaluation_sql.RATING_LINES_ERROR,
    evaluation.error_by_activity: evaluation_sql.ERROR_BY_ACTIVITY,
    evaluation.ranking_metrics: evaluation_sql.RANKING_METRICS,
    evaluation.item_exposure: evaluation_sql.ITEM_EXPOSURE,
    suggestions.top_items_for_user: suggestions_sql.TOP_ITEMS_OF_GUEST,
    suggestions.top_items_batch: suggestions_sql.TOP_ITEMS,
    suggestions.top_unread_items: suggestions_sql.TOP_UNREAD_ITEMS,
    suggestions.explain_top_items: suggestions_sql.EXPLAINED_ITEMS,
    suggestions.cold_start_items: suggestions_sql.POPULAR_UNSEEN_ITEMS,
    suggestions.top_users_for_item: suggestions_sql.TOP_USERS,
    neighbours.similar_items: neighbours_sql.NEAREST_BY_VECTOR,
    neighbours.co_rated_items: neighbours_sql.NEAREST_BY_READERS,
    neighbours.similar_items_by_content: neighbours_sql.NEAREST_BY_CONTENT,
    book_reports.attach_item_attrs: book_reports_sql.ENRICHED_RATINGS,
    book_reports.item_rating_summary: book_reports_sql.RATING_SUMMARIES,
    book_reports.item_comment_profile: book_reports_sql.COMMENT_PROFILES,
    book_reports.top_items_by_tag: book_reports_sql.TAG_RANKINGS,
    book_reports.user_tag_profile: book_reports_sql.FAVOURITE_TAGS,
    rating_streams.stream_ingest_ratings: rating_streams_sql.CURRENT_RATINGS,
    rating_streams.stream_augment_ratings: rating_streams_sql.CURRENT_TRAINING_RATINGS,
    rating_streams.stream_daily_error: rating_streams_sql.DAILY_ERRORS,
    rating_streams.stream_trending_items: rating_streams_sql.TRENDING_ITEMS,
    comment_streams.stream_ratings_from_nb: comment_streams_sql.FROZEN_MODEL_RATINGS,
    comment_streams.stream_keyword_frequency: comment_streams_sql.CLASS_KEYWORD_COUNTS,
    comment_streams.stream_item_sentiment: comment_streams_sql.WEEKLY_SENTIMENTS,
    comment_streams.stream_match_comment_ratings: comment_streams_sql.MATCHED_RATINGS,
    request_streams.stream_answer_requests: request_streams_sql.RESPONSES,
}


@pytest.fixture(scope="module")
def results(request, spark, dirty_dir):
    with running_ahead(request, lambda job: job(spark, dirty_dir)) as futures:
        yield futures


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(results, dirty_dir, job):
    assert_matches_sql(results[job].result(), SQL_BY_JOB[job], dirty_dir)
