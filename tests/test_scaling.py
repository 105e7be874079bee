"""Tests that the strategies for large or skewed data preserve results and balance work across partitions."""

from itertools import accumulate
from unittest import mock

import pytest
from pyspark.sql import functions as F

from starshelf.operators import (
    keywords,
    lookups,
    naive_bayes,
    nearest_in_time,
    partitioning,
)
from starshelf.operators.lookups import join_costly, join_lists, join_lookup, join_terms
from starshelf.operators.partitioning import fits_broadcast
from starshelf.operators.ranking import (
    add_row_numbers,
    add_running_totals,
    top_per_group,
)
from starshelf.plans import (
    book_reports,
    classifiers,
    comment_terms,
    conversion,
    evaluation,
    neighbours,
    suggestions,
)
from starshelf.scratch import materialize
from starshelf.sources.inputs import Inputs
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    get_physical_plan,
    collect_rows,
    settings,
)
from tests.test_against_sql import SQL_BY_JOB

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key and another third have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(0, 30_000, 7).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, table, how):
    with settings(spark, NO_BROADCAST_CONF):
        assert collect_rows(join_lookup(skewed, table, "key", how)) == collect_rows(
            skewed.join(table, "key", how)
        )


def test_salted_lookup_distributes_hot_and_null_keys(spark, skewed, table):
    with settings(
        spark,
        NO_BROADCAST_CONF | NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "32"},
    ):
        partition_counts_df = (
            join_lookup(skewed, table, "key", "left")
            .groupBy(F.spark_partition_id())
            .agg(F.count("id"), F.max("value"))
        )
        assert max(n for _, n, _ in collect_rows(partition_counts_df)) < 3 * 30_000 / 32


def test_salted_lookup_distributes_duplicate_rows(spark, table):
    duplicates_df = spark.range(0, 30_000, 1, 60).select(
        F.least("id", F.lit(7)).alias("key")
    )
    with settings(spark, NO_BROADCAST_CONF | NO_COALESCE_CONF):
        partition_counts_df = (
            join_lookup(duplicates_df, table, "key")
            .groupBy(F.spark_partition_id())
            .agg(F.count("value"))
        )
        assert max(n for _, n in collect_rows(partition_counts_df)) < 3 * 30_000 / 8


def test_most_frequent_terms_of_large_lookup_skip_shuffle(spark):
    lookup_df = materialize(
        spark.range(1, 5000).selectExpr(
            "string(id) AS term", "-id AS value", "5000 div id AS uses"
        )
    )
    terms_df = spark.range(6000).selectExpr("id", "nullif(string(id), '0') AS term")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        with mock.patch.object(
            lookups, "join_lookup", wraps=join_lookup
        ) as join_lookup_spy:
            joined_df = join_terms(terms_df, lookup_df)
        assert collect_rows(joined_df) == collect_rows(
            terms_df.join(lookup_df.drop("uses"), "term", "left")
        )
        unshuffled_ids = collect_rows(
            terms_df.subtract(join_lookup_spy.call_args.args[0]), "id"
        )
    assert 50 < len(unshuffled_ids) <= 10_240 / 48 and unshuffled_ids == [
        (n + 1,) for n in range(len(unshuffled_ids))
    ]


@pytest.mark.parametrize("limit", ["-1", "10k", "10m"])
@pytest.mark.parametrize("join", [join_terms, join_costly])
def test_expensive_join_input_is_computed_once_at_any_broadcast_threshold(
    spark, join, limit
):
    lookup_df = materialize(
        spark.range(1, 5000).selectExpr(
            "string(id) AS term", "-id AS value", "5000 div id AS uses"
        )
    )
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    terms_df = (
        spark.range(1, 3001)
        .selectExpr("string(id) AS term")
        .mapInArrow(count_rows, "term STRING")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert (
            len(collect_rows(join(terms_df, lookup_df, ["term"])))
            == rows_computed.value
            == 3000
        )


def test_lists_are_broadcast_based_on_in_memory_size(spark, skewed):
    lists_df = materialize(
        spark.range(20_000).selectExpr("id AS key", "sequence(1L, 300L) AS item_ids")
    )
    assert fits_broadcast(lists_df)
    assert "SortMergeJoin" in get_physical_plan(
        join_lists(skewed, lists_df, "key", bytes_per_list=2400)
    )
    assert "SortMergeJoin" not in get_physical_plan(
        join_lists(skewed, lists_df.filter("key < 99"), "key", bytes_per_list=2400)
    )


@pytest.mark.parametrize(
    "job",
    [
        comment_terms.extract_keywords,
        classifiers.nb_classify,
        conversion.converted_count,
    ],
)
def test_jobs_match_sql_when_only_frequent_terms_fit_broadcast(spark, small_dir, job):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        assert_matches_sql(job(spark, small_dir), SQL_BY_JOB[job], small_dir)


def test_lookup_table_is_broadcast_only_within_threshold(spark, skewed, table):
    assert "SortMergeJoin" not in get_physical_plan(join_lookup(skewed, table, "key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "SortMergeJoin" in get_physical_plan(join_lookup(skewed, table, "key"))


def test_small_catalog_file_can_be_broadcast(spark, tmp_path):
    (tmp_path / "catalog_lines.txt").write_text(
        "".join(f"{n},Title {n},novel\n" for n in range(20_000))
    )
    assert fits_broadcast(Inputs(spark, str(tmp_path)).catalog())


def test_row_numbers_and_running_totals_continue_across_partitions(spark):
    values_df = spark.range(5000).selectExpr("id", "id % 3 AS n").repartition(5)
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = add_row_numbers(values_df, [F.desc("id")], "place", start=2**40)
        totals_df = add_running_totals(values_df, ["id"], ["n"])
    assert len(numbered_df.inputFiles()) > 1
    assert collect_rows(numbered_df, "place", "id") == [
        (2**40 + n, 4999 - n) for n in range(5000)
    ]
    assert collect_rows(totals_df, "id", "n_so_far") == list(
        enumerate(accumulate(n % 3 for n in range(5000)))
    )


def test_group_limit_is_applied_before_shuffle(skewed):
    plan = get_physical_plan(top_per_group(skewed, ["key"], ["id"], 300))
    assert plan.index("Exchange") < plan.index("300, Partial")


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(book_reports.user_tag_profile(spark, small_dir))
    assert "EqualTo(rating,5)" in plan and "rated_at" not in plan


@pytest.mark.parametrize("limit", ["-1", "10m"])
def test_term_counting_and_ranking_parallelism_scales_with_uncompressed_text_size(
    spark, limit
):
    n_comments = 100 * max(spark.sparkContext.defaultParallelism, 8)
    comments_df = materialize(
        spark.range(n_comments).selectExpr("id AS doc_id", "repeat('a', 80000) AS body")
    )
    weights = keywords.fit_term_weights(comments_df.limit(1))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        for terms_df, metric_col in (keywords.term_counts(comments_df), "n"), (
            keywords.rank_terms_by_tfidf(comments_df, weights),
            "rank",
        ):
            partition_totals = [
                n
                for _, n in collect_rows(
                    terms_df.groupBy(F.spark_partition_id()).agg(F.sum(metric_col))
                )
            ]
            assert sum(partition_totals) == n_comments and max(partition_totals) < 75


def test_sentiment_scoring_parallelism_scales_with_input_size(spark, monkeypatch):
    n_comments = 300 * partitioning.task_count(spark)
    comments_df = materialize(
        spark.range(n_comments).selectExpr(
            "id AS doc_id", "if(id % 2 = 0, 'good', 'dull') AS body"
        )
    )
    counts_df = spark.sql(
        "VALUES ('good', 0L, 8L), ('dull', 8L, 0L) AS counts(term, neg_count, pos_count)"
    )
    monkeypatch.setattr(partitioning, "TEXT_BYTES_PER_TASK", 100 * len("good"))
    scored_df = naive_bayes.score_sentiment(
        comments_df, naive_bayes.from_pretrained_counts(counts_df)
    )
    assert collect_rows(scored_df, "doc_id", "sentiment") == [
        (n, 0.1 if n % 2 else 0.9) for n in range(n_comments)
    ]
    assert (
        max(
            n
            for _, n in collect_rows(
                scored_df.groupBy(F.spark_partition_id()).agg(F.count("sentiment"))
            )
        )
        < 200
    )


def test_per_book_keyword_counting_parallelism_scales_with_input_size(
    spark, monkeypatch
):
    n_books = 150 * partitioning.task_count(spark)
    columns = (
        "id AS doc_id",
        "id div 2 AS item_id",
        "if(id % 2 = 0, 'aa zz', 'bb zz') AS body",
    )
    comments_df = materialize(spark.range(2 * n_books).selectExpr(*columns))
    monkeypatch.setattr(partitioning, "TEXT_BYTES_PER_TASK", 100 * len("aa zz"))
    with mock.patch.object(
        keywords, "top_per_group", wraps=top_per_group
    ) as top_per_group_spy:
        top_keywords_df = keywords.top_keywords_per_item(
            comments_df, keywords.fit_term_weights(comments_df), 2
        )
    assert collect_rows(top_keywords_df) == [
        (book, *entry) for book in range(n_books) for entry in (("aa", 2), ("zz", 1))
    ]
    assert top_keywords_df.sparkSession is spark
    keyword_counts_df = top_per_group_spy.call_args.args[0]
    assert (
        max(
            n
            for _, n in collect_rows(
                keyword_counts_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 300
    )


def test_nearest_rating_join_parallelism_scales_with_rating_count(spark, monkeypatch):
    n_pairs = 150 * partitioning.task_count(spark)
    noon = "TIMESTAMP_NTZ '2024-01-01 12:00:00'"
    pairs_df = spark.range(n_pairs).selectExpr("string(id) AS user_no", "id AS item_id")
    comments_df = pairs_df.selectExpr("*", f"{noon} AS posted_at")
    ratings_df = pairs_df.selectExpr(
        "*",
        f"{noon} + INTERVAL 1 DAY AS rated_at",
        "-item_id AS rating_id",
        "4 AS rating",
    )
    monkeypatch.setattr(nearest_in_time, "RATINGS_PER_TASK", 50)
    with settings(spark, NO_BROADCAST_CONF), mock.patch.object(
        nearest_in_time, "materialize", wraps=materialize
    ) as materialize_spy:
        matched_df = nearest_in_time.with_nearest_rating(comments_df, ratings_df)
        assert collect_rows(matched_df, "item_id", "rating_id") == [
            (n, -n) for n in range(n_pairs)
        ]
        timeline_df = materialize_spy.call_args_list[0].args[0]
        assert (
            max(
                n
                for _, n in collect_rows(
                    timeline_df.groupBy(F.spark_partition_id()).count()
                )
            )
            < 200
        )


def test_keyword_extraction_shuffles_once_when_weights_are_small(spark, small_dir):
    assert (
        get_physical_plan(comment_terms.extract_keywords(spark, small_dir)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        classifiers.nb_classify,
        conversion.compare_converters,
        evaluation.error_by_activity,
        neighbours.similar_items,
        neighbours.co_rated_items,
        suggestions.cold_start_items,
        suggestions.top_unread_items,
        suggestions.top_users_for_item,
    ],
)
def test_jobs_match_sql_when_broadcast_is_disabled(spark, dirty_dir, job):
    with settings(spark, NO_BROADCAST_CONF):
        assert_matches_sql(job(spark, dirty_dir), SQL_BY_JOB[job], dirty_dir)
