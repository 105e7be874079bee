"""Tests for user ID encoding, rating upserts, bias baselines and k-core filtering. All data is synthetic."""

from unittest import mock

from starshelf.operators import rating_graph, user_dictionary
from starshelf.plans import rating_tables, rating_tables_sql
from starshelf.sources.outputs import Outputs
from tests import brute_force
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    settings,
    collect_sql_rows,
    stopping_at,
    write_tables,
)

COMPLETE_RATINGS_SQL = (
    f"SELECT user_no, item_id, rating FROM ({rating_tables_sql.COMPLETE_RATINGS})"
)


def make_rating_lines(*users):
    return [(n, "f", f"{user},1,5") for n, user in enumerate(users)]


def test_stored_dictionary_encodes_and_decodes_users(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path,
        rating_lines=make_rating_lines("zed", "4100", "amy", "zed", "rejected,x"),
    )
    assert collect_rows(
        rating_tables.prepare_ratings(spark, data_dir, output_dir), "line_id", "user_id"
    ) == list(enumerate([2, 0, 1, 2]))
    version = Outputs(spark, output_dir).folder("prepared_ratings").current()
    decoded_df = user_dictionary.decode(
        version.table("ratings").drop("user_no"), version.table("user_dictionary")
    )
    assert collect_rows(decoded_df, "line_id", "user_no") == list(
        enumerate(["zed", "4100", "amy", "zed"])
    )


def test_extending_dictionary_preserves_existing_ids(spark, tmp_path, output_dir):
    user_factors = [(41, "mia", [0.0] * 10)]
    first_dir = write_tables(
        tmp_path / "first",
        user_factors=user_factors,
        rating_lines=make_rating_lines("zed", "mia", ""),
    )
    later_dir = write_tables(
        tmp_path / "later",
        user_factors=user_factors,
        rating_lines=make_rating_lines("amy", "zed"),
    )
    expected = [("", 42, True), ("mia", 41, False), ("zed", 43, True)]
    for _ in range(2):
        assert_rows_equal(
            rating_tables.extend_user_dictionary(spark, first_dir, output_dir), expected
        )
    assert_rows_equal(
        rating_tables.extend_user_dictionary(spark, later_dir, output_dir),
        [*expected, ("amy", 44, True)],
    )


def test_upsert_recovers_from_failure_and_is_idempotent(spark, dirty_dir, output_dir):
    with stopping_at("current_ratings", after_successes=1):
        rating_tables.upsert_ratings(spark, dirty_dir, output_dir)
    merged_df = rating_tables.upsert_ratings(spark, dirty_dir, output_dir)
    assert_matches_sql(merged_df, rating_tables_sql.MERGED_RATINGS, dirty_dir)
    rerun_df = rating_tables.upsert_ratings(spark, dirty_dir, output_dir)
    assert_rows_equal(
        rerun_df,
        [
            (user, item, rating, rating, "unchanged")
            for user, item, rating, _, _ in collect_rows(merged_df)
        ],
    )
    assert_rows_equal(
        rating_tables.current_ratings(Outputs(spark, output_dir)).read(),
        [row[:3] for row in collect_rows(merged_df)],
    )


def test_biases_match_brute_force(spark, dirty_dir):
    ratings = collect_sql_rows(COMPLETE_RATINGS_SQL, dirty_dir)
    assert_rows_equal(
        rating_tables.bias_baseline(spark, dirty_dir),
        brute_force.fit_biases(ratings, 10, 10),
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert_rows_equal(
            rating_tables.bias_baseline(spark, dirty_dir, sweeps=2),
            brute_force.fit_biases(ratings, 2, 10),
        )


def test_k_core_matches_brute_force(spark, dirty_dir):
    pairs = {
        (user, item)
        for user, item, _ in collect_sql_rows(COMPLETE_RATINGS_SQL, dirty_dir)
    }
    assert_rows_equal(
        rating_tables.dense_rating_core(spark, dirty_dir), brute_force.k_core(pairs, 5)
    )


def test_k_core_prunes_entire_chain(spark, tmp_path):
    core = [(user, item) for user in "ab" for item in (0, -1)]
    chain = [(f"link{n}", item) for n in range(3) for item in (n, n + 1)]
    data_dir = write_tables(
        tmp_path,
        book_ratings=[(n, *pair, 3, None) for n, pair in enumerate(core + chain * 2)],
    )
    assert_rows_equal(
        rating_tables.dense_rating_core(spark, data_dir, min_degree=2),
        brute_force.k_core(set(core), 2),
    )


def test_k_core_prunes_long_chain_in_few_iterations_and_keeps_cycle(spark, tmp_path):
    cycle = [(f"ring{n}", -item) for n in range(50) for item in (n, (n + 1) % 50)]
    chain = [(f"link{n}", item) for n in range(500) for item in (n, n + 1)]
    data_dir = write_tables(
        tmp_path,
        book_ratings=[(n, *pair, 3, None) for n, pair in enumerate(cycle + chain)],
    )
    with mock.patch.object(
        rating_graph, "materialize", wraps=rating_graph.materialize
    ) as materialize_spy:
        assert_rows_equal(
            rating_tables.dense_rating_core(spark, data_dir, min_degree=2),
            brute_force.k_core(set(cycle), 2),
        )
    assert materialize_spy.call_count < 20
