import hashlib
from pathlib import Path

import pyarrow.parquet as pq

from starshelf.llm.digest_index import DigestIndex
from tests.llm.corpus import to_multiset, make_documents_df, edge_case_rows
from tests.support import NO_BROADCAST_CONF, get_physical_plan, settings


def digest(text: str | None) -> str:
    return hashlib.sha256((text or "").encode().lower()).hexdigest()


def expected_dedup_decisions(rows: list[tuple]) -> list[tuple]:
    ids_by_digest = {}
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0), reverse=True
    ):
        ids_by_digest.setdefault(digest(text), []).append(doc_id)
    return [
        (doc_id, ids[0], len(ids), i == 0, sha)
        for sha, ids in ids_by_digest.items()
        for i, doc_id in enumerate(ids)
    ]


def test_keeps_largest_id_among_duplicates(spark, output_dir):
    hot_key_rows = [(doc_id, "Spam") for doc_id in range(100, 3000)]
    rows = [
        (1, "Été Chaud"),
        (2, "Été chaud"),
        (3, "été chaud"),
        (4, "SPAM"),
        *hot_key_rows,
        *edge_case_rows(),
    ]
    with settings(spark, NO_BROADCAST_CONF):
        actual = DigestIndex(spark, output_dir).add(make_documents_df(spark, rows))
        assert to_multiset(actual) == to_multiset(expected_dedup_decisions(rows))


def test_deduplicates_later_batches_against_stored_index(spark, output_dir):
    DigestIndex(spark, output_dir, n_buckets=3).add(
        make_documents_df(spark, [(1, "old"), (2, "OLD")])
    )
    next_batch = make_documents_df(spark, [(3, "Old"), (4, "new"), (5, "new")])
    for _ in range(2):
        reopened_table = DigestIndex(spark.newSession(), output_dir, n_buckets=5).table
        actual = (
            DigestIndex(spark, output_dir)
            .add(next_batch)
            .select("doc_id", "keep_id", "kept")
        )
        assert to_multiset(actual) == to_multiset(
            [(3, 2, False), (4, 5, False), (5, 5, True)]
        )
        assert (reopened_table.n_buckets, reopened_table.read().count()) == (3, 2)


def test_index_is_sorted_and_not_shuffled_in_joins(spark, output_dir):
    index = DigestIndex(spark, output_dir, n_buckets=4)
    index.add(
        make_documents_df(spark, [(doc_id, str(doc_id)) for doc_id in range(200)])
    )
    buckets = [
        pq.read_table(path)["digest"].to_pylist()
        for path in Path(output_dir).glob("*.parquet")
    ]
    assert len(buckets) == 4 and all(bucket == sorted(bucket) for bucket in buckets)
    plan = get_physical_plan(
        index.table.merge(
            spark.range(9).selectExpr("binary(string(id)) AS digest"), "left_anti"
        )
    )
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_new_documents_deduplicates_and_preserves_schema(spark, output_dir):
    docs = make_documents_df(spark, edge_case_rows())
    deduplicated_df = DigestIndex(spark, output_dir).new_documents(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [
        (doc_id, sha)
        for doc_id, _, _, is_kept, sha in expected_dedup_decisions(edge_case_rows())
        if is_kept
    ]
    assert to_multiset(
        (row.doc_id, digest(row.text)) for row in deduplicated_df.collect()
    ) == to_multiset(expected)


def test_compaction_writes_one_file_per_bucket_and_preserves_entries(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "grown"), n_buckets=2)
    for start in (0, 50):
        index.add(
            make_documents_df(
                spark, [(i, f"text {i}") for i in range(start, start + 50)]
            )
        )
    for _ in range(2):
        compacted_index = index.compacted(str(tmp_path / "compact"), n_buckets=3)
    assert len(list((tmp_path / "compact").glob("*.parquet"))) == 3
    assert to_multiset(compacted_index.table.read()) == to_multiset(index.table.read())
    decisions = compacted_index.add(
        make_documents_df(spark, [(200, "TEXT 7"), (201, "new")])
    )
    assert to_multiset(decisions.select("doc_id", "keep_id", "kept")) == to_multiset(
        [(200, 7, False), (201, 201, True)]
    )
