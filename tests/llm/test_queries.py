"""Tests for the jobs and the pipeline on sample tables, edge-case rows and empty tables."""

import hashlib
import struct
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starshelf.llm import queries, queries_sql
from starshelf.llm.frames import stored
from starshelf.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    apply_random_edits,
    edge_case_rows,
    generate_text,
)
from tests.llm.test_repeated_spans import without_repeats
from tests.llm.test_secret_scan import reference_spans

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
    "pages": {"page_id": pa.int64(), "html": pa.string(), "url": pa.string()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
}
PIECE_COLUMNS = "doc_id start length ids_crc32 doc_tokens sequence_id offset"
COLUMNS_BY_QUERY = {
    queries.token_records: "doc_id start n_tokens ids_crc32",
    queries.jaccard_components: "doc_id n_shingles component_id",
    queries.exact_duplicates: "doc_id keep_id group_size kept text_sha256",
    queries.document_languages: "doc_id held_out lang_pred score",
    queries.archived_pages: "page_id payload_bytes payload_digest record_type refers_to",
    queries.benchmark_leaks: "doc_id contaminated item_ids question_overlap answer_overlap",
    queries.secret_spans: "doc_id n_assign n_access n_hex base_sha256 spans",
    queries.repeated_passages: "doc_id n_bytes n_removed n_spans kept_sha256",
    queries.toxicity_scores: "doc_id held_out score predicted",
    queries.packed_pieces: PIECE_COLUMNS,
    corpus_pipeline.run: PIECE_COLUMNS,
}
SQL_BY_QUERY = {
    queries.jaccard_components: queries_sql.JACCARD_COMPONENTS_SQL,
    queries.exact_duplicates: queries_sql.EXACT_DUPLICATES_SQL,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES_SQL,
}


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    """Return a column's values keyed by the table's ID column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        zip(
            table[next(iter(SCHEMAS[table_name]))].to_pylist(),
            table[column].to_pylist(),
        )
    )


def tokenize_corpus(data_dir: str, tokenizer_name: str) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    texts = read_column_by_id(data_dir, "documents", "text")
    return {
        doc_id: [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 1]
        for doc_id in sorted(texts)
    }


def checksum(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@pytest.mark.parametrize("job", COLUMNS_BY_QUERY)
def test_empty_tables_give_empty_results(spark, tmp_path, job):
    result = job(spark, write_corpus(tmp_path))
    assert result.columns == COLUMNS_BY_QUERY[job].split() and result.collect() == []


@pytest.mark.parametrize("job", SQL_BY_QUERY)
def test_jobs_match_reference_sql(spark, small_dir, tmp_path, job):
    rows = [
        *read_column_by_id(small_dir, "documents", "text").items(),
        *edge_case_rows()[:-1],
    ]
    data_dir = write_corpus(tmp_path, documents=rows, pages=rows)
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        assert to_multiset(job(spark, data_dir)) == to_multiset(
            connection.sql(SQL_BY_QUERY[job]).fetchall()
        )


def test_token_records_match_reference_tokenizer(spark, small_dir):
    expected, start = [], 0
    for doc_id, ids in tokenize_corpus(small_dir, queries.RECORD_TOKENIZER).items():
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert to_multiset(queries.token_records(spark, small_dir)) == to_multiset(expected)


def test_packed_pieces_need_little_padding(spark, medium_dir):
    ids_by_doc = tokenize_corpus(medium_dir, queries.PACKING_TOKENIZER)
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    assert all(
        row.ids_crc32
        == checksum(ids_by_doc[row.doc_id][row.start : row.start + row.length])
        for row in pieces
    )
    assert sum(row.length for row in pieces) == sum(map(len, ids_by_doc.values()))
    assert sum(row.length for row in pieces) > 0.98 * 2048 * len(
        {row.sequence_id for row in pieces}
    )


def test_language_id_meets_held_out_accuracy_threshold(spark, medium_dir):
    labels = read_column_by_id(medium_dir, "documents", "lang")
    predictions = queries.document_languages(spark, medium_dir).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        (i, zlib.crc32(str(i).encode()) % 3 == 1) for i in labels
    )
    outcomes = Counter(
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    )
    assert outcomes[True] >= 0.98 * outcomes.total()


def test_toxicity_scores_meet_held_out_f1_threshold(spark, medium_dir):
    labels = read_column_by_id(medium_dir, "labels", "toxic")
    predictions = queries.toxicity_scores(spark, medium_dir).collect()
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in predictions
        if row.held_out and row.doc_id in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        >= 0.8
    )


def test_benchmark_leaks_lists_items_contained_in_each_document(spark, medium_dir):
    items = read_column_by_id(medium_dir, "benchmark", "text")
    texts = read_column_by_id(medium_dir, "documents", "text")
    expected = [
        (doc_id, *(i for i in sorted(items) if items[i].upper() in text.upper()))
        for doc_id, text in texts.items()
    ]
    actual = queries.benchmark_leaks(spark, medium_dir).collect()
    assert to_multiset((row.doc_id, *row.item_ids) for row in actual) == to_multiset(
        expected
    )


def test_secret_span_counts_and_digests_match_reference(spark, medium_dir):
    expected = []
    for doc_id, text in read_column_by_id(medium_dir, "documents", "text").items():
        spans = reference_spans(text, whole_matches=True)
        counts = Counter(kind for kind, *_ in spans)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            (doc_id, counts["assign"], counts["access"], counts["hex"], digest)
        )
    assert to_multiset(
        queries.secret_spans(spark, medium_dir).drop("spans")
    ) == to_multiset(expected)


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    # These are fake credentials, used only for this test.
    rows = [
        (1, f'😀 Token = "{"0f" * 12}"', None),
        (2, f"AKIA{'Q7' * 8}SECRET=abcdef", None),
        (3, "token=short", None),
    ]
    spans_by_doc = {1: "assign:2:35,hex:11:35", 2: "access:0:26,assign:20:33", 3: ""}
    actual_df = queries.secret_spans(spark, write_corpus(tmp_path, documents=rows))
    expected = [
        (doc_id, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, spans in spans_by_doc.items()
    ]
    assert to_multiset(
        actual_df.select("doc_id", "base_sha256", "spans")
    ) == to_multiset(expected)


def test_repeated_passages_match_brute_force(spark, small_dir):
    deduplicated = without_repeats(
        list(read_column_by_id(small_dir, "documents", "text").items()), 400
    )
    expected = [
        (i, size, size - len(kept), len(spans), hashlib.sha256(kept).hexdigest())
        for i, size, spans, kept in deduplicated
    ]
    assert to_multiset(queries.repeated_passages(spark, small_dir)) == to_multiset(
        expected
    )


def test_each_pipeline_stage_drops_expected_documents(spark, tmp_path, output_dir):
    benchmark_text = generate_text(50, 40)
    duplicate_text = generate_text(51, 100)
    near_duplicate_text = generate_text(52, 300, "south")
    clean_rows = [
        (seed, generate_text(seed, 150, lang), lang)
        for seed, lang in enumerate(["north", "south"] * 10)
    ]
    clean_rows += [
        (None, generate_text(53, 100), None),
        (0, generate_text(54, 20_000), "north"),
    ]
    rows = [
        *clean_rows,
        *(
            (100, None, "north"),
            (101, "", None),
            (102, "12 34", "south"),
            (103, "xqwz " * 50, None),
        ),
        *(
            (200, duplicate_text, "north"),
            (201, duplicate_text.upper(), "north"),
            clean_rows[1],
        ),
        *(
            (300, near_duplicate_text, "south"),
            (301, apply_random_edits(near_duplicate_text, 4, 1), "south"),
        ),
        (400, f"{generate_text(55, 90)} {benchmark_text}", "north"),
    ]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_text)])
    docs = make_documents_df(spark, rows, "doc_id bigint, text string, lang string")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, [[100, 101, 102, 103], [200, 1], [301], [400]], strict=True
    ):
        filtered_df = stored(stage(spark, docs, data_dir))
        assert filtered_df.dtypes == docs.dtypes and not to_multiset(
            filtered_df
        ) - to_multiset(docs)
        assert Counter(
            row[0] for row in (to_multiset(docs) - to_multiset(filtered_df)).elements()
        ) == Counter(dropped_ids)
        docs = filtered_df
    pieces = pack_stage(spark, docs, data_dir)
    assert to_multiset(pieces.filter("start = 0").select("doc_id")) == to_multiset(
        docs.select("doc_id")
    )
    assert to_multiset(corpus_pipeline.run(spark, data_dir)) == to_multiset(pieces)
    assert to_multiset(
        corpus_pipeline.resume_pipeline(spark, data_dir, output_dir)
    ) == to_multiset(pieces)
