import base64
import gzip
import hashlib
import io
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from starshelf.llm import warc
from starshelf.llm.content_archive import ContentArchive
from tests.llm.corpus import to_multiset, make_documents_df, edge_case_rows
from tests.support import NO_BROADCAST_CONF, get_physical_plan, settings

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Synthetic test inputs: a payload that looks like a WARC record, and a URL that attempts header injection.
NESTED_WARC_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
HEADER_INJECTION_URL = "http://example.org/a b\r\nWARC-Type: revisit"
ROWS = [
    (1, HEADER_INJECTION_URL, NESTED_WARC_PAYLOAD),
    (2, "", NESTED_WARC_PAYLOAD),
    *((100 + i, f"http://example.org/{i}", "<p>Not found</p>") for i in range(1500)),
    *((page_id, None, html) for page_id, html in edge_case_rows()),
]


def make_warc_record(header_fields: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%bcontent-length:  %d\r\n\r\n%b\r\n\r\n" % (
        header_fields,
        len(block),
        block,
    )


THIRD_PARTY_RECORDS = [
    make_warc_record(
        b"WARC-Type: warcinfo\r\nX-Odd:  \xff folded\r\n\tline\r\n",
        b"software: none\r\n\r\nmore",
    ),
    make_warc_record(
        b"WARC-Type: response\r\nContent-Type: application/http\r\n",
        b"HTTP/1.0 200 OK\nDate: one\n\n\x00\xfebody",
    ),
    make_warc_record(
        b"WARC-Type: response\r\nContent-Type: application/http\r\n",
        b"HTTP/1.1 200 OK\r\n\r\n\x00\xfebody",
    ),
    make_warc_record(
        b"WARC-Type: resource\r\nWARC-Payload-Digest: sha1:WRONG\r\n", b""
    ),
]


def expected_record_metadata(min_revisit_bytes: int) -> list[tuple]:
    first_id_by_payload, results = {}, []
    for page_id, _, html in sorted(ROWS, key=lambda row: (row[0] is None, row[0] or 0)):
        payload = (html or "").encode()
        is_revisit = (
            payload in first_id_by_payload and len(payload) >= min_revisit_bytes
        )
        type_and_reference = (
            ("revisit", first_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        results.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
        first_id_by_payload.setdefault(payload, page_id)
    return results


@pytest.mark.parametrize("min_revisit_bytes", [0, 20])
def test_pages_round_trip_through_archive_and_warc_files(
    spark, output_dir, min_revisit_bytes
):
    pages = make_documents_df(spark, ROWS, PAGES_SCHEMA)
    archive = ContentArchive(spark, f"{output_dir}/archive")
    with settings(spark, NO_BROADCAST_CONF):
        archive.add(
            warc.build_page_headers(pages, min_revisit_bytes),
            warc.encode_page_payloads(pages),
        )
        warc.write_warc(archive.records(), f"{output_dir}/files")
        records = warc.read_warc(spark, f"{output_dir}/files")
        assert to_multiset(warc.describe_pages(records)) == to_multiset(
            expected_record_metadata(min_revisit_bytes)
        )
    assert to_multiset(records) == to_multiset(archive.records())
    assert to_multiset(archive.payloads().select("payload")) == to_multiset(
        {((html or "").encode(),) for *_, html in ROWS}
    )
    target_uris = {
        row[0]
        for row in records.select(
            warc.extract_header_field("WARC-Target-URI")
        ).collect()
    }
    assert {
        "about:blank",
        "http://example.org/a%20b%0D%0AWARC-Type:%20revisit",
    } < target_uris


def test_read_ignores_partial_output_of_failed_task_attempt(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            deadline = time.monotonic() + 60
            while not list(tmp_path.glob("*.warc.gz")) and time.monotonic() < deadline:
                time.sleep(0.1)
            raise RuntimeError("made up for the test: the executor is lost")

    header, http_head, _ = next(
        warc.parse_records(
            io.BytesIO(make_warc_record(b"WARC-Type: resource\r\n", b"00000"))
        )
    )
    ids_df = spark.range(10_000, 70_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    records = ids_df.select(
        F.lit(header), F.lit(http_head), F.col("id").cast("string").cast("binary")
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        warc.write_warc(records.toDF(*warc.RECORD_PARTS), str(tmp_path))
    assert len(list(tmp_path.glob("*.warc.gz"))) > 2
    payloads = warc.read_warc(spark, str(tmp_path)).select("payload").collect()
    assert sorted(int(payload) for (payload,) in payloads) == list(
        range(10_000, 70_000)
    )


@pytest.fixture
def foreign_archive(spark, tmp_path) -> ContentArchive:
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS[:2]))
    (tmp_path / "in" / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS[2:]))
    )
    archive = ContentArchive(spark, str(tmp_path / "archive"), n_buckets=2)
    archive.add_records(warc.read_warc(spark, str(tmp_path / "in")))
    return archive


def test_third_party_records_round_trip_with_deduplicated_payloads(
    spark, tmp_path, foreign_archive
):
    foreign_archive.add_records(warc.read_warc(spark, str(tmp_path / "in")))
    rebuilt_records = [
        b"".join((*parts, warc.RECORD_END))
        for parts in foreign_archive.records().collect()
    ]
    assert sorted(rebuilt_records) == sorted(THIRD_PARTY_RECORDS * 2)
    assert foreign_archive.payloads().count() == 3
    assert get_physical_plan(foreign_archive.records()).count("Exchange") == 1


def test_archive_rejects_corrupt_payload(tmp_path, foreign_archive):
    path = next(
        path
        for path in (tmp_path / "archive" / "payloads").glob("*.parquet")
        if len(pq.read_table(path))
    )
    original_table = pq.read_table(path)
    corrupt_table = original_table.set_column(
        1, "payload", pa.array([b"altered"] * len(original_table))
    )
    pq.write_table(
        corrupt_table, path.with_name(path.name.replace("part-", "altered-"))
    )
    with pytest.raises(Exception, match="damaged payload"):
        foreign_archive.records().collect()


@pytest.mark.parametrize(
    "damaged",
    [
        THIRD_PARTY_RECORDS[0][:-5],
        THIRD_PARTY_RECORDS[0][:20],
        b"<html>",
        THIRD_PARTY_RECORDS[0].replace(b"more", b"mo"),
    ],
)
def test_parse_records_rejects_corrupt_files(damaged):
    with pytest.raises(warc.CorruptArchiveError):
        list(warc.parse_records(io.BytesIO(damaged)))
