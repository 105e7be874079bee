"""Tests for parsing, quarantining and writing line formats. All lines are synthetic, many deliberately malformed."""

import pytest

from starshelf.plans import conversion, line_files, vocabularies
from starshelf.sources.inputs import Inputs
from starshelf.sources.outputs import MalformedLinesError, Outputs
from tests.dirty_data import HARD_SPACE, LINE_SEPARATOR, WIDE_SPACE
from tests.support import collect_rows, settings, read_text_lines, write_tables

NULL_FIELDS = (None, None, None)


def test_rating_lines_get_first_matching_status(spark, tmp_path):
    cases = {
        "u,1,5,extra": ("ok", "u", 1, 5),
        " u , +01\t,-7 ": ("ok", " u ", 1, -7),
        ",9223372036854775807,0": ("ok", "", 2**63 - 1, 0),
        "": ("short", *NULL_FIELDS),
        "u，1，5": ("short", *NULL_FIELDS),
        "u,x,y": ("bad_item", *NULL_FIELDS),
        "u,9223372036854775808,1": ("bad_item", *NULL_FIELDS),
        "u,1,4.0": ("bad_rating", *NULL_FIELDS),
        "u,1,2147483648": ("bad_rating", *NULL_FIELDS),
        f"u,1,4{LINE_SEPARATOR}": ("bad_rating", *NULL_FIELDS),
    }
    data_dir = write_tables(
        tmp_path, rating_lines=[(n, "f", line) for n, line in enumerate(cases)]
    )
    assert [
        row[1:] for row in collect_rows(line_files.scan_ratings(spark, data_dir))
    ] == list(cases.values())


def test_only_rated_comment_lines_are_stripped_and_allow_null_item_id(spark, tmp_path):
    texts = [
        f'{WIDE_SPACE}u##*##1##*## 5##*##"good, 好{HARD_SPACE}',
        "u##*##x##*##5##*##",
        "u##*##1##*##a ",
        "u##*##1",
    ]
    lines = [
        (10 * k + n, "f", kind, text)
        for k, kind in enumerate(("rated", "unrated"))
        for n, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path, comment_lines=lines)
    assert collect_rows(line_files.scan_rated_comments(spark, data_dir)) == [
        (0, "ok", "u", 1, " 5", '"good, 好'),
        (1, "ok", "u", None, "5", ""),
        (2, "short", None, *NULL_FIELDS),
        (3, "short", None, *NULL_FIELDS),
    ]
    assert collect_rows(line_files.scan_unrated_comments(spark, data_dir)) == [
        (10, "ok", f"{WIDE_SPACE}u", 1, " 5"),
        (11, "bad_item", *NULL_FIELDS),
        (12, "ok", "u", 1, "a "),
        (13, "short", *NULL_FIELDS),
    ]


@pytest.mark.parametrize(
    "job, quarantine",
    [
        (line_files.scan_ratings, "rating_lines"),
        (line_files.scan_rated_comments, "rated_comment_lines"),
        (line_files.scan_unrated_comments, "unrated_comment_lines"),
    ],
)
def test_malformed_lines_are_quarantined_and_fail_strict_mode(
    spark, tmp_path, output_dir, empty_dir, job, quarantine
):
    comments = [(1, "f.txt", "rated", "cut off"), (2, "f.txt", "unrated", "cut off")]
    data_dir = write_tables(
        tmp_path,
        rating_lines=[(1, "f.txt", "cut off"), (2, "f.txt", "u,1,5")],
        comment_lines=comments,
    )
    with pytest.raises(MalformedLinesError, match="cut off"):
        job(spark, data_dir, output_dir, strict=True)
    quarantined_df = Outputs(spark, output_dir).read(f"quarantine/{quarantine}")
    assert collect_rows(quarantined_df, "file_name", "line_text", "reason") == [
        ("f.txt", "cut off", "short")
    ]
    assert job(spark, empty_dir, strict=True).isEmpty()


def test_lines_are_numbered_in_order_across_line_endings_and_file_splits(
    spark, tmp_path
):
    lines_dir = tmp_path / "rating_lines"
    lines_dir.mkdir()
    expected = []
    for file_name, line_ending, n_lines in (
        ("a 1+1.txt", "\r", 50),
        ("b.txt", "\r\n", 400),
        ("评分.txt", "\n", 200),
    ):
        lines = [f"读者{n},{n},5" if n % 7 else "" for n in range(n_lines)]
        (lines_dir / file_name).write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )
        expected += [(file_name, line) for line in lines]
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines_df = Inputs(spark, str(tmp_path)).table("rating_lines")
        assert collect_rows(lines_df) == [
            (n, *line) for n, line in enumerate(expected, 1)
        ]


def test_catalog_keeps_last_line_per_book(spark, tmp_path, output_dir):
    (tmp_path / "catalog_lines.txt").write_text("id,title\n1,Old\n2\n1,New, b ,a,,b\n")
    assert collect_rows(
        line_files.scan_item_catalog(spark, str(tmp_path), output_dir)
    ) == [
        (1, 2, ["New", " b ", "a", "", "b"], "New", ["a", "b"]),
        (2, 1, [], None, []),
    ]
    assert collect_rows(
        Outputs(spark, output_dir).read("quarantine/catalog_lines")
    ) == [(1, "id,title", "bad_item")]


def test_vocabulary_cap_counts_lines_rather_than_terms(spark, tmp_path):
    lines = [
        "('plot', 3)",
        "",
        "('plot', 3)",
        '("it\'s", 2)',
        " ('padded', 2)",
        "bare",
        "('late', 1)",
    ]
    (tmp_path / "vocabulary_lines.txt").write_bytes("\r\n".join(lines).encode())
    assert collect_rows(line_files.load_vocabulary(spark, str(tmp_path), cap=6)) == [
        ('"it', 0, 4),
        ("bare", 1, 6),
        ("plot", 2, 1),
    ]


def test_comment_export_overwrites_previous_output_and_round_trips(
    spark, tmp_path, dirty_dir, output_dir
):
    comments = [
        (1, "u", 1, "5", "a\r\nb##*##c", None),
        (2, "v", 2, None, None, None),
        (3, None, 3, "4", "no writer", None),
    ]
    line_files.split_rated_unrated(spark, dirty_dir, output_dir)
    line_files.split_rated_unrated(
        spark, write_tables(tmp_path, book_comments=comments), output_dir
    )
    assert [
        row[1:]
        for row in collect_rows(line_files.scan_rated_comments(spark, output_dir))
    ] == [("ok", "u", 1, "5", "a  b c")]
    assert [
        row[1:]
        for row in collect_rows(line_files.scan_unrated_comments(spark, output_dir))
    ] == [("ok", "v", 2, "")]
    assert collect_rows(
        Outputs(spark, output_dir).read("quarantine/book_comments"), "doc_id", "reason"
    ) == [(3, "null_user")]


def test_comment_file_outside_layout_directory_raises(spark, tmp_path):
    (tmp_path / "comment_lines").mkdir()
    (tmp_path / "comment_lines" / "stray.txt").write_text("u##*##1##*##text\n")
    with pytest.raises(Exception, match="stray.txt lies in neither"):
        line_files.scan_unrated_comments(spark, str(tmp_path))


def test_vocabulary_is_written_in_rank_order_and_overwritten_on_rerun(
    spark, dirty_dir, small_dir, output_dir
):
    vocabularies.build_vocabulary(spark, dirty_dir, output_dir)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        vocab_rows = collect_rows(
            vocabularies.build_vocabulary(spark, small_dir, output_dir),
            "rank",
            "line_text",
        )
    assert [rank for rank, _ in vocab_rows] == list(range(1, len(vocab_rows) + 1))
    assert read_text_lines(
        Outputs(spark, output_dir).folder("vocabulary_lines").current().path
    ) == [line for _, line in vocab_rows]


def test_curated_vocabulary_can_be_loaded(spark, dirty_dir, output_dir):
    curated_df = vocabularies.curate_vocabulary(spark, dirty_dir, output_dir, cap=40)
    assert collect_rows(
        line_files.load_vocabulary(spark, output_dir), "term", "line_no"
    ) == collect_rows(curated_df, "term", "rank")


def test_append_ratings_preserves_existing_lines_and_round_trips(
    spark, tmp_path, output_dir
):
    for n, line_ending in enumerate(("\n", "\r\n", "\r")):
        data_dir = write_tables(
            tmp_path / str(n),
            book_ratings=[(1, "读者", n, 5, None), (2, "", n, -1, None)],
        )
        conversion.append_ratings(spark, data_dir, output_dir, line_ending)
    scanned_df = line_files.scan_ratings(spark, output_dir, strict=True)
    expected = [
        (user, n, rating) for user, rating in (("", -1), ("读者", 5)) for n in range(3)
    ]
    assert collect_rows(scanned_df, "user_no", "item_id", "rating") == expected
