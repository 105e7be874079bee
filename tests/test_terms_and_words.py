"""Test tokenisation, word segmentation and new word discovery. All comment data is synthetic."""

import math
import statistics
from collections import Counter

import pyarrow as pa
import pytest
import regex
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starshelf.operators import keywords, new_words, segmentation
from starshelf.operators.word_cuts import TrieSegmenter
from starshelf.plans import comment_terms, comment_terms_sql
from starshelf.session import local_frame
from starshelf.sources import schemas
from starshelf.sources.inputs import Inputs
from starshelf.sources.outputs import Outputs
from tests import brute_force
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    collect_rows,
    settings,
    collect_sql_rows,
    write_tables,
)


def make_comments_df(spark, *texts):
    return local_frame(spark, enumerate(texts), "doc_id BIGINT, body STRING")


def test_terms_are_han_bigrams_and_multi_character_words(spark):
    comments_df = make_comments_df(
        spark,
        "很好看,Belo入门 a 赞",
        "哈哈哈𠮷 x_y ÉÉ😀42 e\N{COMBINING ACUTE ACCENT}e",
        None,
        " ",
    )
    assert collect_rows(keywords.term_counts(comments_df)) == [
        *((0, term, 1) for term in ("belo", "入门", "好看", "很好")),
        *((1, term, n) for term, n in (("42", 1), ("éé", 1), ("哈哈", 2), ("哈𠮷", 1))),
    ]


def test_long_character_runs_are_not_truncated(spark):
    comments_df = make_comments_df(spark, "𠮷一" * 100_000 + "完", "a𐐀" * 100_000)
    assert collect_rows(
        keywords.term_counts(comments_df).select(F.length("term"), "n")
    ) == [
        (2, 1),
        (2, 99_999),
        (2, 100_000),
        (200_000, 1),
    ]
    lexicon_df = local_frame(
        spark, [("𠮷一", 5, None)], schemas.TABLE_SCHEMAS["lexicon"]
    )
    assert collect_rows(segmentation.segment(comments_df, lexicon_df)) == [
        (0, ["𠮷一"] * 100_000 + ["完"]),
        (1, ["a𐐨" * 100_000]),
    ]


def test_saved_idf_weights_rank_keywords_in_new_comments(spark, tmp_path, output_dir):
    def write_comments(name, *texts):
        return write_tables(
            tmp_path / name,
            book_comments=[
                (n, "u", 1, None, text, None) for n, text in enumerate(texts)
            ],
        )

    comment_terms.term_idf(
        spark, write_comments("old", "common rare", "common", None), output_dir
    )
    keywords_df = comment_terms.extract_keywords(
        spark,
        write_comments("new", "common unseen rare rare rare"),
        f"{output_dir}/term_weights",
    )
    assert_rows_equal(
        keywords_df,
        [
            (0, 1, "rare", 3 * math.log(2)),
            (0, 2, "unseen", math.log(4)),
            (0, 3, "common", math.log(4 / 3)),
        ],
    )


@pytest.mark.parametrize("min_share, max_error", [(0.0005, 0.0001), (0.005, 0.002)])
def test_approx_frequent_terms_are_within_error_bound(
    spark, medium_dir, min_share, max_error
):
    exact_counts = dict(
        collect_sql_rows(
            f"SELECT term, sum(n)::BIGINT FROM ({comment_terms_sql.TERM_COUNTS}) GROUP BY term",
            medium_dir,
        )
    )
    total = sum(exact_counts.values())
    estimates = collect_rows(
        comment_terms.approx_frequent_terms(spark, medium_dir, min_share, max_error)
    )
    assert (
        {term for term, _, _ in estimates}
        >= {term for term, n in exact_counts.items() if n >= min_share * total}
        != set()
    )
    for term, estimate, reported_total in estimates:
        assert reported_total == total
        assert 0 <= estimate - exact_counts[term] <= max_error * total
        assert exact_counts[term] >= (min_share - max_error) * total


@hypothesis_settings(database=None, deadline=None, max_examples=500)
@given(
    st.text("甲乙丙", max_size=9),
    st.dictionaries(
        st.text("甲乙丙", min_size=1, max_size=4), st.sampled_from([1, 2, 4, 16])
    ),
)
def test_trie_segmenter_matches_brute_force(run, frequencies):
    unknown_log_prob = -math.log(sum(frequencies.values()) or 1)
    log_probs = {
        word: math.log(freq) + unknown_log_prob for word, freq in frequencies.items()
    }
    runs = pa.array([[run], [], ["甲乙", run[::-1], run]])
    forward, backward = (
        brute_force.best_segmentation(text, frequencies) for text in (run, run[::-1])
    )
    actual = TrieSegmenter(log_probs, unknown_log_prob).cut(
        runs, pa.array([[True], [], [False, True, True]])
    )
    assert actual.to_pylist() == [forward, [], ["甲乙", *backward, *forward]]


@pytest.mark.parametrize(
    "session_settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "join"]
)
def test_segment_comments_matches_brute_force(spark, dirty_dir, session_settings):
    frequencies = dict(collect_sql_rows("SELECT word, freq FROM lexicon", dirty_dir))
    with settings(spark, session_settings):
        words_by_doc = dict(
            collect_rows(comment_terms.segment_comments(spark, dirty_dir))
        )
    for doc_id, body in collect_sql_rows(
        "SELECT doc_id, coalesce(body, '') FROM book_comments", dirty_dir
    ):
        runs = regex.findall(
            r"(?V1)(\p{Han}+)|([[\p{L}\p{N}]--\p{Han}]+)", body.lower()
        )
        words = words_by_doc.pop(doc_id)
        assert "".join(words) == "".join(han + non_han for han, non_han in runs)
        if len(body) < 1000:
            assert words == [
                word
                for han, non_han in runs
                for word in brute_force.best_segmentation(han, frequencies) or [non_han]
            ]
    assert not words_by_doc


def test_lexicon_keywords_are_ranked_by_tf_idf(spark, dirty_dir):
    weights = dict(
        collect_sql_rows(
            "SELECT word, weight FROM lexicon WHERE weight IS NOT NULL", dirty_dir
        )
    )
    median = statistics.median_high(weights.values())
    expected = []
    for doc_id, words in collect_rows(comment_terms.segment_comments(spark, dirty_dir)):
        counts = Counter(word for word in words if len(word) > 1)
        scored = [
            (word, weights.get(word, median) * n / counts.total())
            for word, n in counts.items()
        ]
        top_keywords = sorted(
            scored, key=lambda entry: (-round(entry[1], 9), entry[0])
        )[:10]
        expected += [
            (doc_id, rank, *entry) for rank, entry in enumerate(top_keywords, 1)
        ]
    assert_rows_equal(comment_terms.lexicon_keywords(spark, dirty_dir), expected)


@pytest.mark.parametrize(
    "weights, median", [([4.0, 1.0, None, 3.0, 2.0], 3.0), ([None], 1.0)]
)
def test_median_idf_uses_upper_median(spark, weights, median):
    lexicon_df = local_frame(
        spark,
        [(str(n), 1, weight) for n, weight in enumerate(weights)],
        schemas.TABLE_SCHEMAS["lexicon"],
    )
    assert segmentation.compute_median_idf(lexicon_df) == median


def test_discovers_words_held_out_from_lexicon(spark, medium_dir):
    inputs = Inputs(spark, medium_dir)
    comments_df = inputs.table("book_comments").select("doc_id", "body")
    lexicon_df = inputs.table("lexicon")
    word_counts = Counter(
        word
        for _, words in collect_rows(segmentation.segment(comments_df, lexicon_df))
        for word in words
    )
    frequent_words = [
        word
        for (word,) in collect_rows(lexicon_df, "word")
        if word_counts[word] >= 8 and regex.fullmatch(r"\p{Han}{2,4}", word)
    ]
    held_out = frequent_words[::8]
    discovered = {
        word
        for (word,) in collect_rows(
            new_words.discover_words(
                comments_df, lexicon_df.filter(~F.col("word").isin(held_out)), 5
            ),
            "word",
        )
    }
    assert len(held_out) > 50
    assert len(discovered.intersection(held_out)) >= 0.85 * len(held_out)
    segmented = collect_rows(
        segmentation.segment(make_comments_df(spark, *discovered), lexicon_df)
    )
    false_compounds = [
        words
        for _, words in segmented
        if len(words) > 1 and any(len(word) > 1 for word in words)
    ]
    assert len(false_compounds) <= 0.1 * len(discovered)


@pytest.mark.parametrize(
    "name",
    ["陀思妥耶夫斯基传", "".join(map(chr, range(0x7000, 0x7013)))],
    ids=["8", "19"],
)
def test_discovers_long_name_and_counts_all_occurrences(spark, name):
    known_words = [chr(0x5000 + n) + chr(0x6000 + n) for n in range(60)]
    texts_with_name = [
        f"{known_words[n]}{name}{known_words[n + 20]}" for n in range(12)
    ]
    repetitive_texts = [f"{word}{'好看' * 3000}" for word in known_words[:6]]
    texts = [
        *texts_with_name,
        *texts_with_name[:1] * 30,
        *repetitive_texts,
        *(a + b for a, b in zip(known_words, known_words[7:])),
    ]
    lexicon_df = local_frame(
        spark,
        [(word, 100, 5.0) for word in [*known_words, "好看"]],
        schemas.TABLE_SCHEMAS["lexicon"],
    )
    assert collect_rows(
        new_words.discover_words(make_comments_df(spark, *texts), lexicon_df, 5),
        "word",
        "n_uses",
    ) == [(name, 42)]


def test_discovers_name_but_not_substrings_or_boilerplate(spark, tmp_path, output_dir):
    known_words = [chr(0x5000 + n) + chr(0x6000 + n) for n in range(60)]
    texts_with_name = [
        f"{known_words[n]}林黛玉{known_words[n + 20]}" for n in range(12)
    ]
    texts = [
        *texts_with_name,
        *(a + b for a, b in zip(known_words, known_words[7:])),
        *["五星好评"] * 30,
        *(f"{w}哈哈哈{w}" for w in known_words[:9]),
    ]
    input_dir = write_tables(
        tmp_path,
        book_comments=[
            (n, "u", 1, None, text, None) for n, text in enumerate([*texts, None])
        ],
        lexicon=[(word, 100, 5.0) for word in known_words],
    )
    assert collect_rows(
        comment_terms.discover_new_words(spark, input_dir, output_dir), "word", "n_uses"
    ) == [("林黛玉", 12)]
    extended_lexicon_df = (
        Outputs(spark, output_dir).folder("extended_lexicon").current().table("lexicon")
    )
    assert collect_rows(
        segmentation.segment(
            make_comments_df(spark, texts_with_name[0]), extended_lexicon_df
        )
    ) == [(0, [known_words[0], "林黛玉", known_words[20]])]
    keywords_df = comment_terms.lexicon_keywords(
        spark, input_dir, f"{output_dir}/extended_lexicon"
    )
    assert collect_rows(keywords_df.filter("word = '林黛玉'"), "doc_id") == [
        (n,) for n in range(12)
    ]
