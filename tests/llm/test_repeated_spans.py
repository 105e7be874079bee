import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from starshelf.llm import anchors
from starshelf.llm.repeated_spans import remove_repeated_spans
from starshelf.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    apply_random_edits,
    edge_case_rows,
    generate_text,
)
from tests.support import NO_BROADCAST_CONF, settings


def without_repeats(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[start : start + length])
        for text in texts
        for start in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[hash(text[start : start + length])] > 1:
                removal_mask[start : start + length] = b"x" * length
        spans = tuple(run.span() for run in re.finditer(b"x+", removal_mask))
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def build_corpus() -> list[tuple]:
    shared_text = generate_text(1, 150, "south")
    base_text = generate_text(2, 500)
    long_text = generate_text(3, 25_000)
    at_threshold = generate_text(4, 100)[:400]
    below_threshold = generate_text(5, 100)[:399]
    split_text = generate_text(6, 200)[:600]
    texts = [
        *(
            f"{generate_text(10 + seed, 70)} {shared_text[: 300 + 20 * seed]} {generate_text(60 + seed, 70)}"
            for seed in range(40)
        ),
        *(apply_random_edits(base_text, 1 + seed % 6, seed) for seed in range(15)),
        *(
            f"{delimiter}{text}{delimiter}"
            for text in (at_threshold, below_threshold)
            for delimiter in "<>"
        ),
        *(split_text[:300], split_text[300:], split_text),
        *(
            "a" * 400,
            "b" * 401,
            "\0" * 900,
            "xy" * 40_000,
            f"{generate_text(7, 90)}|{generate_text(8, 50)}|{generate_text(7, 90)}",
        ),
        *(long_text, f"moved {long_text[:100_000]} on", *[generate_text(9, 80)] * 50),
    ]
    return [*enumerate(texts), *edge_case_rows()]


def collect_tuples(df) -> list[tuple]:
    return [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), row.kept)
        for row in df.collect()
    ]


@pytest.mark.parametrize("shard_bytes", [1, 5000, 1 << 19])
def test_removal_matches_brute_force_for_any_shard_size(spark, shard_bytes):
    rows = build_corpus()
    with settings(spark, NO_BROADCAST_CONF):
        actual = collect_tuples(
            remove_repeated_spans(
                make_documents_df(spark, rows), shard_bytes=shard_bytes
            )
        )
    assert to_multiset(actual) == to_multiset(without_repeats(rows, 400))


@pytest.mark.parametrize("length", [1, 13, 30])
def test_removal_matches_brute_force_for_custom_min_length(spark, length):
    rows = [
        *((seed, generate_text(seed % 25, seed * 5)) for seed in range(30)),
        (30, "QZ"),
    ]
    assert to_multiset(
        collect_tuples(
            remove_repeated_spans(make_documents_df(spark, rows), length, 700)
        )
    ) == to_multiset(without_repeats(rows, length))


def test_anchor_runs_are_independent_of_position_in_batch():
    text = f"{generate_text(1, 15_000)} {'ab' * 300}"

    def compute_runs_after(*preceding_texts: str) -> list[dict]:
        batch = pa.record_batch(
            {
                "row_key": [*[0] * len(preceding_texts), 1, 0],
                "text": [*preceding_texts, text, ""],
            }
        )
        return [
            run
            for run in next(anchors._compute_anchor_runs(batch, 400)).to_pylist()
            if run["row_key"]
        ]

    assert (
        compute_runs_after()
        == compute_runs_after("", "short")
        == compute_runs_after(generate_text(2, 9000))
    )
    assert sum(run["n_windows"] for run in compute_runs_after()) == len(text) - 399


@trials(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 11])).map(
        b"".join
    )
)
def test_suffix_and_lcp_arrays_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(data, suffix_array).tolist() == expected_lcp
