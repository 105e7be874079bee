import math
from collections import Counter

import numpy as np
import pytest

from starshelf.llm import decontamination
from starshelf.llm.block_max_wand import BlockMaxIndex
from starshelf.llm.decontamination import (
    OverlapConfig,
    flag_contamination,
    find_leaks,
    drop_contaminated,
)
from starshelf.session import local_frame
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    apply_random_edits,
    edge_case_rows,
    generate_text,
)

BENCHMARK_ITEMS = {
    item_id: generate_text(3000 + item_id, n_words)
    for item_id, n_words in enumerate([15, 30, 60, 500, *[40] * 60])
}


@pytest.fixture(scope="module")
def benchmark(spark):
    edge_case_items = [
        (70, None),
        (71, ""),
        (72, "ka ti"),
        (0, BENCHMARK_ITEMS[0]),
        (73, "Die Straße führt über 七座很老的桥"),
    ]
    return make_documents_df(
        spark,
        [*BENCHMARK_ITEMS.items(), *edge_case_items],
        "item_id bigint, text string",
    )


@pytest.mark.parametrize("seed", range(20))
def test_block_max_wand_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    impacts = rng.zipf(1.6, (40, 300)).clip(max=60) * (
        rng.random((40, 300)) < rng.random((40, 1)) ** 2
    )
    query_term_mask = rng.random((50, 40)) < rng.random((50, 1))
    threshold = 1 + 10 * seed
    index = BlockMaxIndex(*impacts.nonzero(), impacts[impacts > 0])
    queries, terms = query_term_mask.nonzero()
    list_ids = index.lists_of(terms.copy())
    scores = query_term_mask @ impacts
    actual = index.search(queries[list_ids >= 0], list_ids[list_ids >= 0], threshold)
    assert sorted(actual.tolist()) == [
        [*pos, scores[*pos]] for pos in np.argwhere(scores >= threshold).tolist()
    ]


def test_impacts_are_normalized_bm25_scores(spark):
    texts = ["a b a b c", "a b d", "e f"]
    bigram_counts = [Counter(zip(text.split(), text.split()[1:])) for text in texts]
    items = local_frame(
        spark,
        zip(range(3), texts, [""] * 3),
        "item long, question string, answer string",
    )
    scores = []
    for term, tf in bigram_counts[0].items():
        doc_freq = sum(term in counts for counts in bigram_counts)
        scores.append(
            math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
            * tf
            * 2.2
            / (tf + 1.2 * (0.25 + 0.75 * 4 / (7 / 3)))
        )
    postings = decontamination.build_bm25_postings(items).filter("item = 0").collect()
    actual = [row.impact / decontamination.SCORE_SCALE for row in postings]
    assert sorted(actual) == pytest.approx(
        sorted(score / sum(scores) for score in scores), abs=1e-5
    )


@pytest.mark.parametrize("index_bytes", [8 << 20, 8000])
def test_flags_contamination_at_any_offset_without_false_positives(
    spark, benchmark, index_bytes
):
    def pad_with_filler(passage: str, n_before: int = 300) -> str:
        return f"{generate_text(n_before, n_before)} {passage} {generate_text(7, 150)}"

    cases = [
        *(
            (pad_with_filler(BENCHMARK_ITEMS[2], n_before), [2])
            for n_before in (*range(0, 140, 7), 30_000)
        ),
        (BENCHMARK_ITEMS[0], [0]),
        (pad_with_filler(BENCHMARK_ITEMS[0].upper().replace(" ", "!!\n“")), [0]),
        (
            pad_with_filler(
                f"{BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[9]} {BENCHMARK_ITEMS[1]}"
            ),
            [1, 9],
        ),
        (pad_with_filler(apply_random_edits(BENCHMARK_ITEMS[2], 4, 1)), [2]),
        (pad_with_filler(" ".join(BENCHMARK_ITEMS[3].split()[100:400])), [3]),
        (pad_with_filler("DIE STRASSE FÜHRT ÜBER七座很老的桥。"), [73]),
        (pad_with_filler(" ".join(BENCHMARK_ITEMS[2].split()[:10])), []),
        (pad_with_filler(" ".join(sorted(BENCHMARK_ITEMS[2].split()))), []),
        (
            pad_with_filler(
                " so ".join(
                    map(
                        " ".join,
                        zip(BENCHMARK_ITEMS[1].split(), BENCHMARK_ITEMS[1].split()[1:]),
                    )
                )
            ),
            [],
        ),
    ]
    docs = make_documents_df(
        spark, [*((i, text) for i, (text, _) in enumerate(cases)), *edge_case_rows()]
    )
    actual = flag_contamination(
        docs, benchmark, OverlapConfig(index_bytes=index_bytes)
    ).collect()
    expected = [(i, bool(ids), *ids) for i, (_, ids) in enumerate(cases)]
    expected += [(doc_id, False) for doc_id, _ in edge_case_rows()]
    assert to_multiset(
        (row.doc_id, row.contaminated, *row.item_ids) for row in actual
    ) == to_multiset(expected)


@pytest.mark.parametrize("in_one_column", [True, False])
def test_question_and_answer_are_verified_separately(spark, in_one_column):
    question = f"{BENCHMARK_ITEMS[1]}?"
    answer = "forty two"
    if in_one_column:
        items = make_documents_df(
            spark, [(5, f"{question} {answer}")], "item_id bigint, text string"
        )
    else:
        rows = [(5, question, answer), (6, None, None)]
        items = make_documents_df(
            spark, rows, "item_id int, question string, answer string"
        )
    docs = make_documents_df(
        spark,
        [
            (1, f"{question} It is {answer}."),
            (2, f"{question} Nobody knows."),
            (3, answer),
        ],
    )
    assert to_multiset(find_leaks(docs, items).drop("bm25_share")) == to_multiset(
        [(1, 5, 1.0, 1.0), (2, 5, 1.0, 0.0)]
    )


def test_drops_only_contaminated_rows_even_with_duplicate_ids(spark, benchmark):
    docs = make_documents_df(
        spark,
        [
            (9004, BENCHMARK_ITEMS[5]),
            (None, BENCHMARK_ITEMS[6]),
            (1, BENCHMARK_ITEMS[7]),
            (1, BENCHMARK_ITEMS[7]),
            *edge_case_rows(),
        ],
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.dtypes == docs.dtypes
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        edge_case_rows()
    )
