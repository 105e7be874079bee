import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from starshelf.llm import exchange, jaccard_join, jaccard_screen
from starshelf.llm.components import find_connected_components
from starshelf.llm.jaccard_join import JaccardJoin
from starshelf.llm.segments import (
    BlockIndex,
    SimilarityConfig,
    select_cheapest_probes,
    build_shingle_sets,
)
from starshelf.session import local_frame
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    apply_random_edits,
    edge_case_rows,
    generate_text,
)
from tests.support import NO_BROADCAST_CONF, settings


def shingles(text: str | None, n: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    )


def find_similar_pairs(
    sets: list[frozenset], percent: int = 75
) -> list[tuple[int, int]]:
    pairs = itertools.combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))
    ]


def components(
    rows: list[tuple], similarity: SimilarityConfig = SimilarityConfig()
) -> list[tuple]:
    sets = [shingles(text, similarity.shingle_words) for _, text in rows]
    groups = [{idx} for idx in range(len(rows))]
    for i, j in find_similar_pairs(sets, similarity.percent):
        merged = groups[i] | groups[j]
        for member in merged:
            groups[member] = merged
    ids = [
        [rows[idx][0] for idx in group if rows[idx][0] is not None] for group in groups
    ]
    return [
        (doc_id, len(shingle_set), min(member_ids, default=None))
        for (doc_id, _), shingle_set, member_ids in zip(rows, sets, ids)
    ]


def build_corpus() -> list[tuple]:
    """Build a corpus with near-threshold and cross-band pairs, a chain, many near-duplicates and shared boilerplate."""
    texts = [
        "one",
        "ONE",
        "one two",
        "one\ttwo ",
        "two one",
        "a b c d e",
        "a b c d e a b c d e",
    ]
    for n_shingles in (3, 4, 8, 16, 17, 20, 64, 65, 84, 128, 170, 700):
        words = generate_text(n_shingles, n_shingles + 4).split()
        min_match_words = -(-3 * n_shingles // 4) + 4
        texts += map(
            " ".join, (words, words[:min_match_words], words[-min_match_words + 1 :])
        )
    chain = generate_text(1, 400).split()
    base = generate_text(2, 150)
    boilerplate = generate_text(5, 80)
    texts += (" ".join(chain[start : start + 100]) for start in range(0, 300, 10))
    texts += (apply_random_edits(base, 1 + seed % 14, seed) for seed in range(120))
    texts += (
        f"{boilerplate} {generate_text(100 + seed, 5 + seed)}" for seed in range(40)
    )
    texts += [base] * 30 + [generate_text(200 + seed, 60) for seed in range(40)]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


ROWS = build_corpus()


@pytest.fixture(scope="module")
def in_small_blocks(spark):
    with settings(spark, NO_BROADCAST_CONF):
        return JaccardJoin(make_documents_df(spark, ROWS), block_weight=1500)


def test_components_match_brute_force_across_many_blocks(spark, in_small_blocks):
    with settings(spark, NO_BROADCAST_CONF):
        assert to_multiset(in_small_blocks.components()) == to_multiset(
            components(ROWS)
        )


def test_pairs_and_membership_match_brute_force(in_small_blocks):
    canonical_ids = {}
    for doc_id, text in sorted(ROWS, key=lambda row: (row[0] is None, row[0] or 0)):
        canonical_ids.setdefault(shingles(text), doc_id)
    assert to_multiset(in_small_blocks.membership()) == to_multiset(
        (i, canonical_ids[shingles(t)] if shingles(t) else i) for i, t in ROWS
    )
    sets = list(canonical_ids)
    pairs = [(sets[i], sets[j]) for i, j in find_similar_pairs(sets)]
    actual = [
        (frozenset(ids), intersection, union)
        for *ids, intersection, union in in_small_blocks.pairs().collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (frozenset((canonical_ids[a], canonical_ids[b])), len(a & b), len(a | b))
        for a, b in pairs
    )


def test_link_counts_match_brute_force(in_small_blocks):
    degrees = Counter(
        itertools.chain.from_iterable(
            find_similar_pairs([shingles(text) for _, text in ROWS])
        )
    )
    assert to_multiset(in_small_blocks.link_counts()) == to_multiset(
        (doc_id, degrees[i]) for i, (doc_id, _) in enumerate(ROWS)
    )


def test_custom_shingle_size_and_threshold_with_one_block_per_set(spark):
    similarity = SimilarityConfig(shingle_words=2, percent=55)
    rows = ROWS[:70]
    actual = JaccardJoin(
        make_documents_df(spark, rows), similarity, block_weight=1
    ).components()
    assert to_multiset(actual) == to_multiset(components(rows, similarity))


def test_keeps_one_row_per_component(spark):
    base = generate_text(7, 200)
    rows = [
        (3, base),
        *[(2, apply_random_edits(base, 2, 1))] * 2,
        (None, base),
        (8, generate_text(8, 50)),
        (9, ""),
        (10, ""),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated_df = JaccardJoin(docs).one_per_component()
    assert deduplicated_df.dtypes == docs.dtypes
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [rows[1], *rows[4:]]
    )


@trials(max_examples=150, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=25),
    st.integers(50, 100),
)
def test_block_index_links_match_brute_force(word_sets, percent):
    texts = pa.array(" ".join(map(str, words)) for words in word_sets)
    actual = BlockIndex(texts, SimilarityConfig(1, percent)).links(
        texts, lambda query, candidates: candidates != query
    )
    assert {(min(link[:2]), max(link[:2])) for link in actual} == set(
        find_similar_pairs(list(map(frozenset, word_sets)), percent)
    )


def test_probe_selection_prefers_secondary_lookups_to_long_posting_lists():
    similarity = SimilarityConfig()
    sets = build_shingle_sets(pa.array([generate_text(1, 132)]), similarity)
    _, baseline_probes = select_cheapest_probes(
        sets, similarity, lambda keys: np.zeros(len(keys))
    )
    hot_keys = baseline_probes[:30]
    _, probes = select_cheapest_probes(
        sets, similarity, lambda keys: 1000 * np.isin(keys, hot_keys)
    )
    assert (
        not np.isin(probes, hot_keys).any()
        and (probes & 1).any()
        and not (baseline_probes & 1).any()
    )


def test_bucket_results_are_correct_when_processed_in_chunks(monkeypatch):
    monkeypatch.setattr(exchange, "ENTRIES_PER_BUCKET", 2)
    owner_signatures = [
        (10, 1),
        (12, 2),
        (10, 1),
        (14, 2),
        (16, 3),
        (12, 2),
        (10, 1),
        (12, 2),
        (12, 4),
    ]
    assert sorted(
        jaccard_screen._find_unique_signature_owners(
            iter(
                np.array(owner_signatures, jaccard_screen.OWNER_SIGNATURE_DTYPE)[
                    :, None
                ]
            )
        )
    ) == [10, 12, 16]

    hot_key_rows = [(2, block, 1, 1, 0) for block in range(9)]
    rows = [
        (4, 0, 1, 0, 1),
        (6, 0, 1, 0, 1),
        *hot_key_rows,
        (4, 1, 1, 1, 0),
        (6, 1, 1, 0, 1),
    ]
    postings = np.array(rows, jaccard_join.POSTING_DTYPE)
    actual = pa.Table.from_batches(
        jaccard_join._find_cross_block_postings(iter(postings[:, None]))
    ).to_pylist()
    assert to_multiset(row.values() for row in actual) == to_multiset(
        [(4, 0, 1, 0, 1), (4, 1, 1, 1, 0), *hot_key_rows]
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(100, 200)), (7, 7)]
    actual = find_connected_components(local_frame(spark, edges, "a bigint, b bigint"))
    assert to_multiset(actual) == to_multiset(
        (node, 0 if node < 60 else 100)
        for node in (*range(1, 60), *range(101, 200), 500)
    )
