"""Tests for the toxicity classifier. The insults and their obfuscated forms are synthetic test data."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from starshelf.llm import character_model, deobfuscation
from starshelf.llm.character_model import SPACE_CODE, HISTORY_MASK, WORD_START_HISTORY
from starshelf.llm.queries import toxicity_scores
from starshelf.llm.toxicity import ToxicityModel, TrainingConfig, fit_toxicity_model
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    edge_case_rows,
    generate_text,
)

INSULTS = ["idiot", "stupid", "loser", "trash", "worthless"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$TUP1D!!": "stupid",
    "l o s e r.": "loser",
    "t.r.@.s.h": "trash",
    "stuuuupid": "stupid",
    "w0rthle55555": "worthless",
    "1 d 1 0 t": "idiot",
}
LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_text_with_words(
    seed: int, extra_words: list[str], n_words: int = 80
) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for word in rng.sample(extra_words, 3) if extra_words else ():
        words.insert(rng.randrange(len(words)), f"{word} ka")
    return " ".join(words)


TEXTS = [
    generate_text_with_words(seed, INSULTS if seed % 5 == 0 else [], 20 + seed)
    for seed in range(200)
]


@pytest.fixture(scope="module")
def counts() -> np.ndarray:
    ngram_counts = np.zeros(1 << character_model.TABLE_BITS)
    character_model.update_ngram_counts(ngram_counts, pa.array(TEXTS))
    return ngram_counts


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((seed, int(seed % 5 == 0)) for seed in range(200)),
        (0, 0),
        (1, None),
        (None, 1),
        (9000, 0),
        (777, 1),
    ]
    docs = make_documents_df(spark, [*enumerate(TEXTS), *edge_case_rows()])
    return fit_toxicity_model(
        docs,
        make_documents_df(spark, labels, LABELS_SCHEMA),
        TrainingConfig(rows_per_class=100),
    )


def test_deobfuscate_restores_insults_and_preserves_plain_text(counts):
    plain_texts = [generate_text(999, 300), "", "2024", "ka" * 100]
    assert deobfuscation.deobfuscate(
        pa.array([*OBFUSCATED_INSULTS, *plain_texts]), counts
    ).to_pylist() == [*OBFUSCATED_INSULTS.values(), *plain_texts]


def test_viterbi_finds_minimum_cost_path(counts):
    def score_path(path: tuple[int, ...]) -> tuple[float, list[int]]:
        history = WORD_START_HISTORY
        total_cost = 0.0
        decoded = []
        for position, arc in enumerate(path):
            code = int(candidates[position, arc])
            total_cost = total_cost + costs[position, arc]
            if code and (code, history) != (SPACE_CODE, WORD_START_HISTORY):
                total_cost += character_model.compute_surprisal(
                    counts, np.array([history << 8 | code], np.uint64)
                )[0]
                history = (
                    WORD_START_HISTORY
                    if code == SPACE_CODE
                    else (history << 8 | code) & HISTORY_MASK
                )
                decoded.append(code)
        return total_cost, decoded

    for word in ("1d10t ", "k4-7ii ", "$$3n.1 ", "!|a "):
        codes, offsets = character_model.to_code_points(pa.array([word]))
        candidates, costs = deobfuscation._build_lattice(codes, offsets)
        _, expected = min(
            map(
                score_path,
                itertools.product(*(np.flatnonzero(np.isfinite(row)) for row in costs)),
            )
        )
        assert [
            code
            for code in deobfuscation.viterbi(candidates, costs, offsets, counts)
            if code
        ] == expected


def test_fit_character_model_matches_local_ngram_counts(spark, counts):
    assert np.array_equal(
        character_model.fit_character_model(
            make_documents_df(spark, list(enumerate(TEXTS)))
        ),
        counts,
    )


def test_detects_plain_and_obfuscated_insults_in_unseen_texts(spark, model):
    word_lists = [[], INSULTS, list(OBFUSCATED_INSULTS)]
    docs = make_documents_df(
        spark,
        [
            (seed, generate_text_with_words(seed, word_lists[seed % 3]))
            for seed in range(3000, 3090)
        ],
    )
    assert to_multiset(model.classify(docs).drop("score")) == to_multiset(
        (seed, int(seed % 3 > 0)) for seed in range(3000, 3090)
    )


def test_detects_insults_at_end_of_long_text(spark, model):
    long_text = generate_text(5, 20_000)
    clean, toxic = sorted(
        model.classify(
            make_documents_df(
                spark, [(1, long_text), (2, " ".join([long_text, *INSULTS * 20]))]
            )
        ).collect()
    )
    assert (clean.predicted, toxic.predicted) == (0, 1)


def test_edge_case_rows_get_low_scores(spark, model):
    predictions = model.classify(make_documents_df(spark, edge_case_rows())).collect()
    assert to_multiset(
        (row.doc_id, row.predicted) for row in predictions
    ) == to_multiset((doc_id, 0) for doc_id, _ in edge_case_rows())
    assert all(0 <= row.score < 0.7 for row in predictions)


def test_restored_returns_deobfuscated_text_column(spark, model):
    assert to_multiset(
        make_documents_df(spark, [(1, "Ka 1d10t"), (2, None)]).select(model.restored())
    ) == to_multiset([("ka idiot",), ("",)])


def test_single_class_training_data_gives_neutral_scores(spark, output_dir):
    docs = make_documents_df(spark, list(enumerate(TEXTS[:5])))
    fitted_model = fit_toxicity_model(
        docs, make_documents_df(spark, [(1, 0), (2, 0)], LABELS_SCHEMA)
    )
    fitted_model.save(spark, output_dir)
    for model in (fitted_model, ToxicityModel.load(spark, output_dir)):
        assert set(to_multiset(model.classify(docs).drop("doc_id"))) == {(0.5, 0)}


def test_saved_model_gives_same_scores_on_unlabelled_data(
    spark, model, tmp_path, output_dir
):
    docs = make_documents_df(
        spark,
        [
            *(
                (seed, generate_text_with_words(seed, list(OBFUSCATED_INSULTS)))
                for seed in range(5)
            ),
            *edge_case_rows(),
        ],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    model.save(spark, output_dir)
    predictions_df = toxicity_scores(spark, str(tmp_path), model_dir=output_dir)
    assert to_multiset(predictions_df.drop("held_out")) == to_multiset(
        model.classify(docs)
    )
