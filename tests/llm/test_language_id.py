import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starshelf.llm.language_id import LanguageModel, SamplingConfig, fit_language_model
from starshelf.llm.queries import document_languages
from starshelf.llm.suffix_automaton import (
    LANE_BYTES,
    build_automaton,
    count_phrases,
    to_lanes,
)
from tests.llm.corpus import (
    SYLLABLES,
    to_multiset,
    make_documents_df,
    edge_case_rows,
    generate_text,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def training(spark):
    docs_per_lang = {"north": 200, "south": 20, "east": 5}
    rows = [
        (seed, generate_text(seed, 100, lang), lang)
        for lang, n_docs in docs_per_lang.items()
        for seed in range(n_docs)
    ]
    rows += [(1, "z", "tiny"), (2, "123", "digits"), (3, None, "void"), (4, "ka", None)]
    return make_documents_df(spark, rows, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training)


def count_greedy_phrases(text: bytes, exemplar: bytes) -> int:
    count = 0
    while text:
        text, count = (
            text[
                max(n for n in range(len(text) + 1) if n < 2 or text[:n] in exemplar) :
            ],
            count + 1,
        )
    return count


@settings(max_examples=200, deadline=None)
@given(
    st.text("abc", max_size=60).map(str.encode),
    st.text("abcd", max_size=60).map(lambda text: text.encode() * 7),
)
def test_automaton_phrase_counts_match_greedy_parse(exemplar, text):
    lanes, _ = to_lanes(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    expected = [
        count_greedy_phrases(text[start : start + LANE_BYTES], exemplar)
        for start in range(0, len(text), LANE_BYTES)
    ]
    assert count_phrases(build_automaton(exemplar), lanes).tolist() == expected


def test_identifies_unseen_texts_with_imbalanced_training_data(spark, model):
    samples = [
        (generate_text(1000 + n_words, n_words, lang), lang)
        for lang in SYLLABLES
        for n_words in range(5, 200, 10)
    ]
    predictions = model.identify(
        make_documents_df(
            spark, [(doc_id, text.upper()) for doc_id, (text, _) in enumerate(samples)]
        )
    ).collect()
    assert model.languages == ("east", "north", "south", "tiny")
    assert [row.lang_pred for row in sorted(predictions)] == [
        lang for _, lang in samples
    ]
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 5_000, 'north')} {generate_text(1, 15_000, 'south')}"
    assert (
        model.identify(make_documents_df(spark, [(1, text)])).first().lang_pred
        == "south"
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = model.identify(make_documents_df(spark, edge_case_rows())).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text in edge_case_rows()
    ]
    assert to_multiset(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == to_multiset(expected)
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in predictions)


def test_gibberish_and_unwanted_languages_are_rejected(spark, model):
    rows = [
        (1, generate_text(500, 40)),
        (2, generate_text(500, 40, "south")),
        (3, "xqwz " * 30),
        (4, "漢字" * 30),
        (5, None),
        (6, "12"),
    ]
    docs = make_documents_df(spark, rows)
    assert model.accepted(docs).dtypes == docs.dtypes
    assert to_multiset(model.accepted(docs).select("doc_id", "text")) == to_multiset(
        rows[:2]
    )
    assert to_multiset(
        model.accepted(docs, wanted=["south"]).select("doc_id", "text")
    ) == to_multiset(rows[1:2])


def test_model_fitted_without_labels_predicts_undetermined(spark):
    docs = make_documents_df(spark, [(1, "some words", None)], LABELLED_SCHEMA)
    assert to_multiset(fit_language_model(docs).identify(docs)) == to_multiset(
        [(1, "und", 0.0)]
    )


def test_fit_raises_when_max_languages_is_exceeded(training):
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(training, SamplingConfig(max_languages=2))


def test_saved_model_gives_same_predictions_on_unlabelled_data(
    spark, model, tmp_path, output_dir
):
    docs = make_documents_df(
        spark,
        [
            *(
                (doc_id, generate_text(doc_id, 30, lang))
                for doc_id, lang in enumerate(SYLLABLES)
            ),
            *edge_case_rows(),
        ],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    model.save(spark, output_dir)
    assert LanguageModel.load(spark, output_dir).languages == model.languages
    predictions_df = document_languages(spark, str(tmp_path), model_dir=output_dir)
    assert to_multiset(predictions_df.drop("held_out")) == to_multiset(
        model.identify(docs)
    )
