"""Tests for language identification: the forward algorithm, held-out accuracy and edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import SYLLABLES, documents, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, collect_rows
from tieout.llm import plans
from tieout.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
    log_likelihoods,
)
from tieout.llm.saving import load_model, save_model
from tieout.sources.tables import read_table


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(0)
    return documents(
        spark, [(0, generate_text(rng, lang, 80), lang) for lang in [*SYLLABLES] * 15]
    )


@pytest.fixture(scope="module")
def model(examples, vocabulary):
    return fit_language_model(examples, vocabulary=vocabulary)


@pytest.mark.parametrize("word", ["a", "thinking", "Schönheit", "пронико", "x📎"])
def test_forward_algorithm_sums_over_all_segmentations(model, vocabulary, word):
    pieces = vocabulary.spellings.to_pylist()
    piece_to_id = {piece: piece_id for piece_id, piece in enumerate(pieces)}

    def iter_segmentations(suffix: bytes):
        if not suffix:
            yield []
        for size in range(1, len(suffix) + 1):
            if suffix[:size] in piece_to_id:
                yield from (
                    [piece_to_id[suffix[:size]], *tail]
                    for tail in iter_segmentations(suffix[size:])
                )

    segmentations = list(iter_segmentations(f" {word.lower()}".encode()))
    total = sum(
        np.exp(model.log_probabilities[piece_ids].sum(axis=0))
        for piece_ids in segmentations
    )
    assert len(segmentations) > 1
    assert log_likelihoods(pa.array(["other", word]), model)[1] == pytest.approx(
        np.log(total)
    )


def test_training_increases_likelihood_and_probabilities_sum_to_one(
    examples, model, vocabulary
):
    words = pa.array(
        generate_text(random.Random(1), "de", 200)
        .replace(",", "")
        .replace(".", "")
        .split()
    )
    single_iter_model = fit_language_model(
        examples, vocabulary=vocabulary, iterations=1
    )
    assert (
        log_likelihoods(words, model)[:, 0].sum()
        > log_likelihoods(words, single_iter_model)[:, 0].sum()
    )
    assert np.exp(model.log_probabilities).sum(axis=0) == pytest.approx(1)


def test_accuracy_on_held_out_sample_documents(spark, sample_folder):
    predictions_df = plans.document_languages(spark, str(sample_folder))
    joined_df = predictions_df.join(
        read_table(spark, str(sample_folder), "documents"), "doc_id"
    )
    held_out_rows = collect_rows(
        joined_df.filter("held_out").select("lang", "lang_pred")
    )
    assert len(held_out_rows) > 100
    assert sum(lang == predicted for lang, predicted in held_out_rows) >= 0.98 * len(
        held_out_rows
    )


def test_returns_prediction_for_every_edge_case_row(odd_docs, model):
    predictions_df = identify_languages(odd_docs, model)
    assert predictions_df.columns == odd_docs.columns
    rows = collect_rows(predictions_df.select("text", "lang_pred", "score"))
    assert len(rows) == len(make_edge_case_rows())
    for text, predicted, score in rows:
        has_letters = any(char.isalpha() for char in text or "")
        assert predicted in (SYLLABLES if has_letters else ["und"])
        assert 0 < score <= 1 if has_letters else score == 0
    assert [predicted for _, predicted, _ in rows[12:18]] == [
        "en",
        "de",
        "de",
        "ru",
        "en",
        "en",
    ]


def test_filter_returns_matching_rows_unchanged(odd_docs, model):
    docs = odd_docs.filter("doc_id = 100 OR doc_id < 3")
    assert_rows_equal(
        filter_by_language(docs, model, languages=["de"]),
        odd_docs.filter("lang = 'de'"),
    )


def test_filter_drops_gibberish_and_unseen_languages(spark, vocabulary, tmp_path):
    rng = random.Random(2)
    examples = [(0, generate_text(rng, lang, 80), lang) for lang in [*SYLLABLES] * 30]
    model = fit_language_model(documents(spark, examples), vocabulary=vocabulary)
    known_texts = [
        generate_text(rng, lang, num_words)
        for lang in SYLLABLES
        for num_words in (1, 5, 300)
    ]
    known_texts.append(
        f"{generate_text(rng, 'en', 150)} {generate_text(rng, 'ru', 100)}"
    )
    # Synthetic test data: random letters, and sentences in Greek and Finnish.
    unknown_texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz   ", k=400))]
    unknown_texts += [
        "η γάτα κοιμάται στον κήπο " * 5,
        "kissa nukkuu koko päivän pihalla " * 5,
    ]
    docs = documents(spark, [(0, text, None) for text in known_texts + unknown_texts])
    save_model(spark, model, tmp_path)
    for lang_model in (model, load_model(spark, tmp_path)):
        assert_rows_equal(
            filter_by_language(docs, lang_model).select("text"),
            [(text,) for text in known_texts],
        )


def test_language_ties_are_broken_alphabetically(spark, vocabulary):
    docs = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    predictions_df = identify_languages(
        docs, fit_language_model(docs, vocabulary=vocabulary, iterations=1)
    )
    assert_rows_equal(predictions_df.select("lang_pred", "score"), [("a", 0.5)] * 2)


def test_empty_training_set_predicts_undetermined_language(
    no_docs, odd_docs, model, vocabulary
):
    empty_model = fit_language_model(no_docs, vocabulary=vocabulary)
    assert set(
        collect_rows(
            identify_languages(odd_docs, empty_model).select("lang_pred", "score")
        )
    ) == {("und", 0)}
    assert_rows_equal(
        filter_by_language(odd_docs.filter("doc_id < 4"), empty_model).select("text"),
        [("one",)],
    )
    assert identify_languages(no_docs, model).collect() == []


def test_save_load_round_trip_preserves_scores(spark, model, tmp_path):
    save_model(spark, model, tmp_path)
    loaded = load_model(spark, tmp_path)
    words = pa.array(["thinking", "пронико"])
    assert loaded.languages == model.languages
    assert np.array_equal(log_likelihoods(words, loaded), log_likelihoods(words, model))
