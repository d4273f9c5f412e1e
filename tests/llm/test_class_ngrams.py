"""Tests for exchange clustering and for class bigram scores against a reference implementation."""

import random
import re
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import assert_rows_equal, collect_rows, run_sql
from tieout.llm import exchange, plans
from tieout.llm.class_ngrams import fit_class_model, score_texts
from tieout.llm.saving import load_model, save_model

WORD_CLASSES = [
    ["the", "a", "one"],
    ["cat", "dog", "owl", "fox", "hen"],
    ["runs", "eats", "sits", "naps"],
]
SMALL_MODEL_PARAMS = {
    "classes": 5,
    "clustered_words": 12,
    "pools": 7,
    "lexicon_words": 14,
}


def tokenize(text: str | None) -> list[str]:
    return [*re.findall(r"[^ \t-\r]+", (text or "").encode().lower().decode()), ""]


@pytest.fixture(scope="module")
def training() -> list[tuple]:
    rng = random.Random(0)
    texts = [
        " ".join(rng.choice(words) for words in WORD_CLASSES * rng.randint(1, 6))
        for _ in range(200)
    ]
    rows = [
        (doc_id, f"{text} rare{doc_id % 60}", None) for doc_id, text in enumerate(texts)
    ]
    return [*rows, *rows[:5], (None, None, None), (7, "Two\tWORDS", None)]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_class_model(documents(spark, training), **SMALL_MODEL_PARAMS)


def get_class_ids(model, tokens: list[str]) -> list[int]:
    unit_ids = model.lexicon.look_up(pa.array(tokens[:-1], pa.string()))[0]
    return [*model.class_of[unit_ids].tolist(), 0]


def test_words_with_same_contexts_share_a_class(model):
    class_sets = [
        set(get_class_ids(model, [*words, ""])[:-1]) for words in WORD_CLASSES
    ]
    assert all(len(class_ids) == 1 for class_ids in class_sets) and len(
        set.union(*class_sets)
    ) == len(WORD_CLASSES)


def test_large_vocabulary_is_clustered_by_context_not_suffix(spark):
    nouns, verbs = ([f"{prefix}{i}ing" for i in range(6000)] for prefix in "nv")
    texts = [f"the {noun} is {verb} now" for noun, verb in zip(nouns, verbs)] * 5
    large_model = fit_class_model(
        documents(spark, [(0, text, None) for text in texts]), classes=8
    )
    assert not set(get_class_ids(large_model, [*nouns, ""])[:-1]) & set(
        get_class_ids(large_model, [*verbs, ""])
    )
    assert large_model.lexicon.clustered == 12_003
    assert large_model.class_bigrams.sum() == large_model.tokens


def test_scores_match_reference_implementation(spark, training, model):
    counts = Counter()
    transitions = Counter()
    type_counts = Counter()
    for _, text, _ in training:
        class_ids = get_class_ids(model, tokens := tokenize(text))
        transitions.update(zip([0, *class_ids], class_ids))
        type_counts.update(
            class_id
            for word, class_id in set(zip(tokens, class_ids))
            if word not in counts
        )
        counts.update(tokens)
    type_counts[0], total = 0, counts.total()
    class_counts = [sum(transitions[src, dst] for dst in range(5)) for src in range(5)]

    def score_token(prev_class: int, class_id: int, word: str) -> float:
        num_successors = max(
            1, sum(transitions[prev_class, dst] > 0 for dst in range(5))
        )
        smoothed = transitions[prev_class, class_id] + num_successors * (
            class_counts[class_id] + 1
        ) / (total + 5)
        emission = (counts[word] + 1) / (
            class_counts[class_id] + type_counts[class_id] + 1
        )
        return log10(smoothed / (class_counts[prev_class] + num_successors) * emission)

    rows = [*make_edge_case_rows(), *training[:30]]
    expected = []
    for doc_id, text, _ in rows:
        class_ids = get_class_ids(model, tokens := tokenize(text))
        baseline = sum(
            log10((counts[word] + 1) / (total + len(counts) + 1)) for word in tokens
        )
        score = sum(map(score_token, [0, *class_ids], class_ids, tokens))
        n_known = sum(map(counts.__contains__, tokens))
        expected.append(
            (
                doc_id,
                len(tokens),
                n_known,
                baseline,
                score,
                10 ** (-score / len(tokens)),
            )
        )
    assert_rows_equal(score_texts(documents(spark, rows), model), expected)


def test_next_token_probabilities_sum_to_one_for_each_class(model):
    emission_totals = model.class_bigrams.sum(axis=0) + model.class_types + 1
    assert 10 ** model.log_steps() @ emission_totals == pytest.approx(np.ones(5))


def test_model_is_independent_of_partitioning_and_merge_size(
    spark, training, model, monkeypatch
):
    monkeypatch.setattr(exchange, "_TOKENS_PER_MERGE", 1000)
    refitted = fit_class_model(
        documents(spark, training).repartition(3), **SMALL_MODEL_PARAMS
    )
    assert np.array_equal(refitted.class_of, model.class_of)
    assert np.array_equal(refitted.class_bigrams, model.class_bigrams)


def test_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    folder = data_dir / "sf0.001"
    texts = collect_rows(run_sql(folder, "SELECT doc_id, text FROM documents"))
    tokens_by_doc = {doc_id: tokenize(text) for doc_id, text in texts}
    held_out = {
        doc_id: crc32(str(doc_id).encode()) % 7 == 2 for doc_id in tokens_by_doc
    }
    counts = Counter(
        word
        for doc_id, tokens in tokens_by_doc.items()
        if not held_out[doc_id]
        for word in tokens
    )
    total, expected = counts.total(), []
    for doc_id, tokens in tokens_by_doc.items():
        baseline = sum(
            log10((counts[word] + 1) / (total + len(counts) + 1)) for word in tokens
        )
        n_known = sum(word in counts for word in tokens)
        expected.append(
            (doc_id, held_out[doc_id], len(tokens), n_known, total, baseline)
        )
    actual = collect_rows(plans.class_model_scores(spark, str(folder)))
    assert_rows_equal([row[:6] for row in actual], expected)
    assert (
        sum(
            score - baseline
            for _, is_held_out, *_, baseline, score, _ in actual
            if is_held_out
        )
        > 0
    )


def test_empty_corpus_yields_usable_model(no_docs, odd_docs):
    empty_model = fit_class_model(no_docs, **SMALL_MODEL_PARAMS)
    assert all(
        row.score < 0 == row.n_known
        for row in score_texts(odd_docs, empty_model).collect()
    )
    assert score_texts(no_docs, empty_model).collect() == []


def test_save_load_round_trip_preserves_scores(spark, training, model, tmp_path):
    save_model(spark, model, tmp_path)
    docs = documents(spark, training[:20])
    assert_rows_equal(
        score_texts(docs, load_model(spark, tmp_path)), score_texts(docs, model)
    )
