"""Tests for the string kernel and the toxicity model. Texts and insults are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows, table
from tieout.llm import plans
from tieout.llm.linear import fit_linear, squared_hinge
from tieout.llm.saving import load_model, save_model
from tieout.llm.string_kernel import SubsequenceKernel
from tieout.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity, score_toxicity
from tieout.sources.tables import read_table

INSULTS = ["nitwit", "blockhead", "dimbulb", "numpty", "болван"]
EXAMPLE_SCHEMA = "text string, toxic int"


def generate_sentence(rng: random.Random, word: str = "") -> str:
    return f"{generate_text(rng, 'en', rng.randint(0, 9))} {word} {generate_text(rng, 'en', rng.randint(1, 9))}"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (generate_sentence(rng, word), int(bool(word)))
        for word in [*INSULTS, *[""] * 10] * 40
    ]
    return fit_toxicity(
        add_conflicting_columns(
            table(spark, [*rows, (None, 0), ("x", None)], EXAMPLE_SCHEMA)
        )
    )


def scores(spark, model, texts: list[str]) -> list[float]:
    docs_df = documents(spark, [(0, text, None) for text in texts])
    return [
        score
        for (score,) in collect_rows(score_toxicity(docs_df, model).select("score"))
    ]


def test_kernel_weights_shared_subsequences_by_gap_length():
    def extract_features(word: str) -> Counter:
        padded, features = f" {word} ", Counter()
        for first, second, third in combinations(range(len(padded)), 3):
            if third - first <= 4:
                features[padded[first] + padded[second] + padded[third]] += 0.7 ** (
                    third - first - 2
                )
        return features

    def dot_product(left: str, right: str) -> float:
        return sum(
            weight * extract_features(right)[subseq]
            for subseq, weight in extract_features(left).items()
        )

    words = ["nitwit", "nitxwit", "a", "banana", "болваан", "zzz"]
    landmarks = [*INSULTS, "bandana"]
    norms = {word: dot_product(word, word) ** 0.5 for word in [*words, *landmarks]}
    expected = [
        [dot_product(a, b) / norms[a] / norms[b] for b in landmarks] for a in words
    ]
    actual = SubsequenceKernel(landmarks, degree=2)(pa.array([*words, ""]))
    assert actual == pytest.approx(
        np.square([*expected, [0] * len(landmarks)]), abs=1e-6
    )


def test_linear_svm_finds_maximum_margin():
    features = np.array([[3.0, 0], [5, 4], [1, 0], [-2, 4]])
    weights, bias = fit_linear(
        features, np.arange(4) < 2, np.full(4, 1e6), squared_hinge
    )
    assert [*weights, bias] == pytest.approx([1, 0, -2], abs=0.01)


@pytest.mark.parametrize(
    "disguise",
    [
        str.upper,
        ".".join,
        " ".join,
        "\N{ZERO WIDTH SPACE}".join,
        lambda word: word[:3] + "q" + word[3:],
        lambda word: word[:2] + word[1:],
    ],
    ids=["capitals", "dotted", "spaced", "invisible", "inserted", "doubled"],
)
def test_detects_obfuscated_insults(spark, model, disguise):
    rng = random.Random(1)
    texts = [generate_sentence(rng, disguise(word)) for word in INSULTS]
    assert min(scores(spark, model, texts)) > THRESHOLD


def test_detects_insult_at_end_of_long_text(spark, model):
    clean_text = generate_text(random.Random(2), "en", 50_000)
    clean_score, toxic_score = scores(
        spark, model, [clean_text, f"{clean_text} you numpty"]
    )
    assert clean_score < THRESHOLD < toxic_score


def test_classifies_held_out_sample_documents(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    held_out_df = plans.toxicity_scores(spark, folder).filter("held_out")
    joined_df = held_out_df.join(read_table(spark, folder, "labels"), "doc_id")
    confusion_matrix = Counter(collect_rows(joined_df.select("toxic", "predicted")))
    assert confusion_matrix[1, 1] > 90
    assert (
        max(confusion_matrix[1, 0], confusion_matrix[0, 1])
        <= 0.1 * confusion_matrix[1, 1]
    )


def test_scores_edge_case_rows_and_preserves_non_toxic_rows(
    spark, odd_docs, no_docs, model
):
    actual = scores(spark, model, [text for _, text, _ in make_edge_case_rows()])
    assert all(0 <= score < THRESHOLD for score in actual) and actual[0] == actual[1]
    toxic_df = documents(spark, [(None, "what a nitwit", None)])
    assert_rows_equal(drop_toxic(odd_docs.union(toxic_df), model), odd_docs)
    assert drop_toxic(no_docs, model).collect() == []


@pytest.mark.parametrize(
    "rows, share",
    [
        ([], 0),
        ([("a", 0)], 0),
        ([("a", 1)], 1),
        ([("", 1), (None, 0), ("a", 0), ("b", 0)], 0.25),
    ],
)
def test_falls_back_to_class_prior_without_informative_examples(spark, rows, share):
    prior_model = fit_toxicity(table(spark, rows, EXAMPLE_SCHEMA))
    assert scores(spark, prior_model, ["", "nitwit"]) == pytest.approx([share] * 2)


def test_reloaded_model_returns_same_scores(spark, model, tmp_path):
    save_model(spark, model, tmp_path)
    texts = ["a nitwit", "fine words"]
    assert scores(spark, load_model(spark, tmp_path), texts) == scores(
        spark, model, texts
    )
