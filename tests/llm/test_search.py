"""Test KD-tree search against brute force."""

import random

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal, table
from tieout.llm import plans, plans_sql
from tieout.llm.kd_tree import METRICS, NO_ID, KdTree, TopKResults
from tieout.llm.search import top_k


def vectors(spark, rows, element_type="long"):
    return add_conflicting_columns(
        table(spark, rows, f"vec_id long, embedding array<{element_type}>")
    )


def brute_force_top_k(queries, corpus, k, metric="inner_product"):
    def score(left, right):
        if metric == "euclidean":
            return -sum((a - b) ** 2 for a, b in zip(left, right))
        return sum(a * b for a, b in zip(left, right))

    results = []
    for query_id, query_vector in queries:
        ranked = sorted(
            (-score(query_vector, vector), vec_id)
            for vec_id, vector in corpus
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def test_nearest_embeddings_match_sql(spark, sample_folder):
    actual_df = plans.nearest_embeddings(spark, str(sample_folder))
    assert_matches_sql(actual_df, sample_folder, plans_sql.NEAREST_EMBEDDINGS)


@pytest.mark.parametrize("metric", METRICS)
def test_top_k_is_exact_with_multiple_shards_and_ties(spark, metric):
    rng = random.Random(0)
    embeddings = [[rng.randint(-5, 5) for _ in range(3)] for _ in range(600)]
    rows = [
        (i - 50, embedding if i % 3 else [4, 4, 4])
        for i, embedding in enumerate(embeddings)
    ]
    size_options = {"shard_rows": 80, "block_rows": 12, "leaf_rows": 6}
    actual_df = top_k(
        vectors(spark, rows[::13]),
        vectors(spark, rows),
        7,
        metric=metric,
        **size_options,
    )
    assert_rows_equal(actual_df, brute_force_top_k(rows[::13], rows, 7, metric))


@pytest.mark.parametrize("metric", METRICS)
def test_bounding_boxes_and_known_kth_score_prune_most_leaves(metric):
    points = np.random.default_rng(0).normal(size=(8192, 3))
    tree = KdTree(np.arange(8192), points, metric, 16)
    queries = points[:50]
    unbounded_results = TopKResults(5, np.full(50, -np.inf), np.full(50, NO_ID))
    leaf_visits = tree.search(queries, None, unbounded_results)
    bounded_results = TopKResults(
        5, unbounded_results.scores[:, 0].copy(), np.full(50, NO_ID)
    )
    assert (
        tree.search(queries, None, bounded_results)
        < leaf_visits
        < 0.05 * 50 * len(tree.leaves)
    )


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    invalid_vectors = [None, [None, 1.0], [float("nan"), 1.0], [1.0, float("-inf")]]
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [0.5]),
        (3, []),
        (4, [3.0, -1.5]),
        (4, [3.0, -1.5]),
    ]
    df = vectors(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])],
        "float",
    )
    assert_rows_equal(
        top_k(df, df, 20, shard_rows=2), brute_force_top_k(valid_rows, valid_rows, 20)
    )
    assert (
        top_k(df.limit(0), df, 3).collect() == top_k(df, df.limit(0), 3).collect() == []
    )


def test_large_integer_scores_are_exact_or_raise_on_overflow(spark):
    rows = [(i, [2**29 + i, 2**28 + 1]) for i in range(4)]
    assert_rows_equal(
        top_k(vectors(spark, rows), vectors(spark, rows), 2),
        brute_force_top_k(rows, rows, 2),
    )
    overflow_df = vectors(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PythonException, match="64 bits"):
        top_k(overflow_df, overflow_df, 1)
