"""Tests that approximate results stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.support import assert_rows_equal, collect_rows, run_sql, settings
from tieout.operators import estimates
from tieout.operators.hot_keys import SLICE_ROWS_SETTING
from tieout.plans import estimates as plans
from tieout.plans.common_sql import (
    BOTH_SNAPSHOTS,
    COMPLETE_KEY,
    KEY_LIST,
    differences,
    pairs,
)
from tieout.plans.summaries_sql import ACCOUNT_MATCH_RATES


def near(estimate: int, exact: int, of: int | None = None) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * (exact if of is None else of))


def test_distinct_counts(spark, folder):
    profile = collect_rows(plans.approx_column_profile(spark, folder))
    assert len(profile) == 10
    for column, *actual in profile:
        count_exprs = [
            f"count({quantifier} {column}) FILTER (side = '{side}')"
            for quantifier in ("ALL", "DISTINCT")
            for side in ("old", "new")
        ]
        query = f"SELECT {', '.join(count_exprs)}, count(DISTINCT {column}) FROM {BOTH_SNAPSHOTS}"
        (exact,) = collect_rows(run_sql(folder, query))
        assert tuple(actual[:2]) == exact[:2]
        assert all(map(near, actual[2:], exact[2:]))


def test_key_overlap(spark, folder):
    keys = defaultdict(set)
    query = f"SELECT source_name, {KEY_LIST} FROM source_copies WHERE {COMPLETE_KEY}"
    for source, *key in collect_rows(run_sql(folder, query)):
        keys[source].add(tuple(key))
    overlap = sorted(collect_rows(plans.approx_source_overlap(spark, folder)))
    assert [row[:2] for row in overlap] == list(combinations(sorted(keys), 2))
    for a, b, a_count, b_count, shared_count in overlap:
        assert near(a_count, len(keys[a])) and near(b_count, len(keys[b]))
        assert near(shared_count, len(keys[a] & keys[b]), of=len(keys[a] | keys[b]))


def test_key_sketches_stay_small_and_accurate_beyond_their_capacity(spark):
    df = spark.range(2_000_000).selectExpr(
        "if(id < 1200000, 'a', 'b') AS at", "id % 1500000 AS key"
    )
    sketches_df = estimates.key_sketches(df, ["key"], "at")
    assert all(len(sketch) < 2**20 for _, sketch in collect_rows(sketches_df))
    ((_, _, *actual),) = collect_rows(estimates.key_overlap(sketches_df))
    assert all(map(near, actual, [1_200_000, 800_000, 500_000]))


def assert_quantiles(actual: list[tuple], magnitudes: dict[str, list[float]]) -> None:
    assert len(actual) == 6 * len(magnitudes)
    for column, percentile, change_count, value in actual:
        lower_rank = bisect_left(magnitudes[column], value)
        upper_rank = bisect_right(magnitudes[column], value)
        assert change_count == len(magnitudes[column]) and lower_rank < upper_rank
        assert 100 * upper_rank >= (percentile - 1) * change_count
        assert 100 * lower_rank <= (percentile + 1) * change_count
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], row[3], row[1]))


def test_change_quantiles(spark, folder):
    magnitudes = {}
    for name in ("quantity", "amount", "due_date"):
        query = f"SELECT {name}_old, {name}_new FROM {pairs()} WHERE {name}_old <> {name}_new"
        deltas = [abs(new - old) for old, new in collect_rows(run_sql(folder, query))]
        magnitudes[name] = sorted(
            float(getattr(delta, "days", delta)) for delta in deltas
        )
    assert_quantiles(
        collect_rows(plans.approx_change_quantiles(spark, folder)), magnitudes
    )


def test_change_quantiles_for_hot_key_with_high_cardinality_values(spark):
    old = spark.range(5000).selectExpr("1 AS key", "if(id % 2 = 0, 7, id * id) AS size")
    new = spark.range(4000).selectExpr(
        "1 AS key", "if(id % 3 = 0, id * 1001, 7) AS size"
    )
    old_values, new_values = (np.array(collect_rows(df))[:, 1] for df in (old, new))
    deltas = np.abs(np.subtract.outer(old_values, new_values)).ravel()
    with settings(spark, {SLICE_ROWS_SETTING: "1000"}):
        actual = collect_rows(estimates.change_quantiles(old, new, ["key"], ["size"]))
    assert_quantiles(actual, {"size": np.sort(deltas[deltas > 0])})


def test_frequent_changes(spark, folder):
    query = f"SELECT column_name, old_value, new_value FROM {differences(pairs(join='INNER'))}"
    exact = Counter(collect_rows(run_sql(folder, query)))
    totals = Counter(column for column, _, _ in exact.elements())
    actual = {
        row[:3]: row[3:]
        for row in collect_rows(plans.approx_frequent_changes(spark, folder))
    }
    assert actual.keys() >= {
        change for change in exact if exact[change] >= 0.01 * totals[change[0]]
    }
    for change, (column_total, cell_count) in actual.items():
        assert column_total == totals[change[0]]
        assert exact[change] >= 0.005 * column_total
        assert abs(cell_count - exact[change]) <= 0.005 * column_total


def test_sampled_rates(spark, folder):
    outcomes = ("New", "Missed", "Equal", "Changed")
    sum_exprs = ", ".join(f"sum({outcome}_keys)::BIGINT" for outcome in outcomes)
    (exact,) = collect_rows(
        run_sql(folder, f"SELECT {sum_exprs} FROM ({ACCOUNT_MATCH_RATES})")
    )
    total_keys = sum(exact)
    actual = collect_rows(plans.sampled_difference_rate(spark, folder))
    sample_size = sum(sampled_count for _, _, sampled_count, _ in actual)
    assert abs(sample_size - total_keys / 10) <= 1 + 1.5 * math.sqrt(total_keys)
    assert [row[:2] for row in actual] == [
        (outcome, sample_size) for outcome in outcomes
    ]
    exact_rates = [count / total_keys for count in exact]
    assert [row[3] for row in actual] == pytest.approx(
        exact_rates, abs=2.5 / math.sqrt(sample_size)
    )
    assert_rows_equal(plans.sampled_difference_rate(spark, folder), actual)
