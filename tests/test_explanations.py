"""Tests for the jobs that explain differences, using small synthetic datasets."""

from datetime import datetime
from decimal import Decimal
from statistics import mean

import pytest

from tests.support import assert_rows_equal, collect_rows, table
from tieout.operators import amounts, provenance
from tieout.operators.fingerprints import filter_to_differing_keys
from tieout.operators.matching import find_moved_groups
from tieout.operators.variants import one_to_one_diff


def test_data_entry_errors_are_distinguished_from_ordinary_edits(spark):
    cases = [
        ("12.34", "-12.34", "sign_flip"),
        ("12.34", "1234.00", "point_shift"),
        ("-50.00", "-0.05", "point_shift"),
        ("12.34", "13.24", "swapped_digits"),
        ("-12.34", "-21.34", "swapped_digits"),
        ("9.99", "10.00", "last_digit"),
        ("0.00", "-0.01", "last_digit"),
        ("12.34", "32.14", None),
        ("12.34", "12.34", None),
    ]
    schema = "id int, amount decimal(9,2)"
    old, new = (
        table(
            spark,
            [(key, Decimal(case[side])) for key, case in enumerate(cases)],
            schema,
        )
        for side in (0, 1)
    )
    errors_df = amounts.find_entry_errors(old, new, ["id"], "amount", []).select(
        "id", "slip"
    )
    assert_rows_equal(
        errors_df, [(key, error) for key, (_, _, error) in enumerate(cases) if error]
    )


def test_offsetting_movements_match_one_to_one(spark, any_slicing):
    rows = [
        ("a", 1, -5),
        ("a", 2, -5),
        ("a", 3, -5),
        ("a", 4, 5),
        ("a", 5, 5),
        ("b", 6, 5),
    ]
    movements_df = table(spark, rows, "account string, id int, movement int")
    matched_df = amounts.match_offsetting_movements(
        movements_df, ["account", "id"], "account"
    )
    assert_rows_equal(matched_df, [("a", 5, 1, 4), ("a", 5, 2, 5)])


def test_audit_sample_includes_dominant_movement_and_estimates_remainder(spark):
    movements_df = spark.range(2000).selectExpr(
        "id", "if(id = 0, -1000000000, id) AS movement"
    )
    estimates = []
    for seed in "abcde":
        sample_df = amounts.audit_sample(movements_df, ["id"], 200, seed)
        weighted_amounts = dict(collect_rows(sample_df.select("id", "stands_for")))
        assert len(weighted_amounts) == 200 and weighted_amounts.pop(0) == 1e9
        estimates.append(sum(weighted_amounts.values()))
    assert len(set(estimates)) > 1
    assert mean(estimates) == pytest.approx(sum(range(2000)), rel=0.1)


def test_only_unambiguous_moves_are_reported(spark):
    schema = "account int, ref string, amount int"
    old = [
        (1, "moved", 5),
        (1, "moved", 6),
        (1, "copied", 1),
        (1, "split", 2),
        (1, None, 3),
    ]
    new = [
        (2, "moved", 5),
        (1, "copied", 1),
        (2, "copied", 1),
        (2, "split", 1),
        (3, "split", 1),
    ]
    sides = table(spark, old, schema), table(spark, [*new, (2, None, 3)], schema)
    assert_rows_equal(
        find_moved_groups(*sides, "account", "ref", "amount"),
        [("moved", 1, 2, 11, 2, 1, 5)],
    )


def test_difference_is_traced_to_last_effective_change(spark):
    old = table(spark, [(key, "a") for key in (1, 2, 3, 4)], "id int, v string")
    new = table(spark, [(key, "c") for key in (1, 2, 3)], "id int, v string")
    log = [
        (1, "upsert", "b"),
        (1, "upsert", "c"),
        (1, "upsert", "c"),
        (2, "upsert", "b"),
    ]
    log += [(3, "upsert", "a"), (4, "delete", "a")]
    changes_df = table(
        spark,
        [
            (change_id, datetime(2025, 3, 1), *change)
            for change_id, change in enumerate(log)
        ]
        * 2,
        "change_id bigint, changed_at timestamp, id int, op string, v string",
    )
    traced_df = provenance.trace_differences(old, changes_df, new, ["id"], ["v"], [])
    expected = [
        (1, "logged", 2, 1),
        (2, "contradicted", 1, 3),
        (3, "unlogged", 0, None),
    ]
    assert_rows_equal(
        traced_df["id", "origin", "edits", "change_id"],
        [*expected, (4, "logged", 1, 5)],
    )


def test_checksum_filter_prunes_most_rows_of_nearly_identical_tables(spark):
    old = spark.range(50_000).selectExpr("nullif(id, 0) AS key", "string(id) AS value")
    new = (
        old.filter("value != '7'")
        .replace({"0": "zero", "9": "nine"})
        .union(old.filter("key = 5"))
    )
    candidate_dfs = filter_to_differing_keys(old, new, ["key"], ["value"])
    assert all(df.count() < 100 for df in candidate_dfs)
    report = one_to_one_diff(*candidate_dfs, ["key"], ["value"]).select("key", "type")
    assert_rows_equal(
        report, [(None, "Changed"), (5, "New"), (7, "Missed"), (9, "Changed")]
    )
