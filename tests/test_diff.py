"""Tests for comparison rules and options, using small handwritten datasets."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import substring

import tieout
from tests.support import assert_rows_equal, collect_rows, table
from tieout.operators import summaries, variants
from tieout.operators.rules import RULES
from tieout.operators.variants import Tolerance
from tieout.plans.dataset import KEY, VALUES, snapshots

SCHEMA = "id string, a int, b string"
OLD = [
    ("equal", 1, "x"),
    ("one_changed", 1, "x"),
    ("all_changed", 1, "x"),
    ("filled", None, None),
    ("emptied", 1, "x"),
    ("partly_null", 1, None),
    ("gone", 1, None),
]
NEW = [
    ("equal", 1, "x"),
    ("one_changed", 2, "x"),
    ("all_changed", 2, "y"),
    ("filled", 1, "x"),
    ("emptied", None, None),
    ("partly_null", 2, "x"),
    ("added", None, "x"),
]
# Per rule and key, the change types reported for columns a and b; a dot means not reported.
EXPECTED_TYPES = {
    "cell": ".. C. CC NN MM CN M. .N",
    "row_null": ".. C. CC NN MM .. MM NN",
    "key_presence": ".. C. CC .. .. C. MM NN",
    "null_safe_values": ".. C. CC CC CC CC MM NN",
    "changed_rows": ".. CC CC .. .. CC MM NN",
    "all_cells": "CC CC CC CC MM CC MM NN",
    "whole_row": ".. .. CC NN MM .. .. ..",
}
KEYS = [*(row[0] for row in OLD), "added"]


@pytest.fixture
def sides(spark):
    return table(spark, OLD, SCHEMA), table(spark, NEW, SCHEMA)


@pytest.mark.parametrize("rule", EXPECTED_TYPES)
def test_rule_assigns_expected_change_types(sides, rule):
    report = tieout.diff(*sides, ["id"], ["a", "b"], rule=rule)
    expected = [
        (key, column, type_code)
        for key, type_codes in zip(KEYS, EXPECTED_TYPES[rule].split(), strict=True)
        for column, type_code in zip("ab", type_codes)
        if type_code != "."
    ]
    assert_rows_equal(
        report.select("id", "column_name", substring("type", 1, 1)), expected
    )


@pytest.mark.parametrize(
    "before, after, expected",
    [
        (
            [(None, None)],
            [("X", 10)],
            [("text", None, "X", "New"), ("n", None, "10", "New")],
        ),
        (
            [("X", 10)],
            [(None, None)],
            [("text", "X", None, "Missed"), ("n", "10", None, "Missed")],
        ),
        ([], [("X", 10)], [("text", None, "X", "New"), ("n", None, "10", "New")]),
        ([("X", 10)], [], [("text", "X", None, "Missed"), ("n", "10", None, "Missed")]),
        (
            [("X", 10)],
            [("Z", 15)],
            [("text", "X", "Z", "Changed"), ("n", "10", "15", "Changed")],
        ),
        ([("Y", 20)], [("Y", 25)], [("n", "20", "25", "Changed")]),
        ([("Y", 20)], [("Y", 20)], []),
    ],
)
def test_diff_handles_mixed_types_with_composite_key(spark, before, after, expected):
    key = (1, "A", 100)
    schema = "a bigint, b string, c bigint, text string, n bigint"
    old, new = (
        table(spark, [key + row for row in rows], schema) for rows in (before, after)
    )
    report = tieout.diff(old, new, ["a", "b", "c"], ["text", "n"])
    assert_rows_equal(report, [key + diff_row for diff_row in expected])


def test_three_branch_rule_emits_rows_for_overlapping_branches(sides):
    report = tieout.diff(*sides, ["id"], ["a", "b"], rule="three_branch")
    change_types_df = report.filter("column_name = 'a'").select("id", "type")
    unlabelled = [
        (key, None) for key in ("equal", "one_changed", "partly_null", "gone")
    ]
    labelled_twice = [("filled", "New"), ("emptied", "Missed")] * 2
    labelled_once = [("all_changed", "Changed"), ("gone", "Missed"), ("added", "New")]
    assert_rows_equal(change_types_df, unlabelled + labelled_twice + labelled_once)


@pytest.mark.parametrize("rule", sorted(RULES.keys() - {"all_cells", "three_branch"}))
def test_swapping_sides_inverts_diff(spark, awkward_folder, rule):
    old, new = snapshots(spark, str(awkward_folder))
    inverse = {"New": "Missed", "Missed": "New", "Changed": "Changed"}
    forward = collect_rows(tieout.diff(old, new, KEY, VALUES, rule=rule))
    expected = [
        (*cell_key, after, before, inverse[kind])
        for *cell_key, before, after, kind in forward
    ]
    assert forward
    assert_rows_equal(tieout.diff(new, old, KEY, VALUES, rule=rule), expected)


def test_identical_tables_have_no_differences(sides):
    old, _ = sides
    assert tieout.diff(old, old, ["id"], ["a", "b"]).isEmpty()
    assert tieout.verdict(old, old, ["id"], ["a", "b"]).first().agrees


def test_duplicate_keys_join_many_to_many(spark):
    old = table(spark, [(1, "a"), (1, "b")], "id int, v string")
    new = table(spark, [(1, "b"), (1, "c"), (1, "c")], "id int, v string")
    report = tieout.diff(old, new, ["id"], ["v"]).select("old_value", "new_value")
    assert_rows_equal(report, [("a", "b"), *[("a", "c"), ("b", "c")] * 2])


def test_null_keys_match_only_with_null_safe_join(spark):
    df = table(spark, [(None, "x", 1)], "k1 int, k2 string, v int")
    report = tieout.diff(df, df, ["k1", "k2"], ["v"], layout="type_first")
    assert_rows_equal(
        report, [("Missed", "x", "v", "1", None), ("New", "x", "v", None, "1")]
    )
    assert tieout.diff(df, df, ["k1", "k2"], ["v"], null_safe_keys=True).isEmpty()


@pytest.mark.parametrize(
    "keys, values, problem",
    [
        ([], ["a"], "no_keys"),
        (["id"], [], "no_values"),
        (["id"], ["missing"], "unknown_column"),
        (["ID"], ["a"], "unknown_column"),
        (["id"], ["a", "id"], "repeated_column"),
        (["id", "id"], ["a"], "repeated_column"),
    ],
)
def test_rejects_invalid_column_lists(sides, keys, values, problem):
    with pytest.raises(tieout.InvalidComparison) as exc_info:
        tieout.diff(*sides, keys, values)
    assert exc_info.value.problem == problem


@pytest.mark.parametrize(
    "option", [{"rule": "x"}, {"layout": "x"}, {"value_type": "native"}]
)
def test_rejects_invalid_options(sides, option):
    with pytest.raises(ValueError):
        tieout.diff(*sides, ["id"], ["a", "b"], **option)


def test_column_names_can_contain_dots_spaces_and_backticks(spark, any_slicing):
    columns = ["doc.id", "net `sum`", "type"]
    old = table(spark, [(1, 5, "x")] * 3, "k int, v int, t string").toDF(*columns)
    new = table(spark, [(1, 6, "x")] * 3, "k bigint, v int, t string").toDF(*columns)
    args = old, new, columns[:1], columns[1:]
    assert_rows_equal(tieout.diff(*args), [(1, "net `sum`", "5", "6", "Changed")] * 9)
    assert_rows_equal(tieout.difference_counts(*args), [("net `sum`", "Changed", 9, 1)])
    assert_rows_equal(summaries.change_patterns(*args, columns[0]), [("C-", 9, 1)])
    assert variants.one_to_one_diff(*args).count() == 3
    assert tieout.wide_diff(*args).columns[:2] == ["doc.id", "net `sum`_old"]
    assert tieout.new_rows(*args).isEmpty()


def test_key_name_collision_with_report_column_requires_text_layout(spark):
    old, new = (
        table(spark, [("t", "k", v)], "type string, key string, v int") for v in (1, 2)
    )
    with pytest.raises(ValueError, match="named like report columns"):
        tieout.diff(old, new, ["type", "key"], ["v"])
    report = tieout.ordered_diff(old, new, ["type", "key"], ["v"])
    assert_rows_equal(report, [(1, "Changed", "t, k", "v", "1", "2")])


@pytest.mark.parametrize(
    "before, equal, unequal",
    [
        ("7", "7L", "4294967303L"),
        ("2.50BD", "2.5000BD", "2.5001BD"),
        ("120", "'120'", "'CC-120'"),
        ("120", "'120'", "'0120'"),
        ("3", "3.0D", "3.5D"),
        ("9007199254740992D", "9007199254740992L", "9007199254740993L"),
        ("9007199254740992D", "9007199254740992.00BD", "9007199254740992.01BD"),
        ("0L", "-0.0D", "DOUBLE('NaN')"),
        (
            "DATE'2025-03-01'",
            "TIMESTAMP'2025-03-01'",
            "TIMESTAMP'2025-03-01 00:00:00.000001'",
        ),
        ("TIMESTAMP_NTZ'2025-03-01'", "DATE'2025-03-01'", "DATE'2025-03-02'"),
        (
            "CAST(10 AS DECIMAL(38,0))",
            "CAST(10 AS DECIMAL(38,30))",
            f"10.{'0' * 29}1BD",
        ),
        ("DOUBLE('NaN')", "DOUBLE('NaN')", "0D"),
        ("DATE'2025-03-01'", "'2025-03-01'", "'01/03/2025'"),
        ("array(1, NULL)", "array(1, NULL)", "array(NULL, 1)"),
        ("map('a', 1, 'b', 2)", "map('b', 2, 'a', 1)", "map('a', 1)"),
        tuple(f"array(map(1, timestamp_micros({micros})))" for micros in (1, 1, 2)),
        ("NULL", "CAST(NULL AS INT)", "1"),
    ],
)
def test_values_compare_across_types(spark, before, equal, unequal):
    old = spark.sql(f"SELECT 1 AS id, {before} AS same, {before} AS other")
    new = spark.sql(f"SELECT '1' AS id, {equal} AS same, {unequal} AS other")
    report = tieout.diff(
        old, new, ["id"], ["same", "other"], hot_keys=tieout.NO_HOT_KEYS
    )
    assert_rows_equal(report.select("id", "column_name"), [("1", "other")])


def test_native_values_keep_their_type(sides):
    report = tieout.diff(*sides, ["id"], ["a"], value_type="native")
    assert_rows_equal(
        report.filter("id = 'one_changed'"), [("one_changed", "a", 1, 2, "Changed")]
    )


def test_views_and_queries_are_compared_without_modifying_catalog(spark, sides):
    old, new = sides
    old.createOrReplaceTempView("old")
    try:
        views_before = spark.sql("SHOW VIEWS").collect()
        report = tieout.diff_views(
            spark, "old", "SELECT * FROM {old}", ["id"], ["a", "b"], tables={"old": new}
        )
        assert_rows_equal(report, tieout.diff(old, new, ["id"], ["a", "b"]))
        assert spark.sql("SHOW VIEWS").collect() == views_before
        assert_rows_equal(spark.table("old"), OLD)
    finally:
        spark.catalog.dropTempView("old")


def test_tolerances_are_inclusive_and_use_column_units(spark):
    schema = "id int, price decimal(9,2), day date, at timestamp_ntz, count bigint"
    noon = datetime(2025, 3, 1, 12)
    old = [(key, Decimal("1.00"), date(2025, 3, 1), noon, -(2**63)) for key in (1, 2)]
    new = [
        (1, Decimal("1.01"), date(2025, 3, 2), noon.replace(second=2), 1 - 2**63),
        (
            2,
            Decimal("0.98"),
            date(2025, 3, 3),
            noon.replace(second=2, microsecond=1),
            0,
        ),
    ]
    tolerances = {"price": 0.01, "day": 1, "at": 2, "count": 1}
    report = variants.tolerant_diff(
        table(spark, old, schema),
        table(spark, new, schema),
        ["id"],
        {
            column: Tolerance(absolute=tolerance)
            for column, tolerance in tolerances.items()
        },
    )
    deltas = {"price": -0.02, "day": 2.0, "at": 2.000001, "count": 2.0**63}
    assert_rows_equal(
        report, [(2, column, "Changed", delta) for column, delta in deltas.items()]
    )
