"""Test plans on small inputs against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.awkward_tables import START, write_tables
from tests.support import assert_rows_equal
from tieout.operators.nested import nested_diff
from tieout.plans.catalog import PLANS

SNAPSHOT_DATES = [date(2025, 3, day) for day in (3, 4, 5, 7, 10)]


@pytest.fixture
def run(spark, tmp_path):
    return lambda plan_name, **tables: PLANS[plan_name](
        spark, str(write_tables(tmp_path, tables))
    )


def line(number: int = 1, ref: str = "A", **fields) -> dict:
    return {"account_id": 1, "doc_ref": ref, "line_no": number, **fields}


def copies(number: int, **statuses: str | None) -> list[dict]:
    return [
        line(number, source_name=source, status=statuses[source], seen_at=START)
        for source in statuses
    ]


def nights(number: int, statuses: str) -> list[dict]:
    """Build a key's snapshot rows from one status character per date; a space means no row."""
    dated_statuses = [
        (day, status) for day, status in zip(SNAPSHOT_DATES, statuses) if status != " "
    ]
    return [
        line(number, snapshot_date=day, status=status) for day, status in dated_statuses
    ]


def test_source_trust_halves_minority_source_odds_each_iteration(run):
    rows = copies(1, ledger="paid", crm="paid", portal="sent") + copies(
        2, portal="sent", crm=None
    )
    expected = [
        ("ledger", 1, 1024 / 1025),
        ("crm", 1, 1024 / 1025),
        ("portal", 1, 1 / 1025),
    ]
    assert_rows_equal(run("source_trust", source_copies=rows), expected)


def test_consensus_prefers_majority_then_ledger_then_smallest_value(run):
    rows = copies(1, ledger="x", crm="y", portal="y", archive=None) + copies(
        2, ledger="z", crm="a"
    )
    rows += copies(3, portal="b", crm="c", archive="d") + copies(
        4, ledger="same", crm="same"
    )
    assert_rows_equal(
        run("source_consensus", source_copies=rows).drop(
            "account_id", "doc_ref", "column_name"
        ),
        [
            (1, "y", 2, 3, "ledger"),
            (2, "z", 1, 2, "crm"),
            (3, "b", 1, 3, "archive,crm"),
        ],
    )


def test_detects_daily_anomalies_relative_to_account_median(run):
    # Daily counts of differing keys are 1, 0, 1 and 6 (median 1), with deviations 0, 1, 0 and 5 (MAD 0.5).
    rows = nights(0, "abbcd") + [
        row for line_no in range(1, 6) for row in nights(line_no, "aaaa ")
    ]
    assert_rows_equal(
        run("daily_change_anomalies", daily_snapshots=rows),
        [(1, SNAPSHOT_DATES[4], 6, 1.0, 0.5)],
    )


def test_difference_age_resets_when_reopened(run):
    rows = (
        nights(1, "ababc")
        + nights(2, "abbba")
        + nights(3, "aa   ")
        + nights(4, "    n")
    )
    assert_rows_equal(
        run("open_difference_ages", daily_snapshots=rows).drop("account_id", "doc_ref"),
        [
            (1, "status", "a", "c", 2, SNAPSHOT_DATES[3], 3),
            (3, "status", "a", None, 1, SNAPSHOT_DATES[2], 5),
            (4, "status", None, "n", 1, SNAPSHOT_DATES[4], 0),
        ],
    )


def test_resolves_rename_chains_and_ignores_cycles(run):
    rename_log = [
        {
            "rename_id": rename_id,
            "account_id": 1,
            "old_ref": old_ref,
            "new_ref": new_ref,
            "renamed_at": START,
        }
        for rename_id, (old_ref, new_ref) in enumerate(["AZ", "AB", "BC", "LM", "ML"])
    ]
    old_rows = [line(ref="A", status="sent"), line(ref="L", status="draft")]
    new_rows = [line(ref="C", status="paid"), line(ref="M", status="draft")]
    result_df = run(
        "diff_across_renames",
        snapshot_old=old_rows,
        snapshot_new=new_rows,
        ref_renames=rename_log,
    )
    assert_rows_equal(
        result_df.select("doc_ref", "original_ref", "old_value", "new_value", "type"),
        [
            ("C", "A", "sent", "paid", "Changed"),
            ("L", "L", "draft", None, "Missed"),
            ("M", None, None, "draft", "New"),
        ],
    )


def test_classifies_files_as_identical_reordered_changed_or_renamed(run):
    files_by_side = {
        "old": {"same": "hab", "mixed": "hab", "edited": "haab", "was": "hxy"},
        "new": {"same": "hab", "mixed": "hba", "edited": "hacc", "now": "hxy"},
    }
    lines = [
        {"side": side, "file_name": name, "line_number": line_number, "line_text": text}
        for side, files in files_by_side.items()
        for name, content in files.items()
        for line_number, text in enumerate(content, 1)
    ]
    assert_rows_equal(
        run("file_set_diff", csv_lines=lines),
        [
            ("same", "identical", 3, 3, 0, 0, None),
            ("mixed", "reordered", 3, 3, 0, 0, None),
            ("edited", "changed", 4, 4, 2, 2, None),
            ("was", "missed", 3, 0, 0, 3, None),
            ("now", "new", 0, 3, 3, 0, "was"),
        ],
    )


def test_drift_uses_ks_statistic_for_numbers_and_total_variation_for_strings(run):
    old_rows = [
        line(status=status, quantity=n, title="t")
        for status, n in zip("aaab", (1, 2, 3, 4))
    ]
    new_rows = [line(status=status, quantity=n) for status, n in zip("bc", (3, 9))]
    assert_rows_equal(
        run("distribution_drift", snapshot_old=old_rows, snapshot_new=new_rows).filter(
            "old_values > 0"
        ),
        [("title", 4, 0, None), ("status", 4, 2, 0.75), ("quantity", 4, 2, 0.5)],
    )


def test_matches_records_by_strictest_unambiguous_tier(run):
    content = {"title": "t", "amount": Decimal(5), "due_date": SNAPSHOT_DATES[0]}
    old_rows = [
        line(1),
        line(1),
        line(2, status="a"),
        line(3, " a "),
        line(4),
        line(5, **content),
    ]
    old_rows += [line(6)]
    new_rows = [
        line(1),
        line(2, status="b"),
        line(3),
        line(4, account_id=2),
        line(5, "B", **content),
    ]
    new_rows += [line(6, status="x"), line(6, status="y")]
    result_df = run(
        "tiered_reconciliation", snapshot_old=old_rows, snapshot_new=new_rows
    )
    assert_rows_equal(
        result_df.select(
            "outcome", "old_line_no", "old_rows", "new_line_no", "new_rows"
        ),
        [
            ("identical", 1, 2, 1, 1),
            ("same_key", 2, 1, 2, 1),
            ("cleaned_key", 3, 1, 3, 1),
            ("same_reference", 4, 1, 4, 1),
            ("same_content", 5, 1, 5, 1),
            ("missed", 6, 1, None, 0),
            *[("new", None, 0, 6, 1)] * 2,
        ],
    )


def test_classifies_integrity_violations_as_introduced_inherited_or_repaired(run):
    old_rows = [line(1, status="a"), line(4, status="a", amount=Decimal(1))]
    new_rows = [
        line(n, status=status, amount=Decimal(1))
        for n, status in ((1, "a"), (3, "b"), (4, None))
    ]
    result_df = run(
        "integrity_regressions",
        snapshot_old=old_rows,
        snapshot_new=[*new_rows, line(1, "B")],
    )
    assert_rows_equal(
        result_df.drop("account_id"),
        [
            ("A", "line_gap", 2, 1, "inherited"),
            ("A", "no_amount", 1, 0, "repaired"),
            ("A", "mixed_status", 0, 1, "introduced"),
            ("B", "no_amount", None, 1, "new_document"),
        ],
    )


def test_nested_diff_reports_leaf_fields_by_path(spark):
    old_df = spark.sql(
        """SELECT 1 id, named_struct('city', 'Ulm', 'zip', 89073) address,
        array(array(1, 2), array(3)) grid, map('a', 1, 'b', 2) tags,
        array(struct(1 no, 'x' v), struct(2 no, 'y' v), struct(2 no, 'z' v)) lines"""
    )
    new_df = spark.sql(
        """SELECT 1 id, named_struct('zip', 89073L, 'geo', struct(1.5 lat)) address,
        array(array(1, 9)) grid, map('b', 2, 'c', 3) tags,
        array(struct(2 no, 'y' v), struct(1 no, 'x' v), struct(NULL no, 'w' v)) lines"""
    )
    assert_rows_equal(
        nested_diff(old_df, new_df, ["id"], {"lines": ["no"]}).drop("id"),
        [
            ("address.city", "Ulm", None, "Missed"),
            ("address.geo.lat", None, "1.5", "New"),
            ("grid[0][1]", "2", "9", "Changed"),
            ("grid[1][0]", "3", None, "Missed"),
            ("tags[a]", "1", None, "Missed"),
            ("tags[c]", None, "3", "New"),
            ("lines[no=2][1].v", "z", None, "Missed"),
            ("lines[no is null].v", None, "w", "New"),
        ],
    )
