"""Test results that cannot be expressed in SQL against exact brute-force implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from tests.brute_force import NORMALIZERS, greedy_matches, longest_common_subsequence
from tests.support import assert_rows_equal, collect_rows, run_sql, table
from tieout.operators import leftovers
from tieout.operators.fingerprints import fingerprint_groups
from tieout.operators.leftovers import match_unpaired_rows
from tieout.operators.splits import match_splits
from tieout.plans.common_sql import BOTH_SNAPSHOTS, KEY_LIST, LINE_LIST, latest, pairs
from tieout.plans.csv_reports import csv_full_inference_report
from tieout.plans.dataset import KEY, NIGHTLY_VALUES, PAYMENT_KEY, PAYMENT_VALUES
from tieout.plans.history import nightly_load_gate
from tieout.plans.matching import leftover_matching, split_line_matching
from tieout.plans.quality import document_fingerprints
from tieout.plans.snapshot_diffs import diff_long_text


def test_word_counts_of_edited_notes(spark, folder):
    notes_query = f"SELECT {KEY_LIST}, note_old, note_new FROM {pairs(values=['note'])}"
    expected = []
    for *key, old_note, new_note in collect_rows(
        run_sql(folder, f"{notes_query} WHERE note_old <> note_new")
    ):
        old, new = (re.findall(r"[^ \t\r\n]+", note) for note in (old_note, new_note))
        lcs_length = longest_common_subsequence(old, new)
        expected.append(
            (
                *key,
                len(old),
                len(new),
                lcs_length,
                len(old) - lcs_length,
                len(new) - lcs_length,
            )
        )
    assert expected
    assert_rows_equal(diff_long_text(spark, folder), expected)


def test_fingerprints_match_iff_contents_match(spark, folder):
    contents = defaultdict(lambda: {"old": Counter(), "new": Counter()})
    for side, *row in collect_rows(
        run_sql(folder, f"SELECT side, {LINE_LIST} FROM {BOTH_SNAPSHOTS}")
    ):
        contents[tuple(row[:2])][side][tuple(row[2:])] += 1

    actual, fingerprints = document_fingerprints(spark, folder).collect(), set()
    assert len(actual) == len(contents)
    for row in actual:
        old, new = contents[row.account_id, row.doc_ref].values()
        verdict = (
            "new"
            if not old
            else "missed" if not new else "same" if old == new else "changed"
        )
        assert (row.old_rows, row.new_rows, row.verdict) == (
            old.total(),
            new.total(),
            verdict,
        )
        fingerprints |= {(frozenset(old.items()), row.old_fingerprint)}
        fingerprints |= {(frozenset(new.items()), row.new_fingerprint)}
    assert (
        len(fingerprints)
        == len(dict(fingerprints))
        == len({fingerprint for _, fingerprint in fingerprints})
    )
    assert dict(fingerprints)[frozenset()] is None


def test_fingerprints_depend_on_column_positions_and_boundaries(spark):
    similar_rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
    ]
    indexed_rows = [(i, *row) for i, row in enumerate(similar_rows)]
    df = table(spark, indexed_rows, "id int, x string, y string")
    fingerprints_df = fingerprint_groups(df, ["id"], ["x", "y"]).select("fingerprint")
    assert len(set(collect_rows(fingerprints_df))) == len(similar_rows)


def test_unpaired_rows_are_matched_greedily(spark, folder):
    unpaired_query = f"""
        FROM (SELECT side, account_id, title, due_date, doc_ref, line_no, amount
              FROM {BOTH_SNAPSHOTS} QUALIFY count(*) OVER (PARTITION BY {KEY_LIST}) = 1)
        WHERE COLUMNS(*) IS NOT NULL"""
    groups = defaultdict(lambda: {"old": {}, "new": {}})
    for side, *group_key, doc_ref, line_no, amount in collect_rows(
        run_sql(folder, unpaired_query)
    ):
        groups[tuple(group_key)][side][doc_ref, line_no] = amount
    expected = [
        (group_key[0], *old_key, *new_key, amount_diff)
        for group_key, sides in groups.items()
        for amount_diff, old_key, new_key in greedy_matches(**sides)
    ]
    assert expected
    assert_rows_equal(leftover_matching(spark, folder), expected)


# Values from which each group's old and new amounts are sampled.
AMOUNT_DISTRIBUTIONS = {
    "many_ties": (range(0, 24, 2), range(0, 24, 3)),
    "spread_out": (range(1000), range(1000)),
    "far_apart": (range(10), range(500, 520)),
    "few_amounts_amid_many": ((49, 50), range(100)),
    "evenly_spaced": (range(0, 40, 2), range(1, 40, 2)),
}


@pytest.mark.usefixtures("tiny_slices")
def test_groups_exceeding_task_limit_match_brute_force(spark):
    rng = random.Random(1)
    keys = iter(random.Random(2).sample(range(10_000), 10_000))
    old = [("one_sided", next(keys), 5) for _ in range(20)]
    new = []
    expected = []
    for distribution, pools in AMOUNT_DISTRIBUTIONS.items():
        sides = [{next(keys): rng.choice(pool) for _ in range(30)} for pool in pools]
        for rows, amounts in zip((old, new), sides):
            rows += [(distribution, key, amount) for key, amount in amounts.items()]
        expected += [
            (old_key, new_key, amount_diff)
            for amount_diff, old_key, new_key in greedy_matches(*sides)
        ]
    sides = [
        table(spark, rows, "shape string, id int, amount int") for rows in (old, new)
    ]
    assert_rows_equal(
        match_unpaired_rows(*sides, ["id"], ["shape"], "amount", max_swept_rows=16),
        expected,
    )


def test_long_preference_chains_resolve_in_one_pass(spark, monkeypatch):
    passes = []
    original_pass = leftovers._settle_mirrored_rows

    def record_pass(df):
        passes.append(df)
        return original_pass(df)

    monkeypatch.setattr(leftovers, "_settle_mirrored_rows", record_pass)
    chains = {
        "rising": {i: i for i in range(400)},
        "falling": {2000 - i: i for i in range(401)},
        "widening": {3000 + i: i * i for i in range(300)},
    }
    rows_by_side, expected = ([], []), []
    for shape, amounts in chains.items():
        sides = [dict(list(amounts.items())[start::2]) for start in (0, 1)]
        for rows, side in zip(rows_by_side, sides):
            rows += [(*row, shape) for row in side.items()]
        expected += [
            (old_key, new_key, amount_diff)
            for amount_diff, old_key, new_key in greedy_matches(*sides)
        ]
    sides = [
        table(spark, rows, "id int, amount int, shape string") for rows in rows_by_side
    ]
    assert_rows_equal(
        match_unpaired_rows(*sides, ["id"], ["shape"], "amount", max_swept_rows=20),
        expected,
    )
    assert len(passes) == 1


def test_splits_and_merges_are_matched_in_rank_order(spark, folder):
    unpaired_query = f"""
        FROM (SELECT {KEY_LIST}, side, amount FROM rebilled_lines WHERE side IN ('old', 'new')
              QUALIFY count(*) OVER (PARTITION BY {KEY_LIST}) = 1 AND amount <> 0)
        WHERE COLUMNS(*) IS NOT NULL ORDER BY line_no"""
    documents = defaultdict(lambda: {"old": {}, "new": {}})
    expected = []
    for account_id, doc_ref, line_no, side, amount in collect_rows(
        run_sql(folder, unpaired_query)
    ):
        documents[account_id, doc_ref][side][line_no] = amount
    for doc_key, sides in documents.items():
        old, new = sides.values()
        candidates = [
            (size, is_merge, target_line, part_lines)
            for is_merge, (targets, parts) in enumerate([(old, new), (new, old)])
            for size in range(2, len(parts) + 1 if targets else 0)
            for part_lines in combinations(parts, size)
            for target_line in targets
            if targets[target_line] == sum(map(parts.get, part_lines))
        ]
        amounts, matched_lines = old | new, set()
        for size, is_merge, target_line, part_lines in sorted(candidates):
            if matched_lines.isdisjoint([target_line, *part_lines]):
                matched_lines.update([target_line, *part_lines])
                row_prefix = (
                    *doc_key,
                    "merge" if is_merge else "split",
                    target_line,
                    amounts[target_line],
                )
                expected += [
                    (*row_prefix, line_no, amounts[line_no], size)
                    for line_no in part_lines
                ]
    assert expected
    assert_rows_equal(split_line_matching(spark, folder), expected)


def test_documents_exceeding_search_limits_are_reported_as_undecided(spark):
    amounts = {"long": [1] * 40, "hard": range(2, 50, 2), "easy": [100, 201]}
    new_rows = [
        (name, line_no, amount)
        for name in amounts
        for line_no, amount in enumerate(amounts[name], 1)
    ]
    schema = "name string, line int, amount int"
    sides = table(spark, [(name, 0, 301) for name in amounts], schema), table(
        spark, new_rows, schema
    )
    actual_df = match_splits(
        *sides, ["name"], "line", "amount", most_lines=30, most_steps=500
    )
    expected = [
        ("long", "undecided"),
        ("hard", "undecided"),
        ("easy", "split"),
        ("easy", "split"),
    ]
    assert_rows_equal(actual_df.select("name", "kind"), expected)


def test_nightly_load_is_validated_against_last_accepted_snapshot(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    snapshots = defaultdict(dict)
    latest_rows_sql = latest(
        "daily_snapshots", [], NIGHTLY_VALUES, [*KEY, "snapshot_date"]
    )
    for *key, snapshot_date, status, amount in collect_rows(
        run_sql(folder, f"FROM {latest_rows_sql}")
    ):
        snapshots[snapshot_date][tuple(key)] = status, amount
    expected, baseline_date = [], None
    for snapshot_date, new in sorted(snapshots.items()):
        old = snapshots.get(baseline_date, {})
        num_unchanged = len(old.items() & new.items())
        num_matched = len(old.keys() & new.keys())
        counts = (
            len(new) - num_matched,
            len(old) - num_matched,
            num_matched - num_unchanged,
            num_unchanged,
        )
        accepted = baseline_date is None or 4 * num_unchanged >= 3 * sum(counts)
        expected.append((snapshot_date, baseline_date, *counts, accepted))
        baseline_date = snapshot_date if accepted else baseline_date
    assert_rows_equal(nightly_load_gate(spark, folder), expected)


def test_payments_are_compared_using_types_inferred_from_all_values(spark, folder):
    columns = [*PAYMENT_KEY, *PAYMENT_VALUES]
    old, new = (
        run_sql(folder, f"FROM payments_{side}").to_pylist() for side in ("old", "new")
    )
    for column in columns:
        values = {row[column] for row in old + new} - {"", None}
        normalize = next(
            normalizer
            for normalizer in (*NORMALIZERS, str)
            if all(map(normalizer, values))
        )
        for row in old + new:
            row[column] = normalize(row[column]) if row[column] else None
    groups = defaultdict(lambda: ([], []))
    for side, rows in enumerate((old, new)):
        for row in rows:
            groups[row["payment_id"] or object()][side].append(row)
    expected = []
    for old_rows, new_rows in groups.values():
        for old_row, new_row, column in product(
            old_rows or [{}], new_rows or [{}], PAYMENT_VALUES
        ):
            if (old_value := old_row.get(column)) != (new_value := new_row.get(column)):
                change_type = (
                    "New"
                    if old_value is None
                    else "Missed" if new_value is None else "Changed"
                )
                expected.append(
                    (
                        (old_row or new_row)["payment_id"],
                        column,
                        old_value,
                        new_value,
                        change_type,
                    )
                )
    assert_rows_equal(csv_full_inference_report(spark, folder), expected)
