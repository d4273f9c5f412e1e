"""Tests for stateful batch jobs: persisted output, reruns, and crash recovery."""

from datetime import date
from types import SimpleNamespace

import pytest

from tests.support import (
    Stopped,
    assert_rows_equal,
    physical_plan,
    settings,
    stopping_at,
    table,
)
from tieout.jobs import backfill as backfill_job
from tieout.jobs.backfill import backfill, get_completed_dates
from tieout.jobs.baseline import Baseline
from tieout.jobs.history import HistoryTable
from tieout.jobs.load_gate import QualityGatedTable
from tieout.jobs.patches import apply_patch, write_three_way_merge, write_patch
from tieout.operators import timeline
from tieout.operators.multi_source import MultiSourceTable
from tieout.operators.variants import latest_diff
from tieout.plans.dataset import KEY, NIGHTLY_VALUES, nights
from tieout.sources import filesystem
from tieout.sources.scratch import make_scratch_folder, short_lived_scratch, stage

SNAPSHOT_DATES = [date(2025, 3, day) for day in (3, 4, 5, 7)]


def make_daily_snapshots(spark, values_by_date: dict[date, str]) -> timeline.Snapshots:
    rows = [(1, day, value) for day, value in values_by_date.items()]
    schema = "id int, snapshot_date date, v string"
    return timeline.Snapshots(table(spark, rows, schema), ["id"], ["v"])


def list_report_files(folder) -> dict[str, set]:
    return {
        path.name[-10:]: set(path.glob("part-*"))
        for path in folder.glob("snapshot_date=*")
    }


def test_baseline_merge_is_atomic_and_idempotent(spark, tmp_path):
    schema = "id int, v string, saved int"
    old_df = table(
        spark, [(1, "a", 1), (2, "b", 1), (3, "c", 1), (None, "x", 1)], schema
    )
    new_df = table(
        spark,
        [(1, "a", 2), (2, "z", 1), (2, None, 2), (4, "d", 1), (None, "y", 1)],
        schema,
    )
    baseline = Baseline(spark, str(tmp_path), ["id"], ["v"], ["saved"])
    baseline.load(old_df)

    with stopping_at("changes"), pytest.raises(Stopped):
        baseline.merge(new_df)
    assert_rows_equal(baseline.rows(), [(1, "a"), (2, "b"), (3, "c")])

    baseline.merge(new_df)
    baseline.load(old_df)
    assert_rows_equal(baseline.merge(new_df).select("action"), [("keep",)] * 3)
    assert_rows_equal(baseline.rows(), [(1, "a"), (2, None), (4, "d")])
    assert_rows_equal(
        baseline.applied_changes().filter("version > 0"),
        [(2, None, "update", 1), (3, None, "delete", 1), (4, "d", "insert", 1)],
    )
    assert_rows_equal(
        baseline.quarantine().select("v", "version"), [("x", 0), ("y", 1)]
    )


def test_patch_round_trips_primitive_types(spark, tmp_path):
    alias_clause = "AS rows(id, text, rate, flag, at)"
    old_df = spark.sql(
        f"FROM VALUES (1, 'a', 0.5D, true, TIMESTAMP'2025-03-01') {alias_clause}"
    )
    new_df = spark.sql(f"""FROM VALUES
        (1, '', 0.1D + 0.2D, NULL, TIMESTAMP'2025-03-01 01:02:03.000004'),
        (2, NULL, 1e300D, false, NULL) {alias_clause}""")
    args = ["id"], old_df.columns[1:], [], str(tmp_path)
    write_patch(old_df, new_df, *args)
    assert_rows_equal(apply_patch(old_df, *args).drop("patched_cells"), new_df)


def test_three_way_merge_writes_conflicts(spark, tmp_path):
    rows = [(1, "base", "a", "p"), (1, "left", "b", "q"), (1, "right", "c", "p")]
    rows = table(spark, rows, "id int, source string, x string, y string")
    write_three_way_merge(
        MultiSourceTable(rows, ["id"], ["x", "y"], "source"),
        "base",
        "left",
        "right",
        str(tmp_path),
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "merged")), [(1, "a", "q", "x")]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "conflicts")), [(1, "x", "a", "b", "c")]
    )


def test_resumed_backfill_skips_completed_dates(spark, tmp_path, monkeypatch):
    snapshots = make_daily_snapshots(spark, dict(zip(SNAPSHOT_DATES, "abbc")))
    write_reports = backfill_job._write_reports

    def fail_on_last_date(snapshots, compared_with, path):
        if SNAPSHOT_DATES[-1] in compared_with:
            raise Stopped
        write_reports(snapshots, compared_with, path)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(backfill_job, "_write_reports", fail_on_last_date)
        backfill(snapshots, str(tmp_path), dates_per_job=2)
    assert get_completed_dates(spark, str(tmp_path)) == {
        SNAPSHOT_DATES[1]: SNAPSHOT_DATES[0],
        SNAPSHOT_DATES[2]: SNAPSHOT_DATES[1],
    }

    files_before = list_report_files(tmp_path)
    reports_df = backfill(snapshots, str(tmp_path))
    assert_rows_equal(
        reports_df.select("snapshot_date", "new_value"),
        [(SNAPSHOT_DATES[1], "b"), (SNAPSHOT_DATES[3], "c")],
    )
    assert len(files_before) == 2
    assert all(
        list_report_files(tmp_path)[day] == files for day, files in files_before.items()
    )


def test_reprocessing_date_overwrites_only_its_partition(spark, tmp_path):
    backfill(
        make_daily_snapshots(spark, dict(zip(SNAPSHOT_DATES, "abcd"))), str(tmp_path)
    )
    reports_df = backfill(
        make_daily_snapshots(spark, dict(zip(SNAPSHOT_DATES, "aaxy"))),
        str(tmp_path),
        redo=SNAPSHOT_DATES[1:3],
    )
    assert_rows_equal(
        reports_df.select("snapshot_date", "new_value"),
        [(SNAPSHOT_DATES[2], "x"), (SNAPSHOT_DATES[3], "d")],
    )


def test_late_arriving_snapshot_also_recomputes_next_report(spark, tmp_path):
    backfill(
        make_daily_snapshots(spark, {SNAPSHOT_DATES[0]: "a", SNAPSHOT_DATES[2]: "c"}),
        str(tmp_path),
    )
    reports_df = backfill(
        make_daily_snapshots(spark, dict(zip(SNAPSHOT_DATES, "abc"))), str(tmp_path)
    )
    assert_rows_equal(
        reports_df.select("old_value", "new_value"), [("a", "b"), ("b", "c")]
    )


def test_incremental_history_matches_full_rebuild(spark, awkward_folder, tmp_path):
    snapshots = nights(spark, str(awkward_folder))
    history = HistoryTable(spark, str(tmp_path), KEY, NIGHTLY_VALUES)
    history.update(snapshots.on(snapshots.dates[:2]))
    with stopping_at("superseded"), pytest.raises(Stopped):
        history.update(snapshots.rows)
    for _ in range(2):
        history.update(snapshots.rows)
    assert history.last_date() == snapshots.dates[-1]
    assert_rows_equal(history.versions(), timeline.versions(snapshots))

    for date_pair in (snapshots.dates[1::4], snapshots.dates[::-6]):
        expected_df = latest_diff(
            *[snapshots.on([day]) for day in date_pair], KEY, NIGHTLY_VALUES, []
        )
        assert_rows_equal(history.compare(*date_pair), expected_df)


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    files = stage(spark.range(3), "test").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files
    assert all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_short_lived_scratch_deletes_only_tables_created_in_scope(spark):
    outer_df = stage(spark.range(3), "test")
    with short_lived_scratch(spark):
        temp_file, *_ = stage(spark.range(3), "test").inputFiles()
        assert filesystem.is_file(spark, temp_file)
    assert not filesystem.is_file(spark, temp_file)
    assert outer_df.count() == stage(outer_df, "test").count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_folder(SimpleNamespace(conf={}, sparkContext=fake_context), "test")


def test_history_with_late_arriving_snapshots_matches_full_rebuild(
    spark, awkward_folder, tmp_path
):
    snapshots = nights(spark, str(awkward_folder))
    history = HistoryTable(spark, str(tmp_path), KEY, NIGHTLY_VALUES)
    dates = snapshots.dates
    for batch_dates in ([dates[1], dates[5]], [dates[3]], dates):
        history.update(snapshots.on(batch_dates))
    assert history.dates() == dates
    assert_rows_equal(history.versions(), timeline.versions(snapshots))


def test_timeline_operators_use_one_scan_and_one_shuffle(spark, data_dir):
    snapshots = nights(spark, str(data_dir / "sf0.001"))
    for transform in (
        timeline.Snapshots.events,
        timeline.versions,
        timeline.open_differences,
    ):
        plan = physical_plan(transform(snapshots))
        assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_small_report_is_one_file_regardless_of_task_count(spark, data_dir, tmp_path):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, no_coalesce_conf):
        backfill(nights(spark, str(data_dir / "sf0.001")), str(tmp_path))
    assert {len(files) for files in list_report_files(tmp_path).values()} == {1}


def test_merge_avoids_baseline_shuffle_and_expires_old_versions(spark, tmp_path):
    baseline = Baseline(spark, str(tmp_path), ["id"], ["v"], keep_versions=1)
    baseline.load(spark.range(500).selectExpr("id", "0 AS v"))
    for value in (1, 2, 3):
        baseline.merge(spark.range(value, 500).selectExpr("id", f"{value} AS v"))
    assert_rows_equal(baseline.rows(), [(key, 3) for key in range(3, 500)])
    assert "Exchange" not in physical_plan(
        baseline.rows().join(baseline.rows(), "id", "full")
    )
    assert (
        len(baseline.rows().inputFiles()) <= 8
        and len(list((tmp_path / "rows").iterdir())) == 2
    )


def test_quality_gate_rejects_bad_snapshot_and_recovers_from_crash(spark, tmp_path):
    values_by_date = dict(zip(SNAPSHOT_DATES, ["aaaa", "baaa", "xxaa", "baa"]))
    rows = [
        (key, day, v)
        for day, values in values_by_date.items()
        for key, v in enumerate(values)
    ]
    rows = table(
        spark,
        [*rows, (None, SNAPSHOT_DATES[2], "q")],
        "id int, snapshot_date date, v string",
    )
    gated_table = QualityGatedTable(
        spark, str(tmp_path), ["id"], ["v"], allowed_share=0.25
    )
    gated_table.update(rows.filter(rows.snapshot_date < SNAPSHOT_DATES[3]))
    with stopping_at("published"), pytest.raises(Stopped):
        gated_table.update(rows)
    assert_rows_equal(gated_table.published(), list(enumerate("baaa")))
    assert_rows_equal(
        gated_table.update(rows),
        [
            (SNAPSHOT_DATES[0], None, 4, 0, 0, 0, True),
            (SNAPSHOT_DATES[1], SNAPSHOT_DATES[0], 0, 0, 1, 3, True),
            (SNAPSHOT_DATES[2], SNAPSHOT_DATES[1], 0, 0, 2, 2, False),
            (SNAPSHOT_DATES[3], SNAPSHOT_DATES[1], 0, 1, 0, 3, True),
        ],
    )
    assert_rows_equal(gated_table.published(), list(enumerate("baa")))
    rejected_df = gated_table.held_back().select("id", "old_value", "new_value")
    assert_rows_equal(rejected_df, [(0, "b", "x"), (1, "a", "x")])
    assert_rows_equal(gated_table.quarantine().select("v"), [("q",)])
    with pytest.raises(ValueError, match="comes after"):
        gated_table.update(
            table(spark, [(1, date(2025, 3, 6), "a")], rows.schema.toDDL())
        )
