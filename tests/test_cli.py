"""Tests for the command-line interface."""

import pytest
from pyspark.sql.functions import lit

from tests.support import assert_rows_equal, table
from tests.test_csv_jobs import KEYS, NEW_CSV, OLD, ORDERED_REPORT, VALUES
from tieout import cli

pytestmark = pytest.mark.usefixtures("spark")


def get_exit_code(*args) -> int:
    try:
        cli.main(list(map(str, args)))
    except SystemExit as exc:
        return exc.code
    return 0


def test_compare_writes_report_and_rejects_unknown_column(tmp_path, capsys):
    old, new, report = (
        tmp_path / name for name in ("old.csv", "new.csv", "report.csv")
    )
    old.write_text(OLD)
    new.write_text(NEW_CSV)
    command = ["compare", old, new, report, "--keys", *KEYS, "--values"]
    assert get_exit_code(*command, *VALUES, "--style", "row_null") == 0
    assert get_exit_code(*command, "extra") == 2
    assert "not a column of every side" in capsys.readouterr().err
    assert report.read_text() == ORDERED_REPORT


def test_diff_and_check_commands_compare_tables(spark, tmp_path, capsys):
    old, new, report = (tmp_path / name for name in ("old", "new", "report"))
    for path, value in ((old, 5), (new, 6)):
        table(spark, [(1, value), (2, 0)], "id int, v int").write.orc(str(path))
    options = ["--keys", "id", "--values", "v", "--format", "orc"]
    assert get_exit_code("diff", old, new, report, *options) == 0
    assert_rows_equal(spark.read.parquet(str(report)), [(1, "v", "5", "6", "Changed")])
    assert get_exit_code("diff", old, new, old, *options) == 2
    assert get_exit_code("check", old, old, *options) == 0
    assert get_exit_code("check", old, new, *options) == 3
    assert "differing_cells: 1" in capsys.readouterr().out


def test_plans_are_listed_and_run(spark, awkward_folder, tmp_path, capsys):
    assert get_exit_code("plans") == 0
    assert "reconciliation_verdict: " in capsys.readouterr().out
    assert (
        get_exit_code(
            "run", "reconciliation_verdict", awkward_folder, "--output", tmp_path
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path)).first().agrees is False
    assert (
        get_exit_code(
            "run", "reconciliation_verdict", awkward_folder, "--keep", tmp_path
        )
        == 2
    )


@pytest.mark.parametrize(
    "plan",
    [
        "baseline_merge",
        "daily_diff_backfill",
        "daily_history_intervals",
        "stream_csv_cell_report",
    ],
)
def test_rerun_with_persisted_state_is_idempotent(
    spark, awkward_folder, tmp_path, plan
):
    state_dir = tmp_path / "kept"
    results = []
    part_files = []
    for output in (tmp_path / "first", tmp_path / "second"):
        assert (
            get_exit_code(
                "run", plan, awkward_folder, "--keep", state_dir, "--output", output
            )
            == 0
        )
        results.append(spark.read.parquet(str(output)))
        part_files.append(set(state_dir.rglob("part-*")))
    assert part_files[0] and part_files[0] == part_files[1]
    first_df, second_df = results
    if plan == "baseline_merge":
        first_df = first_df.filter("action != 'delete'").withColumn(
            "action", lit("keep")
        )
    assert_rows_equal(second_df, first_df)
