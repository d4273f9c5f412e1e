"""Tests for concatenating a report's part files into a single CSV file."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_rows_equal, settings
from tieout.sources import csv_files, stretches
from tieout.sources.csv_files import write_csv_file


def test_uneven_part_files_are_concatenated_in_order_without_sorting(
    spark, tmp_path, monkeypatch
):
    plans, original_write = [], DataFrameWriter.text

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "text", capture_plan_and_write)
    df = spark.range(0, 7000, 1, 7).filter("id % 1000 < (id div 1000) % 4 * 300")
    small_splits_conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.files.openCostInBytes": "0",
    }
    with settings(spark, small_splits_conf):
        write_csv_file(df, str(tmp_path / "report.csv"))
    expected = ["id", *(str(row.id) for row in df.collect())]
    assert (tmp_path / "report.csv").read_text().splitlines() == expected
    (plan,) = plans
    assert not any(operator in plan for operator in ("Sort", "Window", "Exchange"))


@pytest.mark.parametrize("stretch", [1024, 7001])
def test_large_file_is_written_by_parallel_tasks(spark, tmp_path, monkeypatch, stretch):
    df = spark.range(0, 1400, 1, 7).filter("id % 200 < (id div 200) % 4 * 60")
    df = df.selectExpr("'\ufeff' || id AS `two\nlinés`", "'a\r\n\"📎' AS v")
    write_csv_file(df, str(tmp_path / "small.csv"))

    monkeypatch.setattr(stretches, "STRETCH_BYTES", stretch)
    monkeypatch.setattr(
        DataFrameWriter, "text", lambda *_: pytest.fail("one task copied it all")
    )
    report_path = tmp_path / "a b+%" / "report.csv"
    report_path.parent.mkdir()
    report_path.write_text("earlier\n" * 5000)
    write_csv_file(df, str(report_path))
    assert report_path.read_bytes() == (tmp_path / "small.csv").read_bytes()
    assert list(report_path.parent.iterdir()) == [report_path]


@pytest.mark.parametrize("seems_written", [False, True])
def test_file_is_complete_when_parallel_writes_are_rejected_or_lost(
    spark, tmp_path, monkeypatch, seems_written
):
    monkeypatch.setattr(stretches, "STRETCH_BYTES", 1024)
    monkeypatch.setattr(stretches, "_fill", lambda *_: seems_written)
    write_csv_file(spark.range(0, 900, 1, 3), str(tmp_path / "report.csv"))
    assert (tmp_path / "report.csv").read_text().splitlines() == [
        "id",
        *map(str, range(900)),
    ]


@pytest.mark.parametrize("stretch", [1024, stretches.STRETCH_BYTES])
def test_ordered_report_is_numbered_across_bounded_part_files(
    spark, tmp_path, monkeypatch, stretch
):
    monkeypatch.setattr(stretches, "STRETCH_BYTES", stretch)
    monkeypatch.setattr(csv_files, "_ROWS_PER_PIECE", 40)
    numbered_df = write_csv_file(
        spark.range(1, 901, 1, 2), str(tmp_path / "report.csv"), "position"
    )
    assert len(numbered_df.inputFiles()) == 24
    assert (tmp_path / "report.csv").read_text().splitlines() == [
        "id",
        *map(str, range(1, 901)),
    ]
    assert_rows_equal(
        numbered_df, [(position, str(position)) for position in range(1, 901)]
    )
