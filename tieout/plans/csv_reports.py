"""Plans that compare the two exports as CSV files, in each report style."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs.configured import run_comparisons
from tieout.jobs.csv_reports import compare_csv
from tieout.plans.dataset import (
    KEY,
    PAYMENT_KEY,
    PAYMENT_VALUES,
    VALUES,
    exports,
    write_export_csv,
    get_output_dir,
)
from tieout.session import map_concurrently
from tieout.sources.filesystem import join_path, temporary_folder
from tieout.sources.scratch import get_shared_folder
from tieout.sources.tables import read_table


def csv_cell_report(
    spark: SparkSession, folder: str, *, keep: str | None = None
) -> DataFrame:
    """Report every filled, emptied and changed field in one file, using exact string comparison."""
    return _report(spark, folder, "cell", keep)


def csv_row_null_report(
    spark: SparkSession, folder: str, *, keep: str | None = None
) -> DataFrame:
    """Classify rows by their missing values, inferring numeric types, and write one sorted file."""
    return _report(spark, folder, "row_null", keep)


def csv_typed_cell_report(
    spark: SparkSession, folder: str, *, keep: str | None = None
) -> DataFrame:
    """Report differing cells, comparing numeric columns by value so that 7 equals 007."""
    return _report(spark, folder, "typed_cell", keep)


def csv_key_presence_report(
    spark: SparkSession, folder: str, *, keep: str | None = None
) -> DataFrame:
    """Report all cells of unmatched keys and the changed cells of matched keys."""
    return _report(spark, folder, "key_presence", keep)


def csv_all_cells_report(
    spark: SparkSession, folder: str, *, keep: str | None = None
) -> DataFrame:
    """Report all cells side by side, including equal ones, labelled with the row's change type."""
    return _report(spark, folder, "all_cells", keep)


def csv_changed_rows_report(
    spark: SparkSession, folder: str, *, keep: str | None = None
) -> DataFrame:
    """Report all cells of new, missed and changed rows to show each change in context."""
    return _report(spark, folder, "changed_rows", keep)


def csv_three_branch_report(
    spark: SparkSession, folder: str, *, keep: str | None = None
) -> DataFrame:
    """Report each old row with a row-level change type, plus rows missing values on either side."""
    return _report(spark, folder, "three_branch", keep)


def csv_full_inference_report(
    spark: SparkSession, folder: str, *, keep: str | None = None
) -> DataFrame:
    """Diff payments from two exporters, comparing numbers, booleans and timestamps by value."""
    return _report(
        spark, folder, "inferred_cell", keep, "payments", PAYMENT_KEY, PAYMENT_VALUES
    )


def configured_compare_runs(
    spark: SparkSession, folder: str, *, keep: str | None = None
) -> DataFrame:
    """Run each user-configured comparison and return its rejection reason or report summary."""
    specs = read_table(spark, folder, "compare_specs")
    return run_comparisons(specs, *exports(spark, folder), get_output_dir(spark, keep))


def _report(
    spark: SparkSession,
    folder: str,
    style: str,
    keep: str | None,
    table: str = "export",
    keys: Sequence[str] = KEY,
    values: Sequence[str] = VALUES,
) -> DataFrame:
    """Write both exports as CSV files with headers, fields unchanged, and compare the files."""
    result_path = join_path(get_output_dir(spark, keep), f"{style}_report.csv")
    with temporary_folder(
        spark, get_shared_folder(spark), "tieout-exports"
    ) as temp_dir:

        def write_csv(export: str) -> str:
            return write_export_csv(
                read_table(spark, folder, export), join_path(temp_dir, export)
            )

        old_path, new_path = map_concurrently(
            spark, write_csv, [f"{table}_old", f"{table}_new"]
        )
        return compare_csv(spark, old_path, new_path, keys, values, result_path, style)
