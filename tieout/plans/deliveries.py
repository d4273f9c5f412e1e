"""Ingestion and validation of raw file deliveries and text exports."""

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs import ingest
from tieout.operators.deliveries import compare_file_sets
from tieout.operators.exports import validate_export, infer_types
from tieout.plans.dataset import KEY, LINE, LINE_SCHEMA, VALUES, exports, get_output_dir
from tieout.sources.tables import read_table


def csv_ingest_quarantine(
    spark: SparkSession, folder: str, *, keep: str | None = None
) -> DataFrame:
    """Ingest raw CSV lines, returning each line's parsed fields or its quarantine reason."""
    lines_df = read_table(spark, folder, "csv_lines")
    return ingest.ingest_delivery(lines_df, LINE, get_output_dir(spark, keep))


def csv_delivery_diff(
    spark: SparkSession, folder: str, *, keep: str | None = None
) -> DataFrame:
    """Diff two CSV deliveries cell by cell, tolerating header mismatches and malformed lines."""
    lines_df = read_table(spark, folder, "csv_lines")
    return ingest.compare_deliveries(lines_df, KEY, VALUES, get_output_dir(spark, keep))


def file_set_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Classify delivered files as identical, reordered, changed, new, missing or only renamed."""
    return compare_file_sets(read_table(spark, folder, "csv_lines"))


def csv_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each export column's type and count its null tokens and unparseable values."""
    old_df, new_df = exports(spark, folder)
    return infer_types({"old": old_df, "new": new_df})


def csv_typed_load(
    spark: SparkSession, folder: str, *, keep: str | None = None
) -> DataFrame:
    """Cast both exports to the declared schema, listing the columns that failed in each row."""
    old_df, new_df = exports(spark, folder)
    return ingest.load_typed(
        {"old": old_df, "new": new_df}, LINE_SCHEMA, get_output_dir(spark, keep)
    )


def export_table_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows of the new snapshot that are missing, duplicated or modified in its export."""
    snapshot_df, export_df = (
        read_table(spark, folder, name) for name in ("snapshot_new", "export_new")
    )
    return validate_export(snapshot_df, export_df, LINE)
