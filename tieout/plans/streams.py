"""Streaming jobs that run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from tieout.plans.dataset import (
    BASELINE_SOURCE,
    CHANGE_SCHEMA,
    MULTI_SOURCE_SCHEMA,
    MULTI_SOURCE_VALUES,
    KEY,
    RECENCY,
    VALUES,
    exports,
    write_export_csv,
    get_output_dir,
)
from tieout.sources.csv_files import stream_csv
from tieout.sources.filesystem import join_path
from tieout.sources.tables import read_table, stream_table
from tieout.streaming.against_baseline import (
    StreamingExportReport,
    ChangeReport,
    HourlyDifferences,
)
from tieout.streaming.audit_trail import AuditTrail
from tieout.streaming.live_copy import SnapshotUpsertJob
from tieout.streaming.source_match import SourceMatch


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "change_feed", CHANGE_SCHEMA)


def stream_csv_cell_report(
    spark: SparkSession, folder: str, *, keep: str | None = None
) -> DataFrame:
    """Build the exports' cell report incrementally as the new export's CSV files arrive."""
    old_df, new_df = exports(spark, folder)
    output_dir = get_output_dir(spark, keep)
    landing_dir = join_path(output_dir, "inbox")
    job = StreamingExportReport(old_df, output_dir, KEY, VALUES)
    if not job.has_started():
        write_export_csv(new_df, landing_dir)
    job.catch_up(stream_csv(spark, landing_dir))
    return job.finish()


def stream_baseline_diff(
    spark: SparkSession, folder: str, *, keep: str | None = None
) -> DataFrame:
    """Return the cell diff of each change event against the old snapshot."""
    baseline_df = read_table(spark, folder, "snapshot_old")
    job = ChangeReport(baseline_df, get_output_dir(spark, keep), KEY, VALUES)
    return job.catch_up(_changes(spark, folder))


def stream_hourly_differences(
    spark: SparkSession, folder: str, *, keep: str | None = None
) -> DataFrame:
    """Return hourly counts of events that differ from the old snapshot and of late events."""
    baseline_df = read_table(spark, folder, "snapshot_old")
    job = HourlyDifferences(baseline_df, get_output_dir(spark, keep), KEY, VALUES)
    return job.catch_up(_changes(spark, folder))


def stream_snapshot_upsert(
    spark: SparkSession, folder: str, *, keep: str | None = None
) -> DataFrame:
    """Apply all upserts and deletes to a stored copy of the old snapshot and return the result."""
    job = SnapshotUpsertJob(spark, get_output_dir(spark, keep), KEY, VALUES)
    job.load(read_table(spark, folder, "snapshot_old"), RECENCY)
    return job.catch_up(_changes(spark, folder))


def stream_cell_changes(
    spark: SparkSession, folder: str, *, keep: str | None = None
) -> DataFrame:
    """Build an audit trail by diffing each change event against the previous one for its key."""
    job = AuditTrail(spark, get_output_dir(spark, keep), KEY, VALUES)
    return job.catch_up(_changes(spark, folder))


def stream_source_match(
    spark: SparkSession, folder: str, *, keep: str | None = None
) -> DataFrame:
    """Join ledger and billing records seen within an hour of each other, keeping unmatched ones."""
    sources = (BASELINE_SOURCE, "billing")
    job = SourceMatch(
        spark, get_output_dir(spark, keep), KEY, MULTI_SOURCE_VALUES, sources
    )
    return job.catch_up(
        stream_table(spark, folder, "source_copies", MULTI_SOURCE_SCHEMA)
    )
