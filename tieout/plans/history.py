"""Differences over time: baselines, patches, change logs and daily snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs.backfill import backfill
from tieout.jobs.baseline import Baseline
from tieout.jobs.history import HistoryTable
from tieout.jobs.load_gate import QualityGatedTable
from tieout.jobs.patches import apply_patch, write_patch
from tieout.operators import provenance, timeline
from tieout.operators.change_log import validate_replay
from tieout.plans.dataset import (
    ACCOUNT,
    KEY,
    NIGHTLY_VALUES,
    RECENCY,
    VALUES,
    nights,
    get_output_dir,
    snapshots,
)
from tieout.sources.tables import read_table


def baseline_merge(
    spark: SparkSession, folder: str, *, keep: str | None = None
) -> DataFrame:
    """Persist the old snapshot as a baseline, merge in the new one and return the merge actions."""
    old_df, new_df = snapshots(spark, folder)
    baseline = Baseline(spark, get_output_dir(spark, keep), KEY, VALUES, RECENCY)
    baseline.load(old_df)
    return baseline.merge(new_df)


def report_patch_apply(
    spark: SparkSession, folder: str, *, keep: str | None = None
) -> DataFrame:
    """Rebuild the new snapshot using only the old snapshot and a persisted patch."""
    old_df, new_df = snapshots(spark, folder)
    patch_path = get_output_dir(spark, keep)
    write_patch(old_df, new_df, KEY, VALUES, RECENCY, patch_path)
    return apply_patch(old_df, KEY, VALUES, RECENCY, patch_path)


def feed_replay_check(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the change log onto the old snapshot and return keys that differ from the new one."""
    old_df, new_df = snapshots(spark, folder)
    return validate_replay(
        old_df, read_table(spark, folder, "change_feed"), new_df, KEY, VALUES, RECENCY
    )


def difference_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each differing cell to the change log entry that caused it, if any."""
    (old_df, new_df), changes_df = snapshots(spark, folder), read_table(
        spark, folder, "change_feed"
    )
    return provenance.trace_differences(
        old_df, changes_df, new_df, KEY, VALUES, RECENCY
    )


def unstamped_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find updates with a stale ``updated_at`` or ``revision``, which incremental loads miss."""
    version_columns = ["updated_at", "revision"]
    return provenance.find_unversioned_changes(
        *snapshots(spark, folder), KEY, VALUES, version_columns
    )


def daily_diff_backfill(
    spark: SparkSession, folder: str, *, keep: str | None = None
) -> DataFrame:
    """Backfill the cell-level diff reports between consecutive daily snapshots."""
    return backfill(nights(spark, folder), get_output_dir(spark, keep))


def daily_history_intervals(
    spark: SparkSession, folder: str, *, keep: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 table from the earlier snapshots, then load the latest incrementally."""
    daily_snapshots = nights(spark, folder)
    history = HistoryTable(spark, get_output_dir(spark, keep), KEY, NIGHTLY_VALUES)
    history.update(daily_snapshots.on(daily_snapshots.dates[:-1]))
    history.update(daily_snapshots.on(daily_snapshots.dates[-1:]))
    return history.versions()


def history_date_diff(
    spark: SparkSession, folder: str, *, keep: str | None = None
) -> DataFrame:
    """Compute the net diff between the first and last snapshots using only the history table."""
    daily_snapshots = nights(spark, folder)
    history = HistoryTable(spark, get_output_dir(spark, keep), KEY, NIGHTLY_VALUES)
    history.update(daily_snapshots.rows)
    dates = daily_snapshots.dates or [date.min]
    return history.compare(dates[0], dates[-1])


def difference_roll_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Count the differences opened and resolved on each date, relative to the first snapshot."""
    return timeline.roll_forward(nights(spark, folder))


def open_difference_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the age of each open difference from the first snapshot and how often it opened."""
    return timeline.open_differences(nights(spark, folder))


def daily_change_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find dates on which an account's change count is anomalously high for that account."""
    return timeline.change_anomalies(nights(spark, folder), ACCOUNT)


def nightly_load_gate(
    spark: SparkSession, folder: str, *, keep: str | None = None
) -> DataFrame:
    """Publish each snapshot only if at most 25% of keys differ from the last accepted one."""
    gated_table = QualityGatedTable(
        spark, get_output_dir(spark, keep), KEY, NIGHTLY_VALUES, allowed_share=0.25
    )
    return gated_table.update(nights(spark, folder).rows)
