"""Incremental backfill of cell-level diff reports between consecutive snapshots."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, concat_ws

from tieout.functions.columns import columns
from tieout.operators.diff import list_differences
from tieout.operators.timeline import DATE, Snapshots, map_dates
from tieout.sources import filesystem
from tieout.sources.filesystem import join_path
from tieout.sources.tables import write_table

_log = logging.getLogger(__name__)

# One marker file per date: empty while in progress, then set to the date it was compared with.
_PROGRESS = "_progress"


def backfill(
    snapshots: Snapshots,
    result_path: str,
    redo: Collection[date] = (),
    dates_per_job: int = 32,
) -> DataFrame:
    """Write the missing reports to ``<result_path>/snapshot_date=<date>`` and return all reports.

    A date is reprocessed if it is in ``redo`` or a late-arriving snapshot now directly precedes it.
    Each Spark job handles up to ``dates_per_job`` dates, which also limits the work lost if the
    run is interrupted.
    """
    spark = snapshots.rows.sparkSession
    completed = get_completed_dates(spark, result_path)
    pending = [
        (day, previous_date)
        for day, previous_date in snapshots.previous_dates.items()
        if day in redo or completed.get(day) != previous_date
    ]
    _log.info(
        "%d of %d dates are to be compared", len(pending), len(snapshots.previous_dates)
    )
    for batch in batched(pending, dates_per_job):
        _write_reports(snapshots, dict(batch), result_path)

    empty_df = _build_reports(snapshots, {})
    if not snapshots.previous_dates:
        return empty_df
    stored = spark.read.schema(empty_df.schema).parquet(str(result_path))
    return (
        replace(snapshots, rows=stored)
        .on(snapshots.dates[1:])
        .select(*columns(empty_df.columns))
    )


def get_completed_dates(spark: SparkSession, result_path: str) -> dict[date, date]:
    """Map each date with a completed report (even if empty) to the date it was compared with."""
    folder = join_path(result_path, _PROGRESS)
    markers = {
        name: filesystem.read_text(spark, join_path(folder, name))
        for name in filesystem.list_names(spark, folder)
        if not name.startswith(".")
    }
    return {
        date.fromisoformat(day): date.fromisoformat(text)
        for day, text in markers.items()
        if text
    }


def _build_reports(
    snapshots: Snapshots, compared_with: Mapping[date, date]
) -> DataFrame:
    pairs = snapshots.pairs(compared_with)
    pairs = pairs.withColumn("previous_date", map_dates(col(DATE), compared_with))
    return list_differences(
        pairs, [DATE, "previous_date", *snapshots.keys], snapshots.values
    )


def _write_reports(
    snapshots: Snapshots, compared_with: Mapping[date, date], path: str
) -> None:
    spark = snapshots.rows.sparkSession
    for day in compared_with:
        filesystem.write_text(spark, join_path(path, _PROGRESS, str(day)), "")

    reports = _build_reports(snapshots, compared_with)
    observation = Observation()
    written_dates = concat_ws(",", collect_set(DATE).cast("array<string>"))
    # Rebalance so each partition's file count depends on its size, not on the number of tasks.
    rebalanced = reports.hint("rebalance", DATE)
    writer = rebalanced.observe(
        observation, written_dates.alias("days")
    ).write.partitionBy(DATE)
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        str(path), mode="overwrite"
    )

    for day, previous_date in compared_with.items():
        if str(day) not in observation.get["days"]:
            write_table(reports.drop(DATE).limit(0), join_path(path, f"{DATE}={day}"))
        filesystem.write_text(
            spark, join_path(path, _PROGRESS, str(day)), str(previous_date)
        )
