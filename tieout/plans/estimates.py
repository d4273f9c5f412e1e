"""Estimates from sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import estimates
from tieout.plans.dataset import (
    KEY,
    LINE,
    VALUES,
    get_output_dir,
    snapshots,
    source_copies,
)
from tieout.sources.tables import write_table


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each column's distinct count per snapshot and across both snapshots."""
    return estimates.distinct_counts(
        *snapshots(spark, folder), [*LINE, "note", "updated_at"]
    )


def approx_source_overlap(
    spark: SparkSession, folder: str, *, keep: str | None = None
) -> DataFrame:
    """Estimate pairwise key overlap between sources from one persisted sketch per source."""
    sources = source_copies(spark, folder)
    sketches_df = estimates.key_sketches(sources.rows, KEY, sources.source)
    return estimates.key_overlap(write_table(sketches_df, get_output_dir(spark, keep)))


def approx_change_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of numeric and date change magnitudes to help choose tolerances."""
    measure_columns = ["quantity", "amount", "due_date"]
    return estimates.change_quantiles(*snapshots(spark, folder), KEY, measure_columns)


def approx_frequent_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find each column's most frequent value changes to detect bulk updates and bad mappings."""
    return estimates.frequent_replacements(*snapshots(spark, folder), KEY, VALUES)


def sampled_difference_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the rates of new, missing, equal and changed keys from a 10% key sample."""
    return estimates.sampled_outcomes(
        *snapshots(spark, folder), KEY, VALUES, fraction=0.1
    )
