"""Reconciliation of the same document lines across multiple source systems."""

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs.patches import write_three_way_merge
from tieout.operators import multi_source
from tieout.plans.dataset import BASELINE_SOURCE, get_output_dir, source_copies


def multi_source_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cell-level diff between the ledger and each other source, tagged by source."""
    return multi_source.diff_against_baseline(
        source_copies(spark, folder), BASELINE_SOURCE
    )


def source_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute key overlap and per-column agreement rates for each pair of sources."""
    return multi_source.agreement(source_copies(spark, folder))


def source_consensus(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each conflicting cell by vote and list the sources that need correcting."""
    return multi_source.resolve_by_vote(
        source_copies(spark, folder), preferred=BASELINE_SOURCE
    )


def shared_source_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Detect correlated sources, which deviate from the ledger with the same values."""
    return multi_source.shared_errors(source_copies(spark, folder), BASELINE_SOURCE)


def source_trust(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each source's reliability without treating any source as ground truth."""
    return multi_source.trust(source_copies(spark, folder), iterations=10)


def three_way_merge(
    spark: SparkSession, folder: str, *, keep: str | None = None
) -> DataFrame:
    """Merge billing and CRM changes onto the ledger and list the conflicting columns."""
    sources = source_copies(spark, folder)
    output_dir = get_output_dir(spark, keep)
    return write_three_way_merge(sources, BASELINE_SOURCE, "billing", "crm", output_dir)
