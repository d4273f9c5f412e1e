"""Summary metrics showing how much the snapshots differ and where."""

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import causes, summaries
from tieout.operators.exports import with_nulls
from tieout.plans.dataset import ACCOUNT, KEY, VALUES, exports, snapshots


def reconciliation_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the snapshots match, with the counts needed to sign off a load."""
    return summaries.verdict(*snapshots(spark, folder), KEY, VALUES)


def diff_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count differing cells and affected keys by column and diff type."""
    return summaries.difference_counts(*snapshots(spark, folder), KEY, VALUES)


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count status transitions for matched keys to expose remapped codes and unexpected changes."""
    return summaries.transitions(*snapshots(spark, folder), KEY, "status")


def change_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Report which columns change together, to separate systematic errors from one-off edits."""
    return summaries.change_patterns(*snapshots(spark, folder), KEY, VALUES, ACCOUNT)


def account_match_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of keys with equal values per account, to prioritize investigation."""
    return summaries.match_rates(*snapshots(spark, folder), KEY, VALUES, ACCOUNT)


def change_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the exports' changed fields as formatting differences, truncation or other edits."""
    return causes.change_causes(*map(with_nulls, exports(spark, folder)), KEY, VALUES)
