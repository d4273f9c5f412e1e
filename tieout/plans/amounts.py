"""Plans that measure the monetary impact of differences between the snapshots."""

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import amounts
from tieout.plans.dataset import ACCOUNT, KEY, RECENCY, VALUES, snapshots


def amount_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the change in the control total by new, missed and changed keys."""
    return amounts.amount_bridge(*snapshots(spark, folder), KEY, "amount", ACCOUNT)


def largest_amount_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten largest amount changes per account."""
    return amounts.largest_changes(
        *snapshots(spark, folder), KEY, "amount", ACCOUNT, size=10
    )


def amount_slips(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely data entry errors in amounts: sign flips, decimal shifts, transposed digits."""
    # Break timestamp ties on all value columns to select the same row as the other plans.
    return amounts.find_entry_errors(
        *snapshots(spark, folder), KEY, "amount", [*RECENCY, *VALUES]
    )


def offsetting_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Find equal and opposite movements within an account, which net out in its control total."""
    movements = amounts.movements(*snapshots(spark, folder), KEY, "amount")
    return amounts.match_offsetting_movements(movements, KEY, ACCOUNT)


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample 200 movements for manual audit, weighted by size, with the amount each represents."""
    movements = amounts.movements(*snapshots(spark, folder), KEY, "amount")
    return amounts.audit_sample(movements, KEY, size=200)
