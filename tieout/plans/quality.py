"""Data quality checks on keys, schemas and distributions to run before a comparison."""

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs import integrity
from tieout.operators import fingerprints, key_checks, profiles
from tieout.plans.dataset import DOCUMENT, KEY, VALUES, get_output_dir, snapshots
from tieout.session import map_concurrently
from tieout.sources.filesystem import join_path
from tieout.sources.tables import read_table, write_table


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate keys, whether their rows conflict, and the resulting join fan-out."""
    return key_checks.duplicate_keys(*snapshots(spark, folder), KEY, VALUES)


def null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys containing nulls, which never match in a standard equi-join."""
    return key_checks.null_keys(*snapshots(spark, folder), KEY)


def key_text_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find distinct keys that have the same string representation in a report."""
    return key_checks.key_text_collisions(*snapshots(spark, folder), KEY)


def candidate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the uniqueness of each combination of the key columns and ``updated_at``."""
    return key_checks.candidate_keys(*snapshots(spark, folder), [*KEY, "updated_at"])


def column_profile_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Report schema changes, null counts and distinct counts for every column."""
    return profiles.profile_diff(*snapshots(spark, folder))


def renamed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Detect column renames by comparing the values of dropped and added columns."""
    return profiles.renamed_columns(*snapshots(spark, folder), KEY)


def distribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the distribution drift of each value column, regardless of keys."""
    return profiles.distribution_drift(*snapshots(spark, folder), VALUES)


def document_fingerprints(
    spark: SparkSession, folder: str, *, keep: str | None = None
) -> DataFrame:
    """Classify document changes by comparing fingerprint tables written separately per snapshot."""
    output_dir = get_output_dir(spark, keep)

    def write_fingerprints(table_name: str) -> DataFrame:
        lines_df = read_table(spark, folder, table_name)
        fingerprints_df = fingerprints.fingerprint_groups(
            lines_df, DOCUMENT, ["line_no", *VALUES]
        )
        return write_table(fingerprints_df, join_path(output_dir, table_name))

    old_df, new_df = map_concurrently(
        spark, write_fingerprints, ["snapshot_old", "snapshot_new"]
    )
    return fingerprints.compare_fingerprints(old_df, new_df, DOCUMENT)


def integrity_regressions(
    spark: SparkSession, folder: str, *, keep: str | None = None
) -> DataFrame:
    """Classify each document's integrity violations as introduced, inherited or repaired."""
    rules = {
        "line_gap": integrity.count_sequence_gaps("line_no"),
        "repeated_line": integrity.count_duplicates("line_no"),
        "no_amount": integrity.nulls("amount"),
        "mixed_status": integrity.mixed("status"),
    }
    old_df, new_df = snapshots(spark, folder)
    return integrity.find_regressions(
        old_df, new_df, DOCUMENT, rules, get_output_dir(spark, keep)
    )
