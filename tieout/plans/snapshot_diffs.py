"""Cell-level and row-level diffs of the two typed snapshots."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import diff, rows, variants
from tieout.operators.fingerprints import filter_to_differing_keys
from tieout.operators.hot_keys import NO_HOT_KEYS
from tieout.operators.variants import Tolerance
from tieout.plans.dataset import DOCUMENT, KEY, LINE, RECENCY, VALUES, snapshots
from tieout.sources.tables import read_table

_DOCUMENT_TOTALS = """
    SELECT account_id, doc_ref,
           count(*) AS line_count, sum(quantity) AS total_quantity, sum(amount) AS total_amount
    FROM {%s}
    WHERE account_id IS NOT NULL AND doc_ref IS NOT NULL
    GROUP BY account_id, doc_ref
"""

_NOISE = {
    "amount": Tolerance(absolute=Decimal("0.01")),
    "fx_rate": Tolerance(relative=1e-9),
    "updated_at": Tolerance(absolute=2),
}


def table_cell_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the New, Missed and Changed cells, with one column per key field."""
    return diff.diff(*snapshots(spark, folder), KEY, VALUES)


def ordered_cell_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full cell diff, numbered in report order so rows can be referenced by position."""
    return diff.ordered_diff(*snapshots(spark, folder), KEY, VALUES)


def diff_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 20 differences in report order."""
    return diff.preview_diff(*snapshots(spark, folder), KEY, VALUES)


def diff_whole_row(spark: SparkSession, folder: str) -> DataFrame:
    """Diff matched keys whose values were all populated, nulled or replaced.

    These indicate wiped rows or reused keys.
    """
    return diff.diff(*snapshots(spark, folder), KEY, VALUES, rule="whole_row")


def diff_null_safe_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cell diff using null-safe equality on the join keys."""
    return diff.diff(*snapshots(spark, folder), KEY, VALUES, null_safe_keys=True)


def diff_null_safe_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cell diff using null-safe equality on the values.

    New and Missed apply only to unmatched keys. For a matched key, a change to or from null is
    reported as Changed.
    """
    return diff.diff(*snapshots(spark, folder), KEY, VALUES, rule="null_safe_values")


def diff_drifted_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cell diff of the columns whose data type changed between the snapshots."""
    return diff.diff(
        *snapshots(spark, folder), KEY, ["revision", "discount", "cost_center"]
    )


def diff_many_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cell diff of every value column in the wide forms table."""
    forms_df = read_table(spark, folder, "form_snapshots")
    value_columns = forms_df.drop("form_id", "side").columns
    return diff.diff(
        forms_df.filter("side = 'old'"),
        forms_df.filter("side = 'new'"),
        ["form_id"],
        value_columns,
    )


def sql_view_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Diff two SQL views of per-document totals, keeping the values numeric."""
    old_df, new_df = snapshots(spark, folder)
    return diff.diff_views(
        spark,
        _DOCUMENT_TOTALS % "old",
        _DOCUMENT_TOTALS % "new",
        DOCUMENT,
        ["line_count", "total_quantity", "total_amount"],
        tables={"old": old_df, "new": new_df},
        value_type="decimal(38,2)",
        hot_keys=NO_HOT_KEYS,
    )


def unpivot_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the new snapshot to one row per cell."""
    return diff.unpivot_cells(read_table(spark, folder, "snapshot_new"), KEY, VALUES)


def outer_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join the snapshots on their key, as a base for custom comparison rules."""
    return rows.outer_merge(*snapshots(spark, folder), KEY, VALUES)


def diff_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per differing record, with both values and the diff type for each column."""
    return rows.wide_diff(*snapshots(spark, folder), KEY, VALUES)


def new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records whose key exists only in the new snapshot."""
    return rows.new_rows(*snapshots(spark, folder), KEY, VALUES)


def missed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records whose key exists only in the old snapshot."""
    return rows.missed_rows(*snapshots(spark, folder), KEY, VALUES)


def changed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return matched records that have a Changed cell, with old and new values side by side."""
    return rows.changed_rows(*snapshots(spark, folder), KEY, VALUES)


def diff_unkeyed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the snapshots as multisets of whole rows, for data with no reliable key."""
    return rows.unkeyed_diff(*snapshots(spark, folder), LINE)


def diff_latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cell diff of the latest record for each key."""
    return variants.latest_diff(*snapshots(spark, folder), KEY, VALUES, RECENCY)


def diff_repeats_one_to_one(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cell diff, matching rows with duplicate keys one to one."""
    return variants.one_to_one_diff(*snapshots(spark, folder), KEY, VALUES)


def diff_by_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the long, rarely edited notes, using checksums to shuffle only those that changed."""
    notes_dfs = [df.filter("note IS NOT NULL") for df in snapshots(spark, folder)]
    mismatched_dfs = filter_to_differing_keys(*notes_dfs, KEY, ["note"])
    return variants.one_to_one_diff(*mismatched_dfs, KEY, ["note"])


def diff_with_tolerance(spark: SparkSession, folder: str) -> DataFrame:
    """Diff with tolerances: 0.01 on amount, 1e-9 relative on fx_rate, 2 seconds on updated_at."""
    return variants.tolerant_diff(*snapshots(spark, folder), KEY, _NOISE)


def diff_normalized_text(spark: SparkSession, folder: str) -> DataFrame:
    """Diff title and status after normalizing case, whitespace and Unicode form."""
    return variants.normalized_diff(*snapshots(spark, folder), KEY, ["title", "status"])


def diff_long_text(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words kept, removed and added in each edited note."""
    return variants.word_diff(*snapshots(spark, folder), KEY, "note")
