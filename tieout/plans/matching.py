"""Record linkage between missing and new records whose keys have changed."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, translate, trim

from tieout.jobs.tiers import MatchTier, reconcile_in_tiers
from tieout.operators import leftovers, matching, renames, splits
from tieout.plans.dataset import (
    ACCOUNT,
    DOCUMENT,
    KEY,
    LINE,
    VALUES,
    get_output_dir,
    snapshots,
)
from tieout.sources.tables import read_table


def rekeyed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Pair missing and new rows that match uniquely on all five value columns."""
    return matching.find_rekeyed_rows(*snapshots(spark, folder), KEY, VALUES)


def moved_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents that moved between accounts, with their old and new totals."""
    return matching.find_moved_groups(
        *snapshots(spark, folder), ACCOUNT, "doc_ref", "amount"
    )


def near_key_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match an account's missing and new documents whose references differ by a typo."""
    return matching.near_key_matches(*snapshots(spark, folder), [ACCOUNT], "doc_ref")


def leftover_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Pair unmatched rows by closest amount within the same account, title and due date."""
    blocking_columns = [ACCOUNT, "title", "due_date"]
    return leftovers.match_unpaired_rows(
        *snapshots(spark, folder), KEY, blocking_columns, "amount"
    )


def diff_across_renames(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cell-level diff after resolving renamed documents to their final references."""
    renames_df = read_table(spark, folder, "ref_renames")
    final_refs_df = renames.resolve_rename_chains(
        renames_df, [ACCOUNT], recency=["renamed_at", "rename_id"]
    )
    return renames.diff_across_renames(
        *snapshots(spark, folder), KEY, VALUES, "doc_ref", final_refs_df
    )


def split_line_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match lines that were split or merged during rebilling, based on their amounts."""
    lines_df = read_table(spark, folder, "rebilled_lines")
    old_df = lines_df.filter("side = 'old'")
    new_df = lines_df.filter("side = 'new'")
    return splits.match_splits(old_df, new_df, DOCUMENT, "line_no", "amount")


def tiered_reconciliation(
    spark: SparkSession, folder: str, *, keep: str | None = None
) -> DataFrame:
    """Report each record once, under the strictest of five tiers it matches, or as unmatched."""
    normalized_ref = translate(trim("doc_ref"), ascii_lowercase, ascii_uppercase)
    tiers = [
        MatchTier("identical", LINE, nulls_agree=True),
        MatchTier("same_key", KEY),
        MatchTier("cleaned_key", [ACCOUNT, normalized_ref, "line_no"]),
        MatchTier("same_reference", ["doc_ref", "line_no"]),
        MatchTier("same_content", [ACCOUNT, "title", "amount", "due_date"]),
    ]
    output_dir = get_output_dir(spark, keep)
    outcomes_df = reconcile_in_tiers(*snapshots(spark, folder), LINE, tiers, output_dir)
    old_columns, new_columns = (
        [col(side)[name].alias(f"{side}_{name}") for name in (*KEY, "amount")]
        for side in ("old", "new")
    )
    return outcomes_df.select(
        "outcome", *old_columns, "old_rows", *new_columns, "new_rows"
    )
