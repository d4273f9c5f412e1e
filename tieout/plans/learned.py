"""Models trained on review labels, logged renames and snapshot differences."""

from pyspark.sql import DataFrame, SparkSession

from tieout.learning.change_rules import explain_changes
from tieout.learning.links import DocumentSnapshots, learn_links
from tieout.learning.triage import triage_queue
from tieout.plans.dataset import (
    ACCOUNT,
    KEY,
    RECENCY,
    VALUES,
    get_output_dir,
    snapshots,
)
from tieout.sources.tables import read_table


def learned_difference_triage(
    spark: SparkSession, folder: str, *, keep: str | None = None
) -> DataFrame:
    """Predict each queued difference's defect probability from past review labels."""
    return triage_queue(
        read_table(spark, folder, "review_queue"), get_output_dir(spark, keep)
    )


def learned_document_links(
    spark: SparkSession, folder: str, *, keep: str | None = None
) -> DataFrame:
    """Link missing documents to new ones using a model trained on logged renames."""
    documents = DocumentSnapshots(
        *snapshots(spark, folder), ACCOUNT, "doc_ref", ["line_no", *VALUES]
    )
    renames_df = read_table(spark, folder, "ref_renames")
    return learn_links(documents, renames_df, get_output_dir(spark, keep))


def learned_change_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Infer bulk update rules from the snapshot diff and report the cells they do not explain."""
    feature_columns = [
        ACCOUNT,
        "owner_team",
        "channel",
        "cost_center",
        "print_queue",
        "status",
    ]
    return explain_changes(
        *snapshots(spark, folder), KEY, VALUES, feature_columns, RECENCY
    )
