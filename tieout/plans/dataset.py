"""Schemas and readers for business document line tables (quotes, contracts, invoices, orders)."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tieout.operators.multi_source import MultiSourceTable
from tieout.operators.timeline import Snapshots
from tieout.session import map_concurrently
from tieout.sources.csv_files import write_csv_folder
from tieout.sources.scratch import make_scratch_folder
from tieout.sources.tables import read_table

ACCOUNT = "account_id"
DOCUMENT = (ACCOUNT, "doc_ref")
KEY = (*DOCUMENT, "line_no")
VALUES = ("title", "status", "quantity", "amount", "due_date")
LINE = (*KEY, *VALUES)
RECENCY = ("updated_at",)
BASELINE_SOURCE = "ledger"
MULTI_SOURCE_VALUES = ("status", "quantity", "amount")
NIGHTLY_VALUES = ("status", "amount")
PAYMENT_KEY = ("payment_id",)
PAYMENT_VALUES = tuple(
    "amount fee_rate settled booked_at value_date batch_code approved".split()
)

_KEY_SCHEMA = "account_id bigint, doc_ref string, line_no int"
_MULTI_SOURCE_VALUES_SCHEMA = "status string, quantity int, amount decimal(18,2)"
LINE_SCHEMA = (
    f"{_KEY_SCHEMA}, title string, {_MULTI_SOURCE_VALUES_SCHEMA}, due_date date"
)
CHANGE_SCHEMA = f"change_id bigint, op string, {LINE_SCHEMA}, changed_at timestamp, logged_at timestamp"
MULTI_SOURCE_SCHEMA = f"{_KEY_SCHEMA}, source_name string, {_MULTI_SOURCE_VALUES_SCHEMA}, seen_at timestamp"


def snapshots(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the old and new typed snapshots."""
    return _read_both_sides(spark, folder, "snapshot")


def exports(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the old and new exports, with every column as a raw CSV string."""
    return _read_both_sides(spark, folder, "export")


def write_export_csv(export_df: DataFrame, path: str) -> str:
    """Write an export unchanged as CSV with headers, targeting one file per two cores."""
    num_files = max(1, export_df.sparkSession.sparkContext.defaultParallelism // 2)
    write_csv_folder(export_df, path, rows_per_file=export_df.count() // num_files + 1)
    return path


def get_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, or a temporary directory removed when the application ends."""
    return output_dir or make_scratch_folder(spark, "result")


def source_copies(spark: SparkSession, folder: str) -> MultiSourceTable:
    """Read each source system's copy of the same document lines."""
    df = read_table(spark, folder, "source_copies")
    return MultiSourceTable(
        df, KEY, MULTI_SOURCE_VALUES, source="source_name", recency=["seen_at"]
    )


def nights(spark: SparkSession, folder: str) -> Snapshots:
    """Read the full daily snapshots."""
    return Snapshots(read_table(spark, folder, "daily_snapshots"), KEY, NIGHTLY_VALUES)


def _read_both_sides(
    spark: SparkSession, folder: str, prefix: str
) -> tuple[DataFrame, DataFrame]:
    read = partial(read_table, spark, folder)
    old_df, new_df = map_concurrently(spark, read, [f"{prefix}_old", f"{prefix}_new"])
    return old_df, new_df
