"""Reconcile keyed tables on Spark, reporting new, missing and changed values at the cell level."""

from tieout.jobs.csv_reports import STYLES, ReportStyle, compare_csv
from tieout.operators.diff import diff, diff_views, ordered_diff, preview_diff
from tieout.operators.hot_keys import NO_HOT_KEYS
from tieout.operators.rows import (
    changed_rows,
    missed_rows,
    new_rows,
    outer_merge,
    wide_diff,
)
from tieout.operators.summaries import difference_counts, verdict
from tieout.validation import InvalidComparison

__all__ = [
    "NO_HOT_KEYS",
    "STYLES",
    "InvalidComparison",
    "ReportStyle",
    "changed_rows",
    "compare_csv",
    "diff",
    "diff_views",
    "difference_counts",
    "missed_rows",
    "new_rows",
    "ordered_diff",
    "outer_merge",
    "preview_diff",
    "verdict",
    "wide_diff",
]
