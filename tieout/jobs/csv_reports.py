"""Compare two CSV files or folders and write the diff report as CSV."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tieout.functions import fields
from tieout.functions.columns import column
from tieout.operators.diff import PREVIEW_ROWS, diff, sorted_diff
from tieout.operators.exports import infer_common_formats, with_nulls
from tieout.session import map_concurrently
from tieout.sources import filesystem
from tieout.sources.csv_files import read_csv, write_csv_file, write_csv_folder
from tieout.validation import check_columns

_log = logging.getLogger(__name__)

DEFAULT_RESULT_PATH = "comparison_results.csv"
_NUMERIC_NORMALIZERS = (fields.DECIMAL_NORMALIZER, fields.NUMBER_NORMALIZER)


@dataclass(frozen=True)
class ReportStyle:
    """Options for reading the inputs, comparing them and writing the report.

    Attributes:
        rule, layout, null_safe_keys: see :func:`tieout.operators.diff.diff`.
        missing_tokens: strings to treat as null, in addition to empty fields.
        inferred: normalizers to try; a column is compared by value if one parses all its values.
        ordered: sort the report rows.
        single_file: write one file rather than a folder of files.
        preview: print the first rows of the report.
    """

    rule: str
    layout: str
    null_safe_keys: bool = False
    missing_tokens: Sequence[str] = ()
    inferred: Sequence[fields.FieldNormalizer] = ()
    ordered: bool = False
    single_file: bool = False
    preview: bool = False


STYLES = {
    "cell": ReportStyle("cell", "type_first", single_file=True),
    "row_null": ReportStyle(
        "row_null",
        "type_first",
        null_safe_keys=True,
        missing_tokens=fields.MISSING_VALUE_TOKENS,
        inferred=[fields.DECIMAL_NORMALIZER],
        ordered=True,
        single_file=True,
    ),
    "typed_cell": ReportStyle("cell", "columns", inferred=[fields.DECIMAL_NORMALIZER]),
    "inferred_cell": ReportStyle(
        "cell",
        "columns",
        inferred=[
            fields.NUMBER_NORMALIZER,
            fields.BOOLEAN_NORMALIZER,
            fields.TIMESTAMP_NORMALIZER,
        ],
    ),
    "key_presence": ReportStyle("key_presence", "type_first", preview=True),
    "all_cells": ReportStyle("all_cells", "key_first", preview=True),
    "changed_rows": ReportStyle("changed_rows", "key_first", preview=True),
    "three_branch": ReportStyle("three_branch", "key_first", preview=True),
}


def compare_csv(
    spark: SparkSession,
    old_path: str,
    new_path: str,
    keys: Sequence[str],
    values: Sequence[str],
    result_path: str = DEFAULT_RESULT_PATH,
    style: str | ReportStyle = "cell",
) -> DataFrame:
    """Diff two CSV inputs with headers, write the report to ``result_path`` and return it.

    Each file is parsed once, columns are resolved by name, and malformed files are rejected.
    ``style`` is a key of ``STYLES`` or a custom :class:`ReportStyle`. Any existing report at
    ``result_path`` is overwritten, including a partially written one.
    """
    if not isinstance(style, ReportStyle):
        if style not in STYLES:
            raise ValueError(f"style must be one of {tuple(STYLES)}, not {style!r}")
        style = STYLES[style]
    filesystem.check_no_path_overlap(spark, result_path, [old_path, new_path])
    check_columns(keys, values)
    read_input = partial(read_csv, spark, names=[*keys, *values])
    old, new = map_concurrently(spark, read_input, [old_path, new_path])

    report = _compare(old, new, keys, values, style)
    if style.single_file:
        report = write_csv_file(
            report, result_path, "position" if style.ordered else None
        )
    else:
        report = write_csv_folder(report, result_path)
    _log.info("wrote the report on %s and %s to %s", old_path, new_path, result_path)
    if style.preview:
        report.show(PREVIEW_ROWS, truncate=False)
    return report


def _compare(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    style: ReportStyle,
) -> DataFrame:
    if style.missing_tokens:
        old, new = (with_nulls(df, style.missing_tokens) for df in (old, new))
    if formats := infer_common_formats(old, new, style.inferred):
        _log.info("comparing %s by value", list(formats))
        normalized_columns = {
            name: fmt.printed(column(name)) for name, fmt in formats.items()
        }
        old, new = (df.withColumns(normalized_columns) for df in (old, new))
    options = {
        "rule": style.rule,
        "layout": style.layout,
        "null_safe_keys": style.null_safe_keys,
    }
    if not style.ordered:
        return diff(old, new, keys, values, **options)
    sort_keys = [
        (
            column(name).cast("decimal(38,18)")
            if formats.get(name) in _NUMERIC_NORMALIZERS
            else column(name)
        )
        for name in keys
    ]
    return sorted_diff(old, new, keys, values, key_order=sort_keys, **options)
