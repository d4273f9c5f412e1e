"""Compare two tables by key and report the differences, one row per cell."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    asc_nulls_first,
    explode,
    least,
    lit,
    row_number,
)

from tieout.functions.cells import CHANGE_TYPES, Cell
from tieout.functions.columns import column, columns, key_text
from tieout.operators.crowds import (
    CELL_KEY,
    Crowd,
    join_value_counts,
    pair_and_split_hot_keys,
)
from tieout.operators.hot_keys import HotKeys
from tieout.operators.joins import RowFilter
from tieout.operators.ordering import top_n_per_group, in_order, with_position
from tieout.operators.pairing import cells_of, pair_rows
from tieout.operators.rules import ENTRY, RULES, by_cell
from tieout.sources.scratch import stage
from tieout.validation import check_columns

ENTRY_COLUMNS = ("column_name", "old_value", "new_value", "type")
PREVIEW_ROWS = 20

# Column order for the layouts that format the key as a single string.
_TEXT_LAYOUTS = {
    "type_first": ("type", "key", "column_name", "old_value", "new_value"),
    "key_first": ("key", "type", "column_name", "old_value", "new_value"),
}
LAYOUTS = ("columns", *_TEXT_LAYOUTS)


def diff(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    *,
    rule: str = "cell",
    layout: str = "columns",
    null_safe_keys: bool = False,
    value_type: str = "string",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Compare the ``values`` of rows with equal ``keys`` and list the differences.

    Duplicate keys produce every combination of old and new rows, and unmatched rows are compared
    against nulls. Values are compared in their native types and cast only for output.

    Args:
        rule: which cells are reported and how they are labelled; a key of ``rules.RULES``.
        layout: ``columns`` keeps the key columns; ``type_first`` and ``key_first`` format the key
            as a single string.
        null_safe_keys: whether null key fields match each other. By default they never match.
        value_type: the Spark type of ``old_value`` and ``new_value``, or ``native`` to keep the
            type that all value columns share.
        hot_keys: by default the key columns are eagerly sampled for skew; pass
            ``NO_HOT_KEYS`` for a fully lazy plan.
    """
    diffs = _lines(old, new, keys, values, rule, null_safe_keys, value_type, hot_keys)
    return diffs.select(*report_columns(keys, layout))


def ordered_diff(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    *,
    rule: str = "cell",
    layout: str = "type_first",
    null_safe_keys: bool = False,
    hot_keys: HotKeys | None = None,
    key_order: Sequence[Column] | None = None,
) -> DataFrame:
    """Return :func:`diff` in report order, with a 1-based ``position`` column.

    Rows are sorted by type (New, Missed, Changed), key, value column as listed, old value and new
    value, with nulls last. If given, ``key_order`` replaces the key columns in the sort order.
    """
    diffs = _lines(old, new, keys, values, rule, null_safe_keys, hot_keys=hot_keys)
    output_cols = report_columns(keys, layout)
    sort_cols = _report_order(key_order or columns(keys), values)
    return with_position(diffs, sort_cols, "_position").select(
        F.col("_position").alias("position"), *output_cols
    )


def sorted_diff(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    *,
    rule: str,
    layout: str,
    null_safe_keys: bool,
    key_order: Sequence[Column],
) -> DataFrame:
    """Return :func:`ordered_diff` without ``position``, for sinks that preserve row order."""
    diffs = _lines(old, new, keys, values, rule, null_safe_keys)
    return in_order(diffs, _report_order(key_order, values)).select(
        *report_columns(keys, layout)
    )


def preview_diff(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    size: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return the first ``size`` rows of the ordered cell diff without sorting the whole report."""
    pairs, skewed = pair_and_split_hot_keys(old, new, keys, values, "full")
    diffs = differing_cells(values)(pairs).select(*columns(keys), ENTRY)
    if skewed:
        diffs = diffs.union(_first_hot_key_diffs(skewed, values, size))
    sort_cols = [col.asc_nulls_last() for col in _report_order(columns(keys), values)]
    top_rows = diffs.orderBy(*sort_cols).limit(size)
    # The unpartitioned window is safe because it runs after the limit.
    position = row_number().over(Window.orderBy(*sort_cols))
    return top_rows.select(
        position.alias("position"), *report_columns(keys, "type_first")
    )


def diff_views(
    spark: SparkSession,
    old: str,
    new: str,
    keys: Sequence[str],
    values: Sequence[str],
    *,
    tables: dict[str, DataFrame] | None = None,
    **options,
) -> DataFrame:
    """Run :func:`diff` on two views, catalog tables or SQL queries without modifying the catalog.

    A query can refer to the DataFrames in ``tables`` as ``{name}``.
    """

    def resolve(source: str) -> DataFrame:
        unquoted = "".join(source.split("`")[::2])
        if len(unquoted.split()) <= 1:
            return spark.table(source.strip())
        return spark.sql(source, **(tables or {}))

    return diff(resolve(old), resolve(new), keys, values, **options)


def differing_cells(values: Sequence[str]) -> RowFilter:
    """Return a row filter that emits one row per differing cell, for :func:`report_columns`."""
    return lambda pairs: by_cell(pairs, cells_of(pairs, values))


def list_differences(
    pairs: DataFrame,
    leading_cols: Sequence[str],
    values: Sequence[str],
    layout: str = "columns",
) -> DataFrame:
    """Return the differing cells of already paired rows, preceded by ``leading_cols``."""
    return differing_cells(values)(pairs).select(*report_columns(leading_cols, layout))


def unpivot_cells(
    df: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Unpivot to the long report format: one row per input row and value column, cast to string."""
    check_columns(keys, values, df.columns)
    string_cols = [column(name).cast("string").alias(name) for name in values]
    id_cols = [*columns(keys), key_text(keys).alias("key")]
    return df.unpivot(id_cols, string_cols, "column_name", "cell_value")


def report_columns(keys: Sequence[str], layout: str = "columns") -> list[Column]:
    """Return the columns to select from a rule's output for the given report layout."""
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")
    fields = {name: F.col(ENTRY)[name].alias(name) for name in ENTRY_COLUMNS}
    if layout in _TEXT_LAYOUTS:
        fields["key"] = key_text(keys).alias("key")
        return [fields[name] for name in _TEXT_LAYOUTS[layout]]
    if conflicts := [name for name in keys if name in fields]:
        raise ValueError(
            f"key columns {conflicts} are named like report columns; rename them"
        )
    return [*columns(keys), *fields.values()]


def _lines(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    rule: str,
    null_safe_keys: bool = False,
    value_type: str = "string",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    if rule not in RULES:
        raise ValueError(f"rule must be one of {tuple(RULES)}, not {rule!r}")
    check_columns(keys, values, old.columns, new.columns)
    output_type = (
        _common_type([old, new], values) if value_type == "native" else value_type
    )
    diffs = pair_rows(
        old,
        new,
        keys,
        values,
        null_safe_keys=null_safe_keys,
        hot_keys=hot_keys,
        sift=lambda pairs: RULES[rule](pairs, cells_of(pairs, values, output_type)),
    )
    return diffs.select(*columns(keys), ENTRY)


def _first_hot_key_diffs(skewed: Crowd, values: Sequence[str], size: int) -> DataFrame:
    """Build candidates for the first ``size`` report rows from each hot key's smallest values."""
    counts = stage(skewed.value_counts(values, by_text=True), "crowd")

    def get_smallest_values(side: str) -> DataFrame:
        # Keep 3 extra: one for null, two for the string forms of a value equal to its only match.
        present = counts.filter(f"{side}_rows > 0")
        return top_n_per_group(
            present, CELL_KEY, [asc_nulls_first(f"{side}_text")], size + 3
        )

    cell = Cell("", *columns(["old_value", "new_value", "old_text", "new_text"]))
    entry = cell.entry(cell.kind).withField("column_name", F.col("column_name"))
    repeated_entries = array_repeat(entry, least("pairs", lit(size)).cast("int"))
    value_pairs = join_value_counts(
        get_smallest_values("old"), get_smallest_values("new")
    )
    return value_pairs.filter(cell.differs).select("key.*", explode(repeated_entries))


def _common_type(dfs: Sequence[DataFrame], values: Sequence[str]) -> str:
    types = {df.schema[name].dataType.simpleString() for df in dfs for name in values}
    if len(types) > 1:
        raise ValueError(
            f"native values need one type, but the columns have {sorted(types)}"
        )
    return types.pop()


def _report_order(key_order: Sequence[Column], values: Sequence[str]) -> list[Column]:
    entry = F.col(ENTRY)

    def rank(field: str, ordering: Sequence[str]) -> Column:
        return array_position(lit(list(ordering)), entry[field])

    return [
        rank("type", CHANGE_TYPES),
        *key_order,
        rank("column_name", values),
        entry["old_value"],
        entry["new_value"],
    ]
