"""Match old and new rows by key.

A *pairs* DataFrame has the key columns and two structs, ``_old`` and ``_new``, holding each side's
values in their original types. The struct is null when that side has no row, which distinguishes a
missing row from one whose values are all null.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from tieout.functions.cells import Cell
from tieout.functions.columns import any_of, column, columns, all_not_null
from tieout.functions.values import coerce_for_comparison
from tieout.operators.hot_keys import HotKeys
from tieout.operators.joins import RowFilter, balanced_join
from tieout.validation import check_columns

OLD_ROW, NEW_ROW = "_old", "_new"
IS_OLD = "_is_old"


def align_column_types(
    old: DataFrame, new: DataFrame, names: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Coerce the named columns to a common type wherever the two schemas differ."""

    def align_with(df: DataFrame, other: DataFrame) -> DataFrame:
        types = {
            name: (df.schema[name].dataType, other.schema[name].dataType)
            for name in names
        }
        coerced = {
            name: coerce_for_comparison(column(name), source_type, other_type)
            for name, (source_type, other_type) in types.items()
            if source_type != other_type
        }
        return df.withColumns(coerced) if coerced else df

    return align_with(old, new), align_with(new, old)


def pack_values(
    df: DataFrame, keys: Sequence[str], values: Sequence[str], name: str
) -> DataFrame:
    """Select the key columns and pack the value columns into a struct called ``name``."""
    return df.select(*columns(keys), struct(*columns(values)).alias(name))


def pair_rows(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    how: str = "full",
    *,
    null_safe_keys: bool = False,
    hot_keys: HotKeys | None = None,
    sift: RowFilter | None = None,
) -> DataFrame:
    """Join old and new rows on ``keys``. Duplicate keys produce every combination of their rows.

    ``how`` is the join type. A key containing a null never matches unless ``null_safe_keys`` is
    set. See :func:`.joins.balanced_join` for the other options.
    """
    check_columns(keys, values, old.columns, new.columns)
    old, new = align_column_types(old, new, keys)
    return balanced_join(
        pack_values(old, keys, values, OLD_ROW),
        pack_values(new, keys, values, NEW_ROW),
        keys,
        how,
        null_safe=null_safe_keys,
        hot_keys=hot_keys,
        sift=sift,
    )


def max_struct_per_key(
    keys: Sequence[str], sides: Mapping[str, tuple[DataFrame, Sequence[str]]]
) -> DataFrame:
    """Return one row per fully non-null key, with the maximum struct of each named side's fields.

    Structs compare field by field with nulls lowest. This uses one aggregation rather than a join,
    so the rows of a hot key are partially aggregated before the shuffle.
    """
    packed = [
        pack_values(df.filter(all_not_null(keys)), keys, fields, name)
        for name, (df, fields) in sides.items()
    ]
    max_structs = [F.max(name).alias(name) for name in sides]
    return union_all(packed).groupBy(*columns(keys)).agg(*max_structs)


def version_order(recency: Sequence[str], values: Sequence[str]) -> list[str]:
    """Return the deduplication sort fields: ``recency``, then ``values`` as tie-breakers."""
    return list(dict.fromkeys([*recency, *values]))


def latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    recency: Sequence[str] = (),
) -> DataFrame:
    """Keep the latest row by ``recency`` per fully non-null key, breaking ties by max values."""
    fields = version_order(recency, values)
    check_columns(keys, fields, df.columns)
    latest = max_struct_per_key(keys, {"_row": (df, fields)})
    return latest.select(*columns(keys), *unpack_struct("_row", values))


def pair_latest_rows(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    recency: Sequence[str] = (),
) -> DataFrame:
    """Return one pair per fully non-null key, deduplicating each side as in :func:`latest_rows`."""
    check_columns(keys, values, old.columns, new.columns)
    old, new = align_column_types(old, new, keys)
    fields = version_order(recency, values)
    return max_struct_per_key(keys, {OLD_ROW: (old, fields), NEW_ROW: (new, fields)})


def unpack_struct(struct_col: str, fields: Sequence[str]) -> list[Column]:
    """Return the given struct fields as top-level columns with the same names."""
    return [col(struct_col)[name].alias(name) for name in fields]


def cells_of(
    pairs: DataFrame, values: Sequence[str], display_type: str | None = "string"
) -> list[Cell]:
    """Build one cell per value column, casting display values to ``display_type`` unless None."""
    old_schema = pairs.schema[OLD_ROW].dataType
    new_schema = pairs.schema[NEW_ROW].dataType
    old_row, new_row = col(OLD_ROW), col(NEW_ROW)

    def build_cell(name: str) -> Cell:
        old = old_row[name]
        old_type = old_schema[name].dataType
        new = new_row[name]
        new_type = new_schema[name].dataType
        return Cell(
            name,
            coerce_for_comparison(old, old_type, new_type),
            coerce_for_comparison(new, new_type, old_type),
            (
                old
                if display_type in (None, old_type.simpleString())
                else old.cast(display_type)
            ),
            (
                new
                if display_type in (None, new_type.simpleString())
                else new.cast(display_type)
            ),
        )

    return [build_cell(name) for name in values]


def any_cell_filter(
    values: Sequence[str], predicate: Callable[[Cell], Column]
) -> RowFilter:
    """Return a row filter that keeps pairs where any cell satisfies ``predicate``."""
    return lambda pairs: pairs.filter(
        any_of(map(predicate, cells_of(pairs, values, None)))
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_sides(old: DataFrame, new: DataFrame, names: Sequence[str]) -> DataFrame:
    """Union the named columns of both sides, flagging each row's source with ``_is_old``."""
    old, new = align_column_types(old, new, names)
    return old.select(*columns(names), lit(True).alias(IS_OLD)).union(
        new.select(*columns(names), lit(False))
    )


def side_counts() -> list[Column]:
    """Return the ``old_rows`` and ``new_rows`` count aggregates for a union of both sides."""
    is_old = col(IS_OLD)
    return [count_if(is_old).alias("old_rows"), count_if(~is_old).alias("new_rows")]


def count_by_side(old: DataFrame, new: DataFrame, names: Sequence[str]) -> DataFrame:
    """Group both sides by the named columns and count ``old_rows`` and ``new_rows``."""
    return union_sides(old, new, names).groupBy(*columns(names)).agg(*side_counts())
