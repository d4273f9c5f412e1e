"""Row-level comparisons that return one row per record instead of one per cell."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from tieout.functions.cells import MISSED, NEW, Cell
from tieout.functions.columns import columns, concat_matching_names
from tieout.operators.joins import anti_join
from tieout.operators.pairing import (
    NEW_ROW,
    OLD_ROW,
    cells_of,
    count_by_side,
    align_column_types,
    pair_rows,
    any_cell_filter,
)
from tieout.validation import check_columns, check_names


def outer_merge(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    *,
    null_safe_keys: bool = False,
) -> DataFrame:
    """Return the full outer join with ``presence``, ``<column>_old`` and ``<column>_new``."""
    pairs = pair_rows(old, new, keys, values, null_safe_keys=null_safe_keys)
    presence = (
        when(F.col(OLD_ROW).isNull(), "new_only")
        .when(F.col(NEW_ROW).isNull(), "old_only")
        .otherwise("both")
    )
    output_cols = [
        col for cell in cells_of(pairs, values, None) for col in _side_by_side(cell)
    ]
    return pairs.select(*columns(keys), presence.alias("presence"), *output_cols)


def wide_diff(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    *,
    null_safe_keys: bool = False,
) -> DataFrame:
    """Return differing records with ``<column>_old``, ``<column>_new`` and ``<column>_type``."""
    diff_filter = any_cell_filter(values, lambda cell: cell.differs)
    pairs = pair_rows(
        old, new, keys, values, null_safe_keys=null_safe_keys, sift=diff_filter
    )
    output_cols = []
    for cell in cells_of(pairs, values, None):
        output_cols += [
            *_side_by_side(cell),
            when(cell.differs, cell.kind).alias(f"{cell.name}_type"),
        ]
    return pairs.select(*columns(keys), *output_cols)


def new_rows(
    old: DataFrame, new: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return rows of ``new`` whose key is not in ``old``, reading only the keys of ``old``."""
    check_columns(keys, values, old.columns, new.columns)
    old, new = align_column_types(old, new, keys)
    return anti_join(new.select(*columns([*keys, *values])), old, keys)


def missed_rows(
    old: DataFrame, new: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return rows of ``old`` whose key is not in ``new``, reading only the keys of ``new``."""
    return new_rows(new, old, keys, values)


def changed_rows(
    old: DataFrame, new: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return matched rows with unequal non-null values, listing the changed columns."""
    change_filter = any_cell_filter(values, lambda cell: cell.changed)
    pairs = pair_rows(old, new, keys, values, "inner", sift=change_filter)
    cells = cells_of(pairs, values, None)
    return pairs.select(
        *columns(keys),
        concat_matching_names({cell.name: cell.changed for cell in cells}).alias(
            "changed_columns"
        ),
        *[col for cell in cells for col in _side_by_side(cell)],
    )


def unkeyed_diff(old: DataFrame, new: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compare as multisets, returning distinct rows whose count rose (New) or fell (Missed)."""
    check_names(names, old.columns, new.columns)
    count_diff = F.col("new_rows") - F.col("old_rows")
    return (
        count_by_side(old, new, names)
        .filter(count_diff != 0)
        .select("*", when(count_diff > 0, NEW).otherwise(MISSED).alias("type"))
    )


def _side_by_side(cell: Cell) -> list[Column]:
    return [
        cell.old_shown.alias(f"{cell.name}_old"),
        cell.new_shown.alias(f"{cell.name}_new"),
    ]
