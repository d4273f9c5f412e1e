"""Comparison rules that select which cells of a pair are reported and assign their change type.

Each rule takes a pairs DataFrame and its cells, and returns one row per reported cell with the
report entry in the ``_entry`` struct. All rules operate row by row, so each costs only one join.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, struct, when

from tieout.functions.cells import CHANGED, MISSED, NEW, Cell
from tieout.functions.columns import all_of, any_of
from tieout.operators.pairing import NEW_ROW, OLD_ROW

ENTRY = "_entry"
_VERDICT = "_verdict"

Rule = Callable[[DataFrame, Sequence[Cell]], DataFrame]


def by_cell(pairs: DataFrame, cells: Sequence[Cell]) -> DataFrame:
    """Report every differing cell: New if it was null, Missed if it became null, else Changed."""
    differing_pairs = pairs.filter(any_of(cell.differs for cell in cells))
    return _explode_entries(
        differing_pairs, (when(cell.differs, cell.entry(cell.kind)) for cell in cells)
    )


def by_row_nulls(pairs: DataFrame, cells: Sequence[Cell]) -> DataFrame:
    """Report whole rows that are all null on only the old side (New) or the new side (Missed).

    Changed cells are reported only for rows with no nulls on either side.
    """
    old_all_null, new_all_null = _all_null_flags(cells)
    has_no_nulls = all_of(cell.changed.isNotNull() for cell in cells)
    change_type = (
        when(old_all_null & ~new_all_null, NEW)
        .when(new_all_null & ~old_all_null, MISSED)
        .when(has_no_nulls & any_of(cell.changed for cell in cells), CHANGED)
    )
    return _explode_changed_cells(
        _classify_pairs(pairs, change_type), cells, lambda cell: cell.changed
    )


def by_key_presence(pairs: DataFrame, cells: Sequence[Cell]) -> DataFrame:
    """Report whole unmatched rows (New, Missed), and matched cells with unequal non-null values."""
    classified = _classify_by_presence(pairs, any_of(cell.changed for cell in cells))
    return _explode_changed_cells(classified, cells, lambda cell: cell.changed)


def by_key_presence_null_safe(pairs: DataFrame, cells: Sequence[Cell]) -> DataFrame:
    """Like :func:`by_key_presence`, but a matched cell changing to or from null is also Changed."""
    classified = _classify_by_presence(pairs, any_of(cell.differs for cell in cells))
    return _explode_changed_cells(classified, cells, lambda cell: cell.differs)


def by_changed_rows(pairs: DataFrame, cells: Sequence[Cell]) -> DataFrame:
    """Like :func:`by_key_presence`, but report all cells of a Changed pair."""
    return _explode_all_cells(
        _classify_by_presence(pairs, any_of(cell.changed for cell in cells)), cells
    )


def all_cells(pairs: DataFrame, cells: Sequence[Cell]) -> DataFrame:
    """Report all cells: New if no old row, Missed if no new values, else Changed even if equal."""
    _, new_all_null = _all_null_flags(cells)
    change_type = (
        when(col(OLD_ROW).isNull(), NEW).when(new_all_null, MISSED).otherwise(CHANGED)
    )
    return _explode_all_cells(pairs.withColumn(_VERDICT, change_type), cells)


def by_whole_row(pairs: DataFrame, cells: Sequence[Cell]) -> DataFrame:
    """Report matched rows whose cells are all New (from null), Missed (to null) or Changed."""
    return _explode_all_cells(
        _classify_pairs(pairs.filter(_is_paired()), _whole_row_verdict(cells)), cells
    )


def by_three_branches(pairs: DataFrame, cells: Sequence[Cell]) -> DataFrame:
    """Report whole rows, once for each of three overlapping cases that applies.

    Every old row is reported with its whole-row change type, which may be null, and again as Missed
    if it has no new values. Every new row with no old values is reported as New.
    """
    old_all_null, new_all_null = _all_null_flags(cells)
    has_old = col(OLD_ROW).isNotNull()
    has_new = col(NEW_ROW).isNotNull()
    cases = [
        (has_old, when(has_new, _whole_row_verdict(cells))),
        (has_old & new_all_null, lit(MISSED)),
        (has_new & old_all_null, lit(NEW)),
    ]
    case_structs = [
        struct(condition.alias("_applies"), label.alias(_VERDICT))
        for condition, label in cases
    ]
    return _explode_all_cells(
        pairs.select("*", inline(array(*case_structs))).filter("_applies"), cells
    )


RULES: dict[str, Rule] = {
    "cell": by_cell,
    "row_null": by_row_nulls,
    "key_presence": by_key_presence,
    "null_safe_values": by_key_presence_null_safe,
    "changed_rows": by_changed_rows,
    "all_cells": all_cells,
    "whole_row": by_whole_row,
    "three_branch": by_three_branches,
}


def _is_paired() -> Column:
    return col(OLD_ROW).isNotNull() & col(NEW_ROW).isNotNull()


def _all_null_flags(cells: Sequence[Cell]) -> tuple[Column, Column]:
    return all_of(cell.old.isNull() for cell in cells), all_of(
        cell.new.isNull() for cell in cells
    )


def _whole_row_verdict(cells: Sequence[Cell]) -> Column:
    return (
        when(all_of(cell.old.isNull() & cell.new.isNotNull() for cell in cells), NEW)
        .when(
            all_of(cell.old.isNotNull() & cell.new.isNull() for cell in cells), MISSED
        )
        .when(all_of(cell.changed for cell in cells), CHANGED)
    )


def _classify_pairs(pairs: DataFrame, change_type: Column) -> DataFrame:
    return pairs.withColumn(_VERDICT, change_type).filter(col(_VERDICT).isNotNull())


def _classify_by_presence(pairs: DataFrame, is_changed: Column) -> DataFrame:
    unmatched_type = when(col(OLD_ROW).isNull(), NEW).when(
        col(NEW_ROW).isNull(), MISSED
    )
    return _classify_pairs(pairs, unmatched_type.when(is_changed, CHANGED))


def _explode_entries(df: DataFrame, entries: Iterable[Column]) -> DataFrame:
    """Explode to one row per non-null entry, so unreported cells are never formatted."""
    return df.withColumn(ENTRY, explode(array(*entries))).filter(col(ENTRY).isNotNull())


def _explode_all_cells(classified: DataFrame, cells: Sequence[Cell]) -> DataFrame:
    return _explode_entries(classified, (cell.entry(col(_VERDICT)) for cell in cells))


def _explode_changed_cells(
    classified: DataFrame, cells: Sequence[Cell], is_changed: Callable[[Cell], Column]
) -> DataFrame:
    """Explode all cells of New and Missed rows, and Changed-row cells matching ``is_changed``."""
    change_type = col(_VERDICT)
    is_new_or_missed = change_type != CHANGED
    return _explode_entries(
        classified,
        (
            when(is_new_or_missed | is_changed(cell), cell.entry(change_type))
            for cell in cells
        ),
    )
