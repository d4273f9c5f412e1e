"""Attribute differences to change log entries and detect unversioned changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tieout.functions.columns import (
    any_of,
    columns,
    concat_matching_names,
    all_not_null,
)
from tieout.operators.change_log import CHANGE_ORDER, nullify_deleted_values
from tieout.operators.diff import list_differences
from tieout.operators.ordering import with_previous
from tieout.operators.pairing import (
    NEW_ROW,
    OLD_ROW,
    cells_of,
    pack_values,
    pair_latest_rows,
    union_all,
    unpack_struct,
    any_cell_filter,
)
from tieout.sources.scratch import stage
from tieout.validation import check_columns


def trace_differences(
    old: DataFrame,
    changes: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    recency: Sequence[str],
) -> DataFrame:
    """Diff the latest rows per key and attribute each differing cell to a change log entry.

    ``edits`` counts the changes that modified the cell, and ``change_id`` and ``changed_at``
    identify the last one. ``origin`` is ``logged`` if that change set the cell to its new value,
    ``contradicted`` if it set a different value, and ``unlogged`` if there is no such change.
    """
    check_columns(keys, values, old.columns, changes.columns, new.columns)
    diff_filter = any_cell_filter(values, lambda cell: cell.differs)
    pairs = stage(
        diff_filter(pair_latest_rows(old, new, keys, values, recency)), "pairs"
    )

    state_cols = [*CHANGE_ORDER, *values]
    change_log = nullify_deleted_values(changes.filter(all_not_null(keys)), values)
    # The old row has a null timestamp, so it sorts before all changes.
    states = union_all(
        [
            pairs.select(*columns(keys), *unpack_struct(OLD_ROW, values)),
            change_log.select(*columns([*keys, *state_cols])).distinct(),
        ]
    )
    states = stage(pack_values(states, keys, state_cols, NEW_ROW), "states")
    transitions = (
        with_previous(states, keys, NEW_ROW, OLD_ROW)
        .select("*", *unpack_struct(NEW_ROW, CHANGE_ORDER))
        .filter("change_id IS NOT NULL")
    )
    last_edit = F.max(struct(*CHANGE_ORDER, "new_value"))
    edits = (
        list_differences(transitions, [*keys, *CHANGE_ORDER], values)
        .groupBy(*columns(keys), "column_name")
        .agg(count("*").alias("edits"), last_edit.alias("_last"))
    )

    origin = (
        when(col("_last").isNull(), "unlogged")
        .when(col("_last.new_value").eqNullSafe(col("new_value")), "logged")
        .otherwise("contradicted")
    )
    report = list_differences(pairs, keys, values)
    return report.join(edits, [*keys, "column_name"], "left").select(
        *columns(report.columns),
        origin.alias("origin"),
        coalesce("edits", lit(0)).alias("edits"),
        "_last.change_id",
        "_last.changed_at",
    )


def find_unversioned_changes(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Find matched keys whose latest row changed although one of ``version_cols`` did not increase.

    Version columns hold values such as a last-modified timestamp or revision number. An incremental
    load that uses one of a row's ``stale_stamps`` as its watermark would miss the change.
    """
    check_columns(keys, [*version_cols, *values], old.columns, new.columns)
    pairs = pair_latest_rows(old, new, keys, values, version_cols).filter(
        all_not_null([OLD_ROW, NEW_ROW])
    )
    diff_flags = {cell.name: cell.differs for cell in cells_of(pairs, values)}
    stale_flags = {
        c.name: c.new.isNull() | (c.new <= c.old) for c in cells_of(pairs, version_cols)
    }
    return pairs.filter(
        any_of(diff_flags.values()) & any_of(stale_flags.values())
    ).select(
        *columns(keys),
        concat_matching_names(diff_flags).alias("differing_columns"),
        concat_matching_names(stale_flags).alias("stale_stamps"),
    )
