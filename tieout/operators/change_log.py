"""Full-row change logs: key and value columns plus ``change_id``, ``op`` and ``changed_at``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tieout.functions.columns import column, columns, concat_matching_names
from tieout.operators.pairing import (
    NEW_ROW,
    OLD_ROW,
    cells_of,
    max_struct_per_key,
    union_all,
    version_order,
)
from tieout.validation import check_columns

# The order in which a key's changes are applied.
CHANGE_ORDER = ("changed_at", "change_id")


def is_delete(op: Column) -> Column:
    """Return whether a change deletes its key. Any other change is a full-row upsert."""
    return op.eqNullSafe("delete")


def nullify_deleted_values(changes: DataFrame, values: Sequence[str]) -> DataFrame:
    """Set all value columns to null for deletes, regardless of what the log recorded."""
    is_upsert = ~is_delete(col("op"))
    return changes.withColumns({name: when(is_upsert, column(name)) for name in values})


def validate_replay(
    old: DataFrame,
    changes: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    recency: Sequence[str],
) -> DataFrame:
    """Return the keys for which replaying the log on ``old`` does not produce ``new``.

    Keys with nulls are skipped. ``problem`` is missing, unexpected or differs. All three inputs
    are combined in a single aggregation.
    """
    check_columns(keys, values, old.columns, changes.columns, new.columns)
    fields = version_order(recency, values)
    # Treat an old row as a change with a null timestamp, so it sorts before any logged change.
    versions = union_all(
        [
            old.select(*columns([*keys, *fields])),
            changes.select(*columns([*keys, *CHANGE_ORDER, "op", *values])),
        ]
    )
    sides = {
        OLD_ROW: (versions, [*CHANGE_ORDER, "op", *fields]),
        NEW_ROW: (new, fields),
    }
    pairs = max_struct_per_key(keys, sides)
    expected = col(OLD_ROW)
    is_expected = expected.isNotNull() & ~is_delete(expected["op"])
    is_present = col(NEW_ROW).isNotNull()
    differing_cols = when(
        is_expected & is_present,
        concat_matching_names({c.name: c.differs for c in cells_of(pairs, values)}),
    )
    problem = (
        when(is_expected & ~is_present, "missing")
        .when(is_present & ~is_expected, "unexpected")
        .when(differing_cols.isNotNull(), "differs")
    )
    return pairs.select(
        *columns(keys),
        problem.alias("problem"),
        differing_cols.alias("differing_columns"),
        expected["change_id"].alias("last_change_id"),
    ).filter(col("problem").isNotNull())
