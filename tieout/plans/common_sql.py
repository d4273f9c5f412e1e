"""DuckDB SQL fragments shared by the expected-result queries."""

from collections.abc import Sequence

from tieout.functions.fields import MISSING_VALUE_TOKENS
from tieout.plans.dataset import KEY, LINE, VALUES

NUMBER_PATTERN = r"'-?[0-9]{1,19}(\.[0-9]{1,9})?'"
MISSING_TOKEN_LIST = ", ".join(f"'{token}'" for token in MISSING_VALUE_TOKENS)
KEY_LIST = ", ".join(KEY)
VALUE_LIST = ", ".join(VALUES)
LINE_LIST = ", ".join(LINE)
KEY_TEXT = f"concat_ws(', ', {KEY_LIST})"
COMPLETE_KEY = " AND ".join(f"{name} IS NOT NULL" for name in KEY)
CELL_TYPE = """CASE WHEN old_value IS NULL THEN 'New'
    WHEN new_value IS NULL THEN 'Missed' ELSE 'Changed' END"""


def each(template: str, names: Sequence[str] = VALUES, separator: str = ", ") -> str:
    """Render ``template`` once per name, replacing ``@`` with the name, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def nullify_empty_fields(table: str, names: Sequence[str] = LINE) -> str:
    """Build a subquery that converts an export table's empty strings to nulls."""
    fields = each("nullif(@, '') AS @", names)
    return f"(SELECT {fields} FROM {table})"


def latest(
    table: str,
    recency_cols: Sequence[str] = ("updated_at",),
    values: Sequence[str] = VALUES,
    partition_by: Sequence[str] = KEY,
) -> str:
    """Build a subquery that keeps the latest row per key, excluding keys that contain a null."""
    order = each("@ DESC NULLS LAST", [*recency_cols, *values])
    return f"""(
        SELECT * FROM {table} WHERE {COMPLETE_KEY}
        QUALIFY row_number() OVER (PARTITION BY {each("@", partition_by)} ORDER BY {order}) = 1)"""


def pairs(
    old: str = "snapshot_old",
    new: str = "snapshot_new",
    values: Sequence[str] = VALUES,
    keys: Sequence[str] = KEY,
    join: str = "FULL",
    equals: str = "=",
) -> str:
    """Build a join returning the key, ``in_old``, ``in_new``, ``<value>_old``, ``<value>_new``."""
    return f"""(
        SELECT {each("coalesce(o.@, n.@) AS @", keys)},
               o.present IS NOT NULL AS in_old, n.present IS NOT NULL AS in_new,
               {each("o.@ AS @_old, n.@ AS @_new", values)}
        FROM (SELECT *, true AS present FROM {old}) o
        {join} JOIN (SELECT *, true AS present FROM {new}) n
          ON {each(f"o.@ {equals} n.@", keys, " AND ")})"""


def cells(
    joined: str, values: Sequence[str] = VALUES, cast_type: str = "VARCHAR"
) -> str:
    """Unpivot joined rows by value column, adding ``column_name``, ``old_value``, ``new_value``."""
    names = each("'@'", values)
    return f"""(
        SELECT *, unnest([{names}]) AS column_name,
               unnest([{each(f"@_old::{cast_type}", values)}]) AS old_value,
               unnest([{each(f"@_new::{cast_type}", values)}]) AS new_value
        FROM {joined})"""


def differences(
    joined: str, values: Sequence[str] = VALUES, cast_type: str = "VARCHAR"
) -> str:
    """Build a subquery of the :func:`cells` whose values differ, with their change ``type``."""
    return f"""(
        SELECT *, {CELL_TYPE} AS type FROM {cells(joined, values, cast_type)}
        WHERE old_value IS DISTINCT FROM new_value)"""


def keyed_report(diffs: str, leading_cols: str = KEY_LIST) -> str:
    """Build a report query with the key in separate columns."""
    return (
        f"SELECT {leading_cols}, column_name, old_value, new_value, type FROM {diffs}"
    )


def text_report(diffs: str) -> str:
    """Build a report query with the key concatenated into one string."""
    return f"SELECT type, {KEY_TEXT} AS key, column_name, old_value, new_value FROM {diffs}"


def report_order(key_order: str = each("@ NULLS LAST", KEY)) -> str:
    """Build the ORDER BY list for a sorted report."""
    return f"""list_position(['New', 'Missed', 'Changed'], type), {key_order},
        list_position({list(VALUES)}, column_name), old_value NULLS LAST, new_value NULLS LAST"""


BOTH_SNAPSHOTS = f"""(
    SELECT 'old' AS side, {LINE_LIST}, note, updated_at FROM snapshot_old
    UNION ALL SELECT 'new', {LINE_LIST}, note, updated_at FROM snapshot_new)"""
EXPORT_PAIRS = pairs(
    nullify_empty_fields("export_old"), nullify_empty_fields("export_new")
)
LATEST_PAIRS = pairs(latest("snapshot_old"), latest("snapshot_new"))
SIDE_COUNTS = each("count(*) FILTER (side = '@') AS @_rows", ["old", "new"])
WHOLE_ROW_TYPE = f"""CASE
    WHEN {each("@_old IS NULL AND @_new IS NOT NULL", separator=" AND ")} THEN 'New'
    WHEN {each("@_old IS NOT NULL AND @_new IS NULL", separator=" AND ")} THEN 'Missed'
    WHEN {each("@_old <> @_new", separator=" AND ")} THEN 'Changed' END"""
