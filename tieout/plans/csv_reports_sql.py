"""The expected results of :mod:`.csv_reports`, in DuckDB SQL."""

from tieout.plans.common_sql import (
    EXPORT_PAIRS,
    KEY_TEXT,
    LINE_LIST,
    NUMBER_PATTERN,
    MISSING_TOKEN_LIST,
    WHOLE_ROW_TYPE,
    cells,
    differences,
    each,
    keyed_report,
    pairs,
    report_order,
    text_report,
)
from tieout.plans.dataset import KEY, LINE

_OLD_EMPTY = f"({each('@_old IS NULL', separator=' AND ')})"
_NEW_EMPTY = f"({each('@_new IS NULL', separator=' AND ')})"
_SELECT_KEY_FIRST = f"SELECT {KEY_TEXT} AS key, type, column_name, old_value, new_value"
_UNPAIRED = "WHEN NOT in_old THEN 'New' WHEN NOT in_new THEN 'Missed'"
_FORMATTED_SIDES = (
    "(FROM printed WHERE side = 'old')",
    "(FROM printed WHERE side = 'new')",
)


def _with_inferred_numbers(null_tokens: str) -> str:
    normalized_number = "rtrim(rtrim(@::DECIMAL(28, 9)::VARCHAR, '0'), '.')"
    return f"""
        WITH fields AS (
            SELECT side, {each(f"CASE WHEN @ NOT IN ({null_tokens}) THEN @ END AS @", LINE)}
            FROM (SELECT 'old' AS side, {LINE_LIST} FROM export_old
                  UNION ALL SELECT 'new', {LINE_LIST} FROM export_new)),
        kinds AS (
            SELECT {each(f"bool_and(regexp_full_match(@, {NUMBER_PATTERN})) AS @_numeric", LINE)}
            FROM fields),
        printed AS (
            SELECT side, {each(f"CASE WHEN @_numeric THEN {normalized_number} ELSE @ END AS @", LINE)}
            FROM fields, kinds)
    """


CSV_CELL_REPORT = text_report(differences(EXPORT_PAIRS))

_KEY_ORDER = each(
    "CASE WHEN @_numeric THEN @::DECIMAL(28, 9) END NULLS LAST, @ NULLS LAST", KEY
)
CSV_ROW_NULL_REPORT = f"""
    {_with_inferred_numbers("'', " + MISSING_TOKEN_LIST)}
    SELECT row_number() OVER (ORDER BY {report_order(_KEY_ORDER)}) AS position,
           type, {KEY_TEXT} AS key, column_name, old_value, new_value
    FROM kinds, (
        SELECT *, CASE
            WHEN {_OLD_EMPTY} AND NOT {_NEW_EMPTY} THEN 'New'
            WHEN {_NEW_EMPTY} AND NOT {_OLD_EMPTY} THEN 'Missed'
            WHEN {each("@_old IS NOT NULL AND @_new IS NOT NULL", separator=" AND ")}
                 AND old_value <> new_value THEN 'Changed' END AS type
        FROM {cells(pairs(*_FORMATTED_SIDES, equals="IS NOT DISTINCT FROM"))})
    WHERE type IS NOT NULL
"""

CSV_TYPED_CELL_REPORT = _with_inferred_numbers("''") + keyed_report(
    differences(pairs(*_FORMATTED_SIDES))
)

CSV_KEY_PRESENCE_REPORT = text_report(f"""(
    SELECT *, CASE {_UNPAIRED} WHEN old_value <> new_value THEN 'Changed' END AS type
    FROM {cells(EXPORT_PAIRS)} WHERE type IS NOT NULL)
""")

CSV_ALL_CELLS_REPORT = f"""
    {_SELECT_KEY_FIRST} FROM (
        SELECT *, CASE WHEN NOT in_old THEN 'New'
                       WHEN {_NEW_EMPTY} THEN 'Missed' ELSE 'Changed' END AS type
        FROM {cells(EXPORT_PAIRS)})
"""

CSV_CHANGED_ROWS_REPORT = f"""
    {_SELECT_KEY_FIRST} FROM (
        SELECT *, CASE {_UNPAIRED}
                       WHEN {each("@_old <> @_new", separator=" OR ")} THEN 'Changed' END AS type
        FROM {cells(EXPORT_PAIRS)})
    WHERE type IS NOT NULL
"""

CSV_THREE_BRANCH_REPORT = f"""
    WITH cells AS {cells(EXPORT_PAIRS)}
    {_SELECT_KEY_FIRST} FROM (
        SELECT *, CASE WHEN in_new THEN {WHOLE_ROW_TYPE} END AS type FROM cells WHERE in_old
        UNION ALL SELECT *, 'Missed' FROM cells WHERE in_old AND {_NEW_EMPTY}
        UNION ALL SELECT *, 'New' FROM cells WHERE in_new AND {_OLD_EMPTY})
"""

_SHARED_COLUMNS = [*LINE, "note"]
_FIELDS = each("'@': nullif(@, '')", _SHARED_COLUMNS)
CONFIGURED_COMPARE_RUNS = f"""
    WITH specs AS (
        SELECT *, key_columns || value_columns AS names, CASE
            WHEN coalesce(len(key_columns), 0) = 0 THEN 'no_keys'
            WHEN coalesce(len(value_columns), 0) = 0 THEN 'no_values'
            WHEN len([n FOR n IN names IF n IN {_SHARED_COLUMNS}]) < len(names) THEN 'unknown_column'
            WHEN list_unique(names) < len(names) THEN 'repeated_column' END AS problem
        FROM compare_specs),
    records AS (
        SELECT spec_id, side, [fields[n] FOR n IN value_columns] AS cells,
               [fields[n] FOR n IN key_columns] AS key
        FROM specs, (SELECT 'old' AS side, MAP {{{_FIELDS}}} AS fields FROM export_old
                     UNION ALL SELECT 'new', MAP {{{_FIELDS}}} FROM export_new)
        WHERE problem IS NULL),
    matchable AS (
        SELECT * REPLACE (CASE WHEN list_count(key) = len(key) THEN key END AS key) FROM records),
    compared AS (
        SELECT spec_id, unnest(o.cells) AS old_value, unnest(n.cells) AS new_value
        FROM (FROM matchable WHERE side = 'old') o
        FULL JOIN (FROM matchable WHERE side = 'new') n USING (spec_id, key))
    SELECT spec_id, problem,
        CASE WHEN problem IS NULL THEN count(new_value) FILTER (old_value IS NULL) END AS new_cells,
        CASE WHEN problem IS NULL THEN count(old_value) FILTER (new_value IS NULL) END
            AS missed_cells,
        CASE WHEN problem IS NULL THEN count(*) FILTER (old_value <> new_value) END AS changed_cells
    FROM specs LEFT JOIN compared USING (spec_id)
    GROUP BY spec_id, problem
"""
