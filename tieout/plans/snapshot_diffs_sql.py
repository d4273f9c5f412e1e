"""DuckDB SQL queries that compute the expected results of :mod:`.snapshot_diffs`."""

from collections.abc import Sequence

from tieout.plans.common_sql import (
    BOTH_SNAPSHOTS,
    KEY_LIST,
    KEY_TEXT,
    LATEST_PAIRS,
    LINE_LIST,
    SIDE_COUNTS,
    WHOLE_ROW_TYPE,
    cells,
    differences,
    each,
    keyed_report,
    pairs,
    report_order,
)
from tieout.plans.dataset import DOCUMENT, KEY, VALUES

TABLE_CELL_DIFF = keyed_report(differences(pairs()))

ORDERED_CELL_REPORT = f"""
    SELECT row_number() OVER (ORDER BY {report_order()}) AS position,
           type, {KEY_TEXT} AS key, column_name, old_value, new_value
    FROM {differences(pairs())}
"""

DIFF_PREVIEW = f"""
    SELECT * REPLACE (position::INTEGER AS position) FROM ({ORDERED_CELL_REPORT})
    WHERE position <= 20
"""

DIFF_WHOLE_ROW = keyed_report(f"""(
    SELECT *, {WHOLE_ROW_TYPE} AS type FROM {cells(pairs(join="INNER"))} WHERE type IS NOT NULL)
""")

DIFF_NULL_SAFE_KEYS = keyed_report(differences(pairs(equals="IS NOT DISTINCT FROM")))

DIFF_NULL_SAFE_VALUES = keyed_report(f"""(
    SELECT *, CASE WHEN NOT in_old THEN 'New' WHEN NOT in_new THEN 'Missed'
                   WHEN old_value IS DISTINCT FROM new_value THEN 'Changed' END AS type
    FROM {cells(pairs())} WHERE type IS NOT NULL)
""")

_DRIFTED_COLUMNS = ["revision", "discount", "cost_center"]
DIFF_DRIFTED_TYPES = f"""
    {keyed_report(differences(pairs(values=_DRIFTED_COLUMNS), _DRIFTED_COLUMNS))}
    WHERE column_name <> 'discount' OR discount_old IS DISTINCT FROM discount_new
"""

_FORM_FIELDS = [f"f{number:03d}" for number in range(1, 121)]
_FORMS = [f"(FROM form_snapshots WHERE side = '{side}')" for side in ("old", "new")]
DIFF_MANY_COLUMNS = keyed_report(
    differences(pairs(*_FORMS, _FORM_FIELDS, ["form_id"]), _FORM_FIELDS), "form_id"
)

_TOTAL_COLUMNS = ["line_count", "total_quantity", "total_amount"]
_VIEWS = [
    f"""(SELECT account_id, doc_ref, count(*) AS line_count,
                sum(quantity) AS total_quantity, sum(amount) AS total_amount
         FROM snapshot_{side} WHERE account_id IS NOT NULL AND doc_ref IS NOT NULL GROUP BY ALL)"""
    for side in ("old", "new")
]
SQL_VIEW_DIFF = keyed_report(
    differences(
        pairs(*_VIEWS, _TOTAL_COLUMNS, DOCUMENT), _TOTAL_COLUMNS, "DECIMAL(38, 2)"
    ),
    "account_id, doc_ref",
)

UNPIVOT_CELLS = each(
    f"""SELECT {KEY_LIST}, {KEY_TEXT} AS key, '@' AS column_name, @::VARCHAR AS cell_value
        FROM snapshot_new""",
    separator=" UNION ALL ",
)

OUTER_MERGE = f"""
    SELECT {KEY_LIST},
           CASE WHEN NOT in_old THEN 'new_only' WHEN NOT in_new THEN 'old_only' ELSE 'both' END
               AS presence,
           {each("@_old, @_new")}
    FROM {pairs()}
"""

_WIDE_CELL = """@_old, @_new, CASE WHEN @_old IS NOT DISTINCT FROM @_new THEN NULL
    WHEN @_old IS NULL THEN 'New' WHEN @_new IS NULL THEN 'Missed' ELSE 'Changed' END AS @_type"""
DIFF_WIDE = f"""
    SELECT {KEY_LIST}, {each(_WIDE_CELL)} FROM {pairs()}
    WHERE coalesce({each("@_type")}) IS NOT NULL
"""

NEW_ROWS = (
    f"SELECT {LINE_LIST} FROM snapshot_new ANTI JOIN snapshot_old USING ({KEY_LIST})"
)

MISSED_ROWS = (
    f"SELECT {LINE_LIST} FROM snapshot_old ANTI JOIN snapshot_new USING ({KEY_LIST})"
)

CHANGED_ROWS = f"""
    SELECT {KEY_LIST},
           concat_ws(',', {each("CASE WHEN @_old <> @_new THEN '@' END")}) AS changed_columns,
           {each("@_old, @_new")}
    FROM {pairs(join="INNER")} WHERE changed_columns <> ''
"""

DIFF_UNKEYED_ROWS = f"""
    SELECT *, CASE WHEN new_rows > old_rows THEN 'New' ELSE 'Missed' END AS type
    FROM (SELECT {LINE_LIST}, {SIDE_COUNTS} FROM {BOTH_SNAPSHOTS} GROUP BY ALL)
    WHERE old_rows <> new_rows
"""

DIFF_LATEST_PER_KEY = keyed_report(differences(LATEST_PAIRS))


def _build_one_to_one_diff(
    value_columns: Sequence[str], predicate: str = "true"
) -> str:
    select_template = f"SELECT {KEY_LIST}, {each('@', value_columns)} FROM snapshot_%s WHERE {predicate}"
    unmatched_queries = [
        f"""(SELECT *, row_number() OVER (
                 PARTITION BY {KEY_LIST} ORDER BY {each("@ NULLS LAST", value_columns)}) AS occurrence
             FROM ({select_template % side} EXCEPT ALL {select_template % other_side}))"""
        for side, other_side in (("old", "new"), ("new", "old"))
    ]
    join_query = pairs(
        *unmatched_queries,
        value_columns,
        [*KEY, "occurrence"],
        equals="IS NOT DISTINCT FROM",
    )
    return keyed_report(
        differences(join_query, value_columns), f"{KEY_LIST}, occurrence"
    )


DIFF_REPEATS_ONE_TO_ONE = _build_one_to_one_diff(VALUES)

DIFF_BY_CHECKSUMS = _build_one_to_one_diff(["note"], "note IS NOT NULL")

_MEASURES = [
    f"""(SELECT {KEY_LIST}, amount, CASE WHEN NOT isnan(fx_rate) THEN fx_rate END AS rate,
                epoch_us(updated_at) AS micros
         FROM snapshot_{side})"""
    for side in ("old", "new")
]
DIFF_WITH_TOLERANCE = f"""
    WITH joined AS {pairs(*_MEASURES, ["amount", "rate", "micros"], join="INNER")},
    cells AS (
        SELECT {KEY_LIST}, 'amount' AS column_name,
               amount_old IS NULL AS no_old, amount_new IS NULL AS no_new,
               abs(amount_new::DECIMAL(20, 2) - amount_old) > 0.01 AS beyond,
               (amount_new::DECIMAL(20, 2) - amount_old)::DOUBLE AS gap
        FROM joined
        UNION ALL
        SELECT {KEY_LIST}, 'fx_rate', rate_old IS NULL, rate_new IS NULL,
               CASE WHEN isinf(rate_old) OR isinf(rate_new) THEN rate_old <> rate_new
                    ELSE abs(rate_new - rate_old) > 1e-9 * greatest(abs(rate_old), abs(rate_new))
               END,
               CASE WHEN isfinite(rate_old) AND isfinite(rate_new) THEN rate_new - rate_old END
        FROM joined
        UNION ALL
        SELECT {KEY_LIST}, 'updated_at', micros_old IS NULL, micros_new IS NULL,
               abs(micros_new - micros_old) > 2000000, (micros_new - micros_old) / 1e6
        FROM joined)
    SELECT {KEY_LIST}, column_name,
           CASE WHEN no_old THEN 'New' WHEN no_new THEN 'Missed' ELSE 'Changed' END AS type, gap
    FROM cells WHERE no_old <> no_new OR beyond
"""

_NORMALIZE_TEXT = r"nullif(lower(trim(regexp_replace(nfc_normalize(@), '[ \t\r\n]+', ' ', 'g'), ' ')), '')"
_NORMALIZED_SNAPSHOTS = [
    f"""(SELECT account_id, line_no, title AS raw_title, status AS raw_status,
                {each(_NORMALIZE_TEXT + " AS @", ["doc_ref", "title", "status"])}
         FROM snapshot_{side})""" for side in ("old", "new")
]
_NORMALIZED_PAIRS = pairs(
    *_NORMALIZED_SNAPSHOTS, ["title", "status", "raw_title", "raw_status"]
)
DIFF_NORMALIZED_TEXT = f"""
    SELECT {KEY_LIST}, column_name,
           if(column_name = 'title', raw_title_old, raw_status_old) AS old_value,
           if(column_name = 'title', raw_title_new, raw_status_new) AS new_value, type
    FROM {differences(_NORMALIZED_PAIRS, ["title", "status"])}
"""
