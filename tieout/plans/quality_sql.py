"""DuckDB SQL queries that compute the expected results of :mod:`.quality`."""

from itertools import combinations

from tieout.plans.common_sql import (
    BOTH_SNAPSHOTS,
    COMPLETE_KEY,
    KEY_LIST,
    KEY_TEXT,
    SIDE_COUNTS,
    VALUE_LIST,
    each,
)
from tieout.plans.dataset import KEY

DUPLICATE_KEYS = f"""
    SELECT {KEY_LIST}, {SIDE_COUNTS},
           count(DISTINCT ({VALUE_LIST})) FILTER (side = 'old') AS old_versions,
           count(DISTINCT ({VALUE_LIST})) FILTER (side = 'new') AS new_versions,
           old_rows * new_rows AS pairs
    FROM {BOTH_SNAPSHOTS} WHERE {COMPLETE_KEY}
    GROUP BY {KEY_LIST} HAVING old_rows > 1 OR new_rows > 1
"""

NULL_KEYS = f"""
    SELECT side, {KEY_LIST},
           concat_ws(',', {each("CASE WHEN @ IS NULL THEN '@' END", KEY)}) AS null_columns,
           count(*) AS row_count,
           (sum(count(*)) OVER (PARTITION BY {KEY_LIST}) - count(*))::BIGINT AS other_side_rows
    FROM {BOTH_SNAPSHOTS} WHERE NOT ({COMPLETE_KEY}) GROUP BY side, {KEY_LIST}
"""

KEY_TEXT_COLLISIONS = f"""
    SELECT *, count(*) OVER (PARTITION BY key_text) AS keys_sharing
    FROM (SELECT DISTINCT {KEY_LIST}, {KEY_TEXT} AS key_text FROM {BOTH_SNAPSHOTS})
    QUALIFY keys_sharing > 1
"""

CANDIDATE_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{side}' AS side, '{",".join(key_columns)}' AS key_columns,
           coalesce(sum(size) FILTER (NOT complete), 0)::BIGINT AS null_rows,
           count(*) FILTER (complete) AS distinct_keys,
           coalesce(sum(size) FILTER (complete AND size > 1), 0)::BIGINT AS repeated_rows,
           coalesce(max(size) FILTER (complete), 0) AS largest_group
    FROM (SELECT count(*) AS size, {each("@ IS NOT NULL", key_columns, " AND ")} AS complete
          FROM snapshot_{side} GROUP BY {each("@", key_columns)})
    """
    for side in ("old", "new")
    for num_columns in range(1, 5)
    for key_columns in combinations([*KEY, "updated_at"], num_columns)
)

_PROFILES = [f"""(
    SELECT column_name,
           CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
               WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(column_type) END AS kind,
           (SELECT count(*) FROM snapshot_{side}) - count(cell) AS null_cells,
           count(DISTINCT if(column_type = 'DOUBLE' AND cell = '-0.0', '0.0', cell)) AS different
    FROM (DESCRIBE snapshot_{side})
    LEFT JOIN (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM snapshot_{side}) ON COLUMNS(*)
               INTO NAME column_name VALUE cell) USING (column_name)
    GROUP BY column_name, column_type)""" for side in ("old", "new")]
COLUMN_PROFILE_DIFF = f"""
    SELECT column_name, o.kind AS old_type, n.kind AS new_type,
           CASE WHEN o.kind IS NULL THEN 'added' WHEN n.kind IS NULL THEN 'dropped'
                WHEN o.kind <> n.kind THEN 'retyped' ELSE 'same' END AS schema_change,
           o.null_cells AS old_nulls, n.null_cells AS new_nulls,
           o.different AS old_distinct, n.different AS new_distinct
    FROM {_PROFILES[0]} o FULL JOIN {_PROFILES[1]} n USING (column_name)
"""

RENAMED_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT '{dropped}' AS old_column, '{added}' AS new_column,
           count({dropped} = {added}) AS compared,
           count(*) FILTER ({dropped} = {added}) AS agreeing,
           agreeing / nullif(compared, 0) AS agreement,
           coalesce(agreement >= 0.9, false) AS likely_rename
    FROM snapshot_old JOIN snapshot_new USING ({KEY_LIST})
    """
    for dropped in ("owner_team", "print_queue")
    for added in ("channel", "team_name")
)


def _build_drift_query(distance_expr: str, frequency_template: str) -> str:
    return f"""
        SELECT '@' AS column_name, coalesce(sum(old_rows), 0)::BIGINT AS old_values,
               coalesce(sum(new_rows), 0)::BIGINT AS new_values, {distance_expr} AS distance
        FROM (SELECT *, abs({frequency_template % "old_rows"} / nullif(sum(old_rows) OVER (), 0)
                            - {frequency_template % "new_rows"} / nullif(sum(new_rows) OVER (), 0)) AS gap
              FROM (SELECT @, {SIDE_COUNTS} FROM {BOTH_SNAPSHOTS} WHERE @ IS NOT NULL GROUP BY @))
    """


DISTRIBUTION_DRIFT = " UNION ALL ".join(
    each(template, columns, " UNION ALL ")
    for template, columns in (
        (_build_drift_query("sum(gap) / 2", "%s"), ["title", "status"]),
        (
            _build_drift_query("max(gap)", "sum(%s) OVER (ORDER BY @)"),
            ["quantity", "amount", "due_date"],
        ),
    )
)

_INTEGRITY_VIOLATIONS = [f"""(SELECT account_id, doc_ref,
                unnest(['line_gap', 'repeated_line', 'no_amount', 'mixed_status']) AS rule,
                unnest([greatest(max(line_no), 0) - count(DISTINCT line_no) FILTER (line_no > 0),
                        count(line_no) - count(DISTINCT line_no),
                        count(*) - count(amount),
                        greatest(count(DISTINCT status) - 1, 0)]) AS {side}_faults
         FROM snapshot_{side} WHERE account_id IS NOT NULL AND doc_ref IS NOT NULL
         GROUP BY account_id, doc_ref)""" for side in ("old", "new")]
INTEGRITY_REGRESSIONS = f"""
    SELECT *, CASE WHEN old_faults IS NULL THEN 'new_document'
        WHEN new_faults IS NULL THEN 'missed_document' WHEN old_faults = 0 THEN 'introduced'
        WHEN new_faults = 0 THEN 'repaired' ELSE 'inherited' END AS verdict
    FROM {_INTEGRITY_VIOLATIONS[0]} FULL JOIN {_INTEGRITY_VIOLATIONS[1]} USING (account_id, doc_ref, rule)
    WHERE old_faults > 0 OR new_faults > 0
"""
