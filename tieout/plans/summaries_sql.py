"""DuckDB SQL queries that compute the expected results of :mod:`.summaries`."""

from tieout.plans.common_sql import (
    BOTH_SNAPSHOTS,
    COMPLETE_KEY,
    EXPORT_PAIRS,
    KEY_LIST,
    LINE_LIST,
    NUMBER_PATTERN,
    SIDE_COUNTS,
    differences,
    each,
    pairs,
)

RECONCILIATION_VERDICT = f"""
    SELECT (SELECT count(*) FROM snapshot_old) AS old_rows,
           (SELECT count(*) FROM snapshot_new) AS new_rows,
           count(*) FILTER (in_old AND in_new) AS pairs,
           count(*) FILTER (in_old AND in_new AND differing = 0) AS equal_pairs,
           count(*) FILTER (NOT in_new) AS old_only_rows,
           count(*) FILTER (NOT in_old) AS new_only_rows,
           coalesce(sum(differing), 0)::BIGINT AS differing_cells,
           old_only_rows + new_only_rows + differing_cells = 0 AS agrees
    FROM (SELECT *, {each("(@_old IS DISTINCT FROM @_new)::INT", separator=" + ")} AS differing
          FROM {pairs()})
"""

DIFF_SUMMARY = f"""
    SELECT column_name, type, count(*) AS cell_count, count(DISTINCT ({KEY_LIST})) AS key_count
    FROM {differences(pairs())} GROUP BY ALL
"""

STATUS_TRANSITIONS = f"""
    SELECT status_old AS old_status, status_new AS new_status, count(*) AS pairs,
           count(*) / sum(count(*)) OVER (PARTITION BY status_old) AS share
    FROM {pairs(join="INNER")} GROUP BY status_old, status_new
"""

_CHANGE_TYPE_CODE = """CASE WHEN @_old IS NOT DISTINCT FROM @_new THEN '-'
    WHEN @_old IS NULL THEN 'N' WHEN @_new IS NULL THEN 'M' ELSE 'C' END"""
CHANGE_PATTERNS = f"""
    SELECT concat({each(_CHANGE_TYPE_CODE)}) AS pattern, count(*) AS pairs,
           count(DISTINCT account_id) AS accounts
    FROM {pairs(join="INNER")} GROUP BY ALL
"""

ACCOUNT_MATCH_RATES = f"""
    WITH versions AS (
        SELECT {LINE_LIST}, {SIDE_COUNTS} FROM {BOTH_SNAPSHOTS} WHERE {COMPLETE_KEY} GROUP BY ALL),
    outcomes AS (
        SELECT account_id, CASE WHEN max(old_rows) = 0 THEN 'new'
            WHEN max(new_rows) = 0 THEN 'missed'
            WHEN min(least(old_rows, new_rows)) > 0 THEN 'equal' ELSE 'changed' END AS outcome
        FROM versions GROUP BY {KEY_LIST})
    SELECT account_id,
        {each("count(*) FILTER (outcome = '@') AS @_keys", ["new", "missed", "equal", "changed"])},
        equal_keys / count(*) AS match_rate
    FROM outcomes GROUP BY account_id
"""

CHANGE_CAUSES = rf"""
    SELECT column_name, CASE
            WHEN regexp_full_match(old_value, {NUMBER_PATTERN}) AND regexp_full_match(new_value, {NUMBER_PATTERN})
                THEN if(old_value::DECIMAL(28, 9) = new_value::DECIMAL(28, 9),
                        'number_format', 'number_change')
            WHEN regexp_replace(old_value, '[ \t\r\n]', '', 'g')
                 = regexp_replace(new_value, '[ \t\r\n]', '', 'g') THEN 'white_space'
            WHEN lower(old_value) = lower(new_value) THEN 'letter_case'
            WHEN nfc_normalize(old_value) = nfc_normalize(new_value) THEN 'unicode_form'
            WHEN starts_with(old_value, new_value) OR starts_with(new_value, old_value)
                THEN 'truncation'
            ELSE 'other' END AS cause,
        count(*) AS cell_count
    FROM {differences(EXPORT_PAIRS)} WHERE type = 'Changed' GROUP BY ALL
"""
