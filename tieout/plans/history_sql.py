"""The expected results of :mod:`.history`, in DuckDB SQL."""

from tieout.plans.common_sql import (
    KEY_LIST,
    LATEST_PAIRS,
    LINE_LIST,
    cells,
    differences,
    each,
    keyed_report,
    latest,
    pairs,
)
from tieout.plans.dataset import KEY, NIGHTLY_VALUES, VALUES

_VALUE_DIFFERS = "@_old IS DISTINCT FROM @_new"

BASELINE_MERGE = f"""
    SELECT {KEY_LIST}, {each("@_new AS @")},
           CASE WHEN NOT in_old THEN 'insert' WHEN NOT in_new THEN 'delete'
                WHEN {each(_VALUE_DIFFERS, separator=" OR ")} THEN 'update' ELSE 'keep' END AS action
    FROM {LATEST_PAIRS}
"""

REPORT_PATCH_APPLY = f"""
    SELECT {KEY_LIST}, {each("@_new AS @")},
           {each(f"({_VALUE_DIFFERS})::INT", separator=" + ")} AS patched_cells
    FROM {LATEST_PAIRS} WHERE {each("@_new IS NOT NULL", separator=" OR ")}
"""

FEED_REPLAY_CHECK = f"""
    WITH last_changes AS {latest("change_feed", ["changed_at", "change_id"])},
    expected AS (
        SELECT {LINE_LIST} FROM last_changes WHERE op <> 'delete'
        UNION ALL
        SELECT {LINE_LIST} FROM {latest("snapshot_old")} ANTI JOIN last_changes USING ({KEY_LIST})),
    compared AS (
        SELECT *, CASE WHEN in_old AND in_new
            THEN concat_ws(',', {each(f"CASE WHEN {_VALUE_DIFFERS} THEN '@' END")}) END AS names
        FROM {pairs("expected", latest("snapshot_new"))})
    SELECT {KEY_LIST},
           CASE WHEN NOT in_new THEN 'missing' WHEN NOT in_old THEN 'unexpected' ELSE 'differs' END
               AS problem,
           names AS differing_columns, change_id AS last_change_id
    FROM compared LEFT JOIN last_changes USING ({KEY_LIST}) WHERE names IS DISTINCT FROM ''
"""

DIFFERENCE_PROVENANCE = f"""
    WITH states AS (
        SELECT DISTINCT change_id, changed_at, {KEY_LIST}, {each("if(op = 'delete', NULL, @) AS @")}
        FROM change_feed
        UNION ALL SELECT NULL, NULL, {LINE_LIST} FROM {latest("snapshot_old")}),
    steps AS (
        SELECT change_id, changed_at, {KEY_LIST}, {each("lag(@) OVER by_time AS @_old, @ AS @_new")}
        FROM states
        WINDOW by_time AS (PARTITION BY {KEY_LIST} ORDER BY changed_at NULLS FIRST, change_id)),
    last_edits AS (
        SELECT {KEY_LIST}, column_name, change_id, changed_at, new_value AS logged_value,
               count(*) OVER (PARTITION BY {KEY_LIST}, column_name) AS edits
        FROM {differences("steps")} WHERE change_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {KEY_LIST}, column_name ORDER BY changed_at DESC, change_id DESC) = 1)
    SELECT {KEY_LIST}, column_name, old_value, new_value, type,
           CASE WHEN change_id IS NULL THEN 'unlogged'
                WHEN logged_value IS DISTINCT FROM new_value THEN 'contradicted'
                ELSE 'logged' END AS origin,
           coalesce(edits, 0) AS edits, change_id, changed_at
    FROM {differences(LATEST_PAIRS)} LEFT JOIN last_edits USING ({KEY_LIST}, column_name)
"""

_VERSION_COLUMNS = ["updated_at", "revision"]
_LATEST_RECORDS = [
    latest(f"snapshot_{side}", _VERSION_COLUMNS) for side in ("old", "new")
]
_STALE_COLUMN_NAME = "CASE WHEN @_new IS NULL OR @_new <= @_old THEN '@' END"
UNSTAMPED_CHANGES = f"""
    SELECT {KEY_LIST},
           concat_ws(',', {each(f"CASE WHEN {_VALUE_DIFFERS} THEN '@' END")}) AS differing_columns,
           concat_ws(',', {each(_STALE_COLUMN_NAME, _VERSION_COLUMNS)}) AS stale_stamps
    FROM {pairs(*_LATEST_RECORDS, [*_VERSION_COLUMNS, *VALUES], join="INNER")}
    WHERE differing_columns <> '' AND stale_stamps <> ''
"""

# Cross join keys and snapshot dates, pairing each row with its values on the previous date.
_WITH_STEPS = f"""
    WITH counted AS {latest("daily_snapshots", [], NIGHTLY_VALUES, [*KEY, "snapshot_date"])},
    grid AS (
        FROM (SELECT DISTINCT {KEY_LIST} FROM counted),
             (SELECT DISTINCT snapshot_date FROM daily_snapshots)),
    steps AS (
        SELECT {KEY_LIST}, snapshot_date, lag(snapshot_date) OVER by_date AS previous_date,
               lag(present) OVER by_date AS present_old, present AS present_new,
               {each("lag(@) OVER by_date AS @_old, @ AS @_new", NIGHTLY_VALUES)}
        FROM grid LEFT JOIN (SELECT *, true AS present FROM counted)
            USING ({KEY_LIST}, snapshot_date)
        WINDOW by_date AS (PARTITION BY {KEY_LIST} ORDER BY snapshot_date))
"""
_HAS_CHANGE = each(_VALUE_DIFFERS, ["present", *NIGHTLY_VALUES], " OR ")

_DATED_KEY = f"snapshot_date, previous_date, {KEY_LIST}"
DAILY_DIFF_BACKFILL = f"""
    {_WITH_STEPS}
    {keyed_report(differences("steps", NIGHTLY_VALUES), _DATED_KEY)}
    WHERE previous_date IS NOT NULL
"""

DAILY_HISTORY_INTERVALS = f"""
    {_WITH_STEPS}
    SELECT {KEY_LIST}, count(present_new) OVER by_date::INT AS version,
           snapshot_date AS valid_from, lead(snapshot_date) OVER by_date AS valid_to,
           {each("@_new AS @", NIGHTLY_VALUES)}
    FROM steps WHERE {_HAS_CHANGE}
    WINDOW by_date AS (PARTITION BY {KEY_LIST} ORDER BY snapshot_date)
    QUALIFY present_new
"""

_FIRST_AND_LAST_SNAPSHOTS = [
    f"(FROM counted WHERE snapshot_date = (SELECT {agg_func}(snapshot_date) FROM daily_snapshots))"
    for agg_func in ("min", "max")
]
HISTORY_DATE_DIFF = _WITH_STEPS + keyed_report(
    differences(pairs(*_FIRST_AND_LAST_SNAPSHOTS, NIGHTLY_VALUES), NIGHTLY_VALUES)
)

_WITH_TRACKED = f"""
    {_WITH_STEPS},
    tracked AS (
        SELECT *, first_value(new_value) OVER (
            PARTITION BY {KEY_LIST}, column_name ORDER BY snapshot_date) AS baseline_value
        FROM {cells("steps", NIGHTLY_VALUES)})
"""

DIFFERENCE_ROLL_FORWARD = f"""
    {_WITH_TRACKED}
    SELECT snapshot_date, column_name, count(*) FILTER (was_open) AS open_before,
           count(*) FILTER (is_open AND NOT was_open) AS opened,
           count(*) FILTER (was_open AND NOT is_open) AS resolved,
           count(*) FILTER (is_open) AS open_after
    FROM (SELECT *, old_value IS DISTINCT FROM baseline_value AS was_open,
                 new_value IS DISTINCT FROM baseline_value AS is_open FROM tracked)
    WHERE previous_date IS NOT NULL GROUP BY ALL
"""

OPEN_DIFFERENCE_AGES = f"""
    {_WITH_TRACKED},
    opened AS (
        SELECT *, CASE WHEN old_value IS NOT DISTINCT FROM baseline_value
            AND new_value IS DISTINCT FROM baseline_value THEN snapshot_date END AS opened_on
        FROM tracked)
    SELECT {KEY_LIST}, column_name, baseline_value,
           last(new_value ORDER BY snapshot_date) AS current_value,
           count(opened_on)::INT AS times_opened, max(opened_on) AS open_since,
           (max(snapshot_date) - open_since)::INT AS age_days
    FROM opened GROUP BY {KEY_LIST}, column_name, baseline_value
    HAVING current_value IS DISTINCT FROM baseline_value
"""

DAILY_CHANGE_ANOMALIES = f"""
    {_WITH_STEPS},
    counts AS (
        SELECT account_id, snapshot_date, count(*) FILTER ({_HAS_CHANGE}) AS differing_keys
        FROM steps WHERE previous_date IS NOT NULL GROUP BY ALL),
    centred AS (
        SELECT *, median(differing_keys) OVER (PARTITION BY account_id) AS usual FROM counts)
    SELECT *, median(abs(differing_keys - usual)) OVER (PARTITION BY account_id) AS spread
    FROM centred QUALIFY differing_keys > usual + 3 * greatest(spread, 1)
"""
