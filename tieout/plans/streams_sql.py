"""DuckDB SQL queries that compute the expected final results of :mod:`.streams`."""

from tieout.plans.common_sql import (
    COMPLETE_KEY,
    EXPORT_PAIRS,
    KEY_LIST,
    LINE_LIST,
    differences,
    each,
    keyed_report,
    latest,
    text_report,
)
from tieout.plans.dataset import MULTI_SOURCE_VALUES, KEY

_CHANGES = f"""(
    SELECT DISTINCT * REPLACE ({each("CASE WHEN op <> 'delete' THEN @ END AS @")}) FROM change_feed)
"""
_KEY_JOIN_CONDITION = each("o.@ = n.@", KEY, " AND ")

STREAM_CSV_CELL_REPORT = text_report(differences(EXPORT_PAIRS))

STREAM_BASELINE_DIFF = f"""
    WITH joined AS (
        SELECT change_id, {each("n.@", KEY)}, {each("o.@ AS @_old, n.@ AS @_new")}
        FROM {_CHANGES} n LEFT JOIN snapshot_old o ON {_KEY_JOIN_CONDITION})
    {keyed_report(differences("joined"), f"change_id, {KEY_LIST}")}
"""

STREAM_HOURLY_DIFFERENCES = f"""
    WITH judged AS (
        SELECT *, EXISTS (FROM snapshot_old o WHERE {_KEY_JOIN_CONDITION}) AS known,
               EXISTS (FROM snapshot_old o WHERE {_KEY_JOIN_CONDITION}
                       AND {each("o.@ IS NOT DISTINCT FROM n.@", separator=" AND ")}) AS same
        FROM {_CHANGES} n)
    SELECT date_trunc('hour', make_timestamp(epoch_us(changed_at))) AS hour_start,
           count(*) AS changes,
           count(*) FILTER (op <> 'delete' AND NOT known) AS new_changes,
           count(*) FILTER (op = 'delete' AND known) AS missed_changes,
           count(*) FILTER (op <> 'delete' AND known AND NOT same) AS altered_changes,
           count(*) FILTER (epoch_us(logged_at) - epoch_us(changed_at) > 3600000000) AS late_changes
    FROM judged GROUP BY ALL
"""

STREAM_SNAPSHOT_UPSERT = f"""
    WITH last_changes AS {latest("change_feed", ["changed_at", "change_id"])}
    SELECT {LINE_LIST}, change_id AS last_change_id FROM last_changes WHERE op <> 'delete'
    UNION ALL
    SELECT {LINE_LIST}, NULL FROM {latest("snapshot_old")} ANTI JOIN last_changes USING ({KEY_LIST})
"""

STREAM_CELL_CHANGES = f"""
    WITH joined AS (
        SELECT change_id, lag(change_id) OVER in_order AS previous_change_id, {KEY_LIST},
               {each("lag(@) OVER in_order AS @_old, @ AS @_new")}
        FROM {_CHANGES} WHERE {COMPLETE_KEY}
        WINDOW in_order AS (PARTITION BY {KEY_LIST} ORDER BY changed_at, change_id))
    {keyed_report(differences("joined"), f"change_id, previous_change_id, {KEY_LIST}")}
"""

STREAM_SOURCE_MATCH = f"""
    WITH copies AS (
        SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(seen_at)) AS seen_at) FROM source_copies)
    SELECT {each("coalesce(o.@, n.@) AS @", KEY)},
           o.seen_at AS ledger_seen_at, n.seen_at AS billing_seen_at,
           CASE WHEN n.seen_at IS NULL THEN 'ledger_only' WHEN o.seen_at IS NULL THEN 'billing_only'
                WHEN {each("o.@ IS NOT DISTINCT FROM n.@", MULTI_SOURCE_VALUES, " AND ")} THEN 'agree'
                ELSE 'differ' END AS outcome
    FROM (FROM copies WHERE source_name = 'ledger') o
    FULL JOIN (FROM copies WHERE source_name = 'billing') n
      ON {_KEY_JOIN_CONDITION}
     AND n.seen_at BETWEEN o.seen_at - INTERVAL 1 HOUR AND o.seen_at + INTERVAL 1 HOUR
"""
