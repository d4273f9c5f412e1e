"""The expected results of :mod:`.amounts`, in DuckDB SQL."""

from tieout.plans.common_sql import (
    BOTH_SNAPSHOTS,
    COMPLETE_KEY,
    KEY_LIST,
    KEY_TEXT,
    LATEST_PAIRS,
    each,
    pairs,
)

_BRIDGE_COLUMNS = [
    "old_total",
    "new_amount",
    "missed_amount",
    "changed_amount",
    "new_total",
]
AMOUNT_BRIDGE = f"""
    WITH marked AS (
        SELECT *, {COMPLETE_KEY} AND count(DISTINCT side) OVER (PARTITION BY {KEY_LIST}) = 2
               AS shared
        FROM {BOTH_SNAPSHOTS}),
    steps AS (
        SELECT account_id,
               if(side = 'old', amount, 0) AS old_total,
               if(side = 'new' AND NOT shared, amount, 0) AS new_amount,
               if(side = 'old' AND NOT shared, amount, 0) AS missed_amount,
               if(shared, if(side = 'new', amount, -amount), 0) AS changed_amount,
               if(side = 'new', amount, 0) AS new_total
        FROM marked)
    SELECT if(grouping(account_id) = 0, 'account', 'total') AS level, account_id,
           {each("coalesce(sum(@), 0)::DECIMAL(38, 2) AS @", _BRIDGE_COLUMNS)}
    FROM steps GROUP BY ROLLUP (account_id)
"""

LARGEST_AMOUNT_CHANGES = f"""
    WITH changes AS (
        SELECT DISTINCT {KEY_LIST}, amount_old AS old_amount, amount_new AS new_amount,
               (amount_new::DECIMAL(20, 2) - amount_old)::DECIMAL(19, 2) AS delta
        FROM {pairs(join="INNER")} WHERE amount_old <> amount_new)
    SELECT account_id,
           row_number() OVER (PARTITION BY account_id
               ORDER BY abs(delta) DESC, doc_ref, line_no, old_amount, new_amount)::INT AS position,
           doc_ref, line_no, old_amount, new_amount, delta
    FROM changes QUALIFY position <= 10
"""

AMOUNT_SLIPS = f"""
    WITH changes AS (
        SELECT {KEY_LIST}, amount_old AS old_amount, amount_new AS new_amount,
               replace(amount_old::VARCHAR, '.', '') AS a, a::HUGEINT AS old_cents,
               replace(amount_new::VARCHAR, '.', '') AS b, b::HUGEINT AS new_cents
        FROM {LATEST_PAIRS} WHERE amount_old <> amount_new)
    SELECT {KEY_LIST}, old_amount, new_amount, CASE
        WHEN old_cents = -new_cents THEN 'sign_flip'
        WHEN new_cents IN (old_cents * 10, old_cents * 100, old_cents * 1000)
          OR old_cents IN (new_cents * 10, new_cents * 100, new_cents * 1000) THEN 'point_shift'
        WHEN b IN [a[:i - 1] || a[i + 1] || a[i] || a[i + 2:] FOR i IN range(1, length(a))]
            THEN 'swapped_digits'
        WHEN abs(new_cents - old_cents) = 1 THEN 'last_digit' END AS slip
    FROM changes WHERE slip IS NOT NULL
"""

_MOVEMENTS = f"""(
    SELECT {KEY_LIST}, sum(if(side = 'new', amount, -amount))::DECIMAL(28, 2) AS movement
    FROM {BOTH_SNAPSHOTS} WHERE {COMPLETE_KEY} GROUP BY ALL HAVING movement <> 0)"""

OFFSETTING_MOVEMENTS = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY account_id, movement ORDER BY doc_ref, line_no)
               AS place
        FROM {_MOVEMENTS})
    SELECT account_id, up.movement AS size,
           down.doc_ref AS from_doc_ref, down.line_no AS from_line_no,
           up.doc_ref AS to_doc_ref, up.line_no AS to_line_no
    FROM (SELECT *, -movement AS size FROM ranked WHERE movement < 0) down
    JOIN (SELECT *, movement AS size FROM ranked) up USING (account_id, size, place)
"""

AUDIT_SAMPLE = f"""
    WITH drawn AS (
        SELECT *, abs(movement)::DOUBLE AS weight,
               weight / ((('0x' || left(md5({KEY_TEXT}), 12))::BIGINT + 1) / 16 ** 12) AS priority
        FROM {_MOVEMENTS}),
    ranked AS (
        SELECT *, row_number() OVER (ORDER BY priority DESC, {KEY_LIST})::INT AS position
        FROM drawn)
    SELECT position, {KEY_LIST}, movement,
           greatest(weight, (SELECT priority FROM ranked WHERE position = 201)) AS stands_for
    FROM ranked WHERE position <= 200
"""
