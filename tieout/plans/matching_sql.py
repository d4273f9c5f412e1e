"""The expected results of :mod:`.matching`, in DuckDB SQL."""

from string import ascii_lowercase, ascii_uppercase

from tieout.plans.common_sql import (
    BOTH_SNAPSHOTS,
    COMPLETE_KEY,
    KEY_LIST,
    LINE_LIST,
    VALUE_LIST,
    differences,
    each,
    keyed_report,
    pairs,
)
from tieout.plans.dataset import KEY, LINE, VALUES

_SIDES = (("old", "new"), ("new", "old"))

_UNMATCHED_ROWS = [
    f"""(FROM (SELECT DISTINCT {LINE_LIST}
               FROM snapshot_{side} ANTI JOIN snapshot_{other_side} USING ({KEY_LIST})
               WHERE {COMPLETE_KEY} AND ({each("@ IS NOT NULL", separator=" OR ")}))
         QUALIFY count(*) OVER (PARTITION BY {VALUE_LIST}) = 1)"""
    for side, other_side in _SIDES
]
REKEYED_ROWS = f"""
    SELECT {each("o.@ AS old_@", KEY)}, {each("n.@ AS new_@", KEY)}, {each("o.@")}
    FROM {_UNMATCHED_ROWS[0]} o JOIN {_UNMATCHED_ROWS[1]} n
      ON {each("o.@ IS NOT DISTINCT FROM n.@", separator=" AND ")}
"""

_EXCLUSIVE_ACCOUNT_DOCUMENTS = [
    f"""(SELECT doc_ref, account_id AS {side}_account_id, count(*) AS {side}_rows,
                sum(amount)::DECIMAL(28, 2) AS {side}_total
         FROM snapshot_{side} ANTI JOIN snapshot_{other_side} USING (account_id, doc_ref)
         WHERE account_id IS NOT NULL GROUP BY account_id, doc_ref
         QUALIFY count(*) OVER (PARTITION BY doc_ref) = 1)"""
    for side, other_side in _SIDES
]
MOVED_DOCUMENTS = f"FROM {_EXCLUSIVE_ACCOUNT_DOCUMENTS[0]} JOIN {_EXCLUSIVE_ACCOUNT_DOCUMENTS[1]} USING (doc_ref)"

_DOCUMENTS = [
    f"""(SELECT *, translate(trim(doc_ref, ' '), '{ascii_lowercase}', '{ascii_uppercase}') AS ref
         FROM (SELECT account_id, doc_ref FROM snapshot_{side}
               EXCEPT SELECT account_id, doc_ref FROM snapshot_{other_side}))"""
    for side, other_side in _SIDES
]
# DuckDB's levenshtein() counts bytes, not characters, so it only prefilters candidate pairs.
NEAR_KEY_MATCHES = f"""
    SELECT account_id, o.doc_ref AS old_ref, n.doc_ref AS new_ref, (o.ref <> n.ref)::INT AS distance
    FROM {_DOCUMENTS[0]} o JOIN {_DOCUMENTS[1]} n USING (account_id)
    WHERE CASE WHEN levenshtein(o.ref, n.ref) <= 4 THEN list_bool_or([
        left(o.ref, i) = left(n.ref, i) AND (
            substr(o.ref, i + 2) IN (substr(n.ref, i + 1), substr(n.ref, i + 2))
            OR substr(o.ref, i + 1) = substr(n.ref, i + 2))
        FOR i IN range(length(o.ref) + 1)]) END
"""

_RENAMED_PAIRS = pairs(
    "renamed", "(SELECT *, NULL AS was FROM snapshot_new)", [*VALUES, "was"]
)
DIFF_ACROSS_RENAMES = f"""
    WITH RECURSIVE successors AS (
        SELECT account_id, old_ref, new_ref FROM ref_renames
        WHERE account_id IS NOT NULL AND old_ref IS NOT NULL AND new_ref IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY account_id, old_ref ORDER BY renamed_at DESC, rename_id DESC) = 1),
    reached AS (
        SELECT account_id, old_ref AS doc_ref, new_ref AS old_ref FROM successors
        UNION
        SELECT account_id, doc_ref, new_ref
        FROM reached JOIN successors USING (account_id, old_ref)),
    endings AS (FROM reached ANTI JOIN successors USING (account_id, old_ref)),
    renamed AS (
        SELECT account_id, coalesce(old_ref, doc_ref) AS doc_ref, line_no, doc_ref AS was,
               {VALUE_LIST}
        FROM snapshot_old LEFT JOIN endings USING (account_id, doc_ref))
    {keyed_report(differences(_RENAMED_PAIRS), f"{KEY_LIST}, was_old AS original_ref")}
"""

_NORMALIZED_REF = (
    f"translate(trim(doc_ref, ' '), '{ascii_lowercase}', '{ascii_uppercase}')"
)
_MATCH_TIERS = {
    "identical": LINE,
    "same_key": KEY,
    "cleaned_key": ["account_id", _NORMALIZED_REF, "line_no"],
    "same_reference": ["doc_ref", "line_no"],
    "same_content": ["account_id", "title", "amount", "due_date"],
}
_TIER_CTES = [
    f"""after_{index + 1} AS (
        SELECT * REPLACE (CASE WHEN found IS NULL
            AND ({index} = 0 OR {each("@ IS NOT NULL", match_keys, " AND ")})
            AND count(*) OVER alike = 2 AND min(side) OVER alike <> max(side) OVER alike
            THEN {{'tier': '{tier}', 'id': min(id) OVER alike}} ELSE found END AS found)
        FROM after_{index} WINDOW alike AS (PARTITION BY found, {each("@", match_keys)}))"""
    for index, (tier, match_keys) in enumerate(_MATCH_TIERS.items())
]
_OUTPUT_COLUMNS = [
    f"""{each(f"max(@) FILTER (side = '{side}') AS {side}_@", [*KEY, "amount"])},
        max(if(side = '{side}', copies, 0)) AS {side}_rows""" for side, _ in _SIDES
]
TIERED_RECONCILIATION = f"""
    WITH after_0 AS (
        SELECT side, {LINE_LIST}, count(*) AS copies, row_number() OVER () AS id,
               NULL::STRUCT(tier VARCHAR, id BIGINT) AS found
        FROM {BOTH_SNAPSHOTS} GROUP BY side, {LINE_LIST}),
    {", ".join(_TIER_CTES)}
    SELECT coalesce(max(found.tier), if(max(side) = 'old', 'missed', 'new')) AS outcome,
           {", ".join(_OUTPUT_COLUMNS)}
    FROM after_{len(_MATCH_TIERS)} GROUP BY coalesce(found.id, id)
"""
