"""The expected results of :mod:`.multi_source`, in DuckDB SQL."""

from tieout.plans.common_sql import (
    KEY_LIST,
    differences,
    each,
    keyed_report,
    latest,
    pairs,
)
from tieout.plans.dataset import MULTI_SOURCE_VALUES, KEY

_SOURCE_KEY = ["source_name", *KEY]
_CELL_KEY = f"{KEY_LIST}, column_name"
_CELL_SELECT = f"""SELECT {KEY_LIST}, source_name, '@' AS column_name, @::VARCHAR AS value,
    rank() OVER (ORDER BY @) AS value_rank FROM counted"""
_WITH_CELLS = f"""
    WITH counted AS {latest("source_copies", ["seen_at"], MULTI_SOURCE_VALUES, _SOURCE_KEY)},
    cells AS ({each(_CELL_SELECT, MULTI_SOURCE_VALUES, " UNION ALL ")})
"""

_LEDGER_DIFF = differences(
    pairs("ledgers", "others", MULTI_SOURCE_VALUES, _SOURCE_KEY), MULTI_SOURCE_VALUES
)
MULTI_SOURCE_DIFF = f"""
    WITH others AS (FROM source_copies WHERE source_name <> 'ledger'),
    ledgers AS (
        FROM (SELECT * EXCLUDE (source_name) FROM source_copies WHERE source_name = 'ledger'),
             (SELECT DISTINCT source_name FROM others))
    {keyed_report(_LEDGER_DIFF, f"source_name, {KEY_LIST}")}
"""

SOURCE_AGREEMENT = f"""
    {_WITH_CELLS},
    sizes AS (SELECT source_name, column_name, count(*) AS size FROM cells GROUP BY ALL),
    met AS (
        SELECT a.source_name AS source_a, b.source_name AS source_b, column_name,
               1 AS shared, a.value = b.value AS agrees
        FROM cells a JOIN cells b USING ({_CELL_KEY})),
    couples AS (
        SELECT a.source_name AS source_a, b.source_name AS source_b, column_name,
               a.size AS a_size, b.size AS b_size
        FROM sizes a JOIN sizes b USING (column_name) WHERE a.source_name < b.source_name)
    SELECT source_a, source_b, column_name, count(shared) AS shared_keys,
           a_size - shared_keys AS only_a_keys, b_size - shared_keys AS only_b_keys,
           count(agrees) AS compared, count(*) FILTER (agrees) AS agreeing,
           agreeing / nullif(compared, 0) AS agreement
    FROM couples LEFT JOIN met USING (source_a, source_b, column_name)
    GROUP BY source_a, source_b, column_name, a_size, b_size
"""

SOURCE_CONSENSUS = f"""
    {_WITH_CELLS},
    chosen AS (
        SELECT {_CELL_KEY}, value AS chosen_value, count(*)::INT AS votes
        FROM cells WHERE value IS NOT NULL GROUP BY {_CELL_KEY}, value, value_rank
        QUALIFY row_number() OVER (PARTITION BY {_CELL_KEY}
            ORDER BY count(*) DESC, bool_or(source_name = 'ledger') DESC, value_rank) = 1)
    SELECT {_CELL_KEY}, chosen_value, votes, count(value)::INT AS voters,
           string_agg(source_name, ',' ORDER BY source_name) FILTER (value <> chosen_value)
               AS dissenters
    FROM cells JOIN chosen USING ({_CELL_KEY}) GROUP BY ALL HAVING voters > votes
"""

SHARED_SOURCE_ERRORS = f"""
    {_WITH_CELLS},
    wrong AS (
        SELECT own.* FROM cells own JOIN cells ledger USING ({_CELL_KEY})
        WHERE ledger.source_name = 'ledger' AND own.value <> ledger.value)
    SELECT a.source_name AS source_a, b.source_name AS source_b, count(*) AS both_wrong,
           count(*) FILTER (a.value = b.value) AS wrong_alike, wrong_alike / both_wrong AS share
    FROM wrong a JOIN wrong b USING ({_CELL_KEY}) WHERE a.source_name < b.source_name
    GROUP BY source_a, source_b
"""

_TRUST_ITERATION_CTES = ", ".join(f"""trust_{iteration + 1} AS MATERIALIZED (
        SELECT source_name, count(*) AS votes, avg(support) AS trust
        FROM (SELECT source_name, sum(trust) OVER (PARTITION BY {_CELL_KEY}, value)
                                  / sum(trust) OVER (PARTITION BY {_CELL_KEY}) AS support
              FROM ballots JOIN trust_{iteration} USING (source_name))
        GROUP BY source_name)""" for iteration in range(10))
SOURCE_TRUST = f"""
    {_WITH_CELLS},
    ballots AS MATERIALIZED (
        FROM cells WHERE value IS NOT NULL QUALIFY count(*) OVER (PARTITION BY {_CELL_KEY}) >= 2),
    trust_0 AS (SELECT DISTINCT source_name, 1::DOUBLE AS trust FROM ballots),
    {_TRUST_ITERATION_CTES}
    FROM trust_10
"""

_MERGE_INPUTS = [
    f"""(SELECT {KEY_LIST}, {each(f"@ AS @_{source}", MULTI_SOURCE_VALUES)}
         FROM counted WHERE source_name = '{source}')"""
    for source in ("ledger", "billing", "crm")
]
_MERGED_VALUE = """CASE WHEN @_billing IS NOT DISTINCT FROM @_crm THEN @_crm
    WHEN @_billing IS NOT DISTINCT FROM @_ledger THEN @_crm
    WHEN @_crm IS NOT DISTINCT FROM @_ledger THEN @_billing ELSE @_ledger END AS @"""
_CONFLICT_COLUMN_NAME = """CASE WHEN @_billing IS DISTINCT FROM @_crm AND @_billing IS DISTINCT FROM @_ledger
    AND @_crm IS DISTINCT FROM @_ledger THEN '@' END"""
THREE_WAY_MERGE = f"""
    {_WITH_CELLS}
    SELECT {KEY_LIST}, {each(_MERGED_VALUE, MULTI_SOURCE_VALUES)},
           nullif(concat_ws(',', {each(_CONFLICT_COLUMN_NAME, MULTI_SOURCE_VALUES)}), '') AS conflicts
    FROM {_MERGE_INPUTS[0]} FULL JOIN {_MERGE_INPUTS[1]} USING ({KEY_LIST})
    FULL JOIN {_MERGE_INPUTS[2]} USING ({KEY_LIST})
"""
