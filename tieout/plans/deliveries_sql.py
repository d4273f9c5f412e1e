"""The expected results of :mod:`.deliveries`, in DuckDB SQL."""

from tieout.plans.common_sql import (
    LINE_LIST,
    NUMBER_PATTERN,
    SIDE_COUNTS,
    MISSING_TOKEN_LIST,
    differences,
    each,
    pairs,
    text_report,
)
from tieout.plans.dataset import LINE

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_FIELD_BY_HEADER = (
    "CASE WHEN outcome = 'ok' THEN fields[list_position(titles, '@')] END AS @"
)
CSV_INGEST_QUARANTINE = f"""
    WITH texts AS (
        SELECT *,
               if(line_number = 1 AND line_text[1] = chr(65279), line_text[2:], line_text)
                   AS text
        FROM csv_lines),
    split AS (
        SELECT *, CASE WHEN regexp_full_match(',' || text, '(,({_CSV_FIELD_PATTERN}))+') THEN [
                nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
                FOR f IN regexp_extract_all(',' || text, ',({_CSV_FIELD_PATTERN})', 1)] END AS fields
        FROM texts),
    headers AS (
        SELECT side, file_name, text AS header, fields AS titles FROM split
        WHERE line_number = 1 AND {each("len([f FOR f IN fields IF f = '@']) = 1", LINE, " AND ")})
    SELECT side, file_name, line_number,
           CASE WHEN header IS NULL THEN 'bad_header' WHEN text = '' THEN 'blank'
                WHEN text = header THEN 'repeated_header' WHEN fields IS NULL THEN 'bad_quoting'
                WHEN len(fields) <> len(titles) THEN 'wrong_width' ELSE 'ok' END AS outcome,
           {each(_FIELD_BY_HEADER, LINE)}
    FROM split LEFT JOIN headers USING (side, file_name) WHERE line_number <> 1
"""

_PARSED_SIDES = [
    f"(FROM parsed WHERE outcome = 'ok' AND side = '{side}')" for side in ("old", "new")
]
CSV_DELIVERY_DIFF = f"""
    WITH parsed AS ({CSV_INGEST_QUARANTINE}) {text_report(differences(pairs(*_PARSED_SIDES)))}
"""

FILE_SET_DIFF = f"""
    WITH contents AS (
        SELECT file_name,
               list(line_text ORDER BY line_number) FILTER (side = 'old') AS before,
               list(line_text ORDER BY line_number) FILTER (side = 'new') AS after
        FROM csv_lines GROUP BY file_name),
    edits AS (
        SELECT file_name, sum(greatest(new_rows - old_rows, 0))::BIGINT AS lines_added,
               sum(greatest(old_rows - new_rows, 0))::BIGINT AS lines_removed
        FROM (SELECT file_name, line_text, {SIDE_COUNTS} FROM csv_lines GROUP BY ALL)
        GROUP BY file_name)
    SELECT file_name,
           CASE WHEN before IS NULL THEN 'new' WHEN after IS NULL THEN 'missed'
                WHEN before = after THEN 'identical'
                WHEN list_sort(before) = list_sort(after) THEN 'reordered' ELSE 'changed' END
               AS verdict,
           coalesce(len(before), 0) AS old_lines, coalesce(len(after), 0) AS new_lines,
           lines_added, lines_removed,
           (SELECT min(gone.file_name) FROM contents gone
            WHERE file.before IS NULL AND gone.after IS NULL AND gone.before = file.after)
               AS renamed_from
    FROM contents file JOIN edits USING (file_name)
"""

_PARSE_DATE = r"""CASE WHEN regexp_full_match(@, '\d{4}-\d\d-\d\d') AND @ >= '0001'
    THEN try_cast(@ AS DATE) END"""
_TYPE_CLASSES = ["empty", "token", "integer", "decimal", "date", "text"]
CSV_TYPE_INFERENCE = " UNION ALL ".join(f"""
    SELECT '{side}' AS side, column_name,
           {each("count(*) FILTER (class = '@') AS @_fields", _TYPE_CLASSES)},
           CASE WHEN text_fields > 0 OR date_fields > 0 AND integer_fields + decimal_fields > 0
                    THEN 'text'
                WHEN date_fields > 0 THEN 'date' WHEN decimal_fields > 0 THEN 'decimal'
                WHEN integer_fields > 0 THEN 'integer' ELSE 'empty' END AS inferred_type
    FROM (DESCRIBE export_{side}) LEFT JOIN (
        SELECT column_name, CASE WHEN field = '' THEN 'empty' WHEN field IN ({MISSING_TOKEN_LIST}) THEN 'token'
            WHEN regexp_full_match(field, '-?[0-9]{{1,19}}') THEN 'integer'
            WHEN regexp_full_match(field, {NUMBER_PATTERN}) THEN 'decimal'
            WHEN {each(_PARSE_DATE, ["field"])} IS NOT NULL THEN 'date' ELSE 'text' END AS class
        FROM (UNPIVOT (SELECT coalesce(COLUMNS(*), '') FROM export_{side}) ON COLUMNS(*)
              INTO NAME column_name VALUE field)) USING (column_name)
    GROUP BY column_name
    """ for side in ("old", "new"))


def _parse_number(column: str, data_type: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, {NUMBER_PATTERN})
        AND try_cast({column} AS {data_type}) = try_cast({column} AS DECIMAL(28, 9))
        THEN try_cast({column} AS {data_type}) END"""


_PARSE_EXPRS = {
    "account_id": _parse_number("account_id", "BIGINT"),
    "doc_ref": "nullif(doc_ref, '')",
    "line_no": _parse_number("line_no", "INTEGER"),
    "title": "nullif(title, '')",
    "status": "nullif(status, '')",
    "quantity": _parse_number("quantity", "INTEGER"),
    "amount": _parse_number("amount", "DECIMAL(18, 2)"),
    "due_date": each(_PARSE_DATE, ["due_date"]),
}
_TYPED_COLUMNS = ", ".join(f"{expr} AS {name}" for name, expr in _PARSE_EXPRS.items())
_PARSE_ERROR_EXPRS = ", ".join(
    f"CASE WHEN {name} <> '' AND {expr} IS NULL THEN '{name}' END"
    for name, expr in _PARSE_EXPRS.items()
)
CSV_TYPED_LOAD = each(
    f"""SELECT '@' AS side, {_TYPED_COLUMNS}, nullif(concat_ws(',', {_PARSE_ERROR_EXPRS}), '') AS bad_columns
        FROM export_@""",
    ["old", "new"],
    " UNION ALL ",
)

EXPORT_TABLE_CHECK = f"""
    SELECT {LINE_LIST}, count(*) FILTER (NOT exported) AS table_rows,
           count(*) FILTER (exported) AS export_rows
    FROM (SELECT {LINE_LIST}, false AS exported FROM snapshot_new
          UNION ALL SELECT {_TYPED_COLUMNS}, true FROM export_new)
    GROUP BY ALL HAVING table_rows <> export_rows
"""
