"""Strict CSV line parsing that detects malformed quoting instead of attempting recovery."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

# A field is either fully quoted with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching linear and prevent stack overflows on long lines.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes; return null if the quoting is malformed."""
    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), raw_fields
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from :func:`split_fields`; return null if it is empty."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def strip_byte_order_mark(line: Column) -> Column:
    """Remove one leading byte-order mark (BOM), if present."""
    return regexp_replace(line, r"\A\x{FEFF}", "")
