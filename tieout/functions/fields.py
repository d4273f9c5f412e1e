"""Parse missing values, numbers and dates from raw CSV fields. Whitespace is never trimmed."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rtrim,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType

# Missing-value markers used by spreadsheets, databases and numeric libraries.
MISSING_VALUE_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Strict number and date formats, and a decimal type that holds every matching number exactly.
_NUMBER_PATTERN = r"\A-?[0-9]{1,19}(\.[0-9]{1,9})?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
EXACT_DECIMAL_TYPE = DecimalType(28, 9)

# More permissive number and timestamp formats, covering the output of different exporters.
_GENERAL_NUMBER_PATTERN = (
    r"\A[+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?\z"
)
_HOUR_MINUTE_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})"
    rf"(?:[T ]({_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:\.[0-9]{{1,6}})?)(?:Z|([+-]{_HOUR_MINUTE_PATTERN}))?)?\z"
)
_WIDE_DECIMAL_TYPE = DecimalType(38, 18)

_SIGNIFICANT_DIGITS_PATTERN = r"\A(-?)0*([0-9]+)(?:\.0+|(\.[0-9]*[1-9])0*)?\z"


def missing_to_null(field: Column, tokens: Sequence[str | Column] = ()) -> Column:
    """Replace empty strings and values in ``tokens`` with null."""
    return when(~field.isin("", *tokens), field)


def is_number(field: Column) -> Column:
    """Check whether the entire field is an integer or a plain decimal."""
    return field.rlike(_NUMBER_PATTERN)


def parse_number(field: Column) -> Column:
    """Parse the field as an exact decimal, or return null if it is not a number."""
    return when(is_number(field), field.try_cast(EXACT_DECIMAL_TYPE))


def parse_date(field: Column) -> Column:
    """Parse a yyyy-MM-dd date, or return null if it is invalid or before year 1."""
    return when(field.rlike(_DATE_PATTERN), field.try_cast("date"))


def plain_number(field: Column) -> Column:
    """Strip redundant zeros and the sign of negative zero so equal numbers have equal strings."""
    normalized = regexp_replace(field, _SIGNIFICANT_DIGITS_PATTERN, "$1$2$3")
    return (
        when(
            field.startswith("-0"), when(normalized == "-0", "0").otherwise(normalized)
        )
        .when(
            field.startswith("0") | (field.endswith("0") & field.contains(".")),
            normalized,
        )
        .otherwise(field)
    )


def number_spelling(field: Column) -> Column:
    """Normalize a number like :func:`plain_number`, also accepting forms such as +5, .5 and 1e3.

    Return null unless the value fits exactly in decimal(38,18).
    """
    integer_part, fraction, exponent = (
        regexp_extract(field, _GENERAL_NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    digit_count = length(rtrim(concat(integer_part, fraction), lit("0")))
    exponent_value = (
        when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    )
    fits_scale = (
        digit_count - length(integer_part) - exponent_value <= _WIDE_DECIMAL_TYPE.scale
    )
    decimal_string = field.try_cast(_WIDE_DECIMAL_TYPE).try_cast("string")
    normalized = rtrim(rtrim(decimal_string, lit("0")), lit("."))
    return when(
        field.rlike(_GENERAL_NUMBER_PATTERN),
        when(digit_count == 0, "0").when(fits_scale, normalized),
    )


def boolean_spelling(field: Column) -> Column:
    """Lowercase ``true`` or ``false`` (ASCII case-insensitive); return null for other values."""
    return when(field.rlike(r"(?i)\A(?:true|false)\z"), lower(field))


def instant_spelling(field: Column) -> Column:
    """Normalize an ISO date or timestamp to a UTC string with six fractional digits.

    Values without an offset are treated as UTC. Return null for invalid input.
    """
    date_part, time_part, offset = (
        regexp_extract(field, _TIMESTAMP_PATTERN, group) for group in (1, 2, 3)
    )
    utc_offset = (
        when(offset == "", "0:00").otherwise(offset).try_cast("interval hour to minute")
    )
    utc_timestamp = (
        concat_ws(" ", date_part, time_part).try_cast("timestamp_ntz") - utc_offset
    )
    padded = concat(utc_timestamp.cast("string"), lit("000000"))
    return regexp_replace(padded, r"(:[0-9]{2})\.?([0-9]{6})0*\z", "$1.$2")


class FieldNormalizer(NamedTuple):
    """A field type's predicate (``is_one``) and canonical string formatter (``printed``)."""

    is_one: Callable[[Column], Column]
    printed: Callable[[Column], Column]


DECIMAL_NORMALIZER = FieldNormalizer(is_number, plain_number)
NUMBER_NORMALIZER = FieldNormalizer(
    lambda field: number_spelling(field).isNotNull(), number_spelling
)
BOOLEAN_NORMALIZER = FieldNormalizer(
    lambda field: boolean_spelling(field).isNotNull(), boolean_spelling
)
TIMESTAMP_NORMALIZER = FieldNormalizer(
    lambda field: instant_spelling(field).isNotNull(), instant_spelling
)


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse the field as ``data_type``; return null if it is empty, malformed or requires rounding."""
    if isinstance(data_type, DateType):
        return parse_date(field)
    if isinstance(data_type, (IntegralType, DecimalType)):
        scale = getattr(data_type, "scale", 0)
        exceeds_scale = field.rlike(rf"\.[0-9]{{{scale}}}0*[1-9]")
        return when(~exceeds_scale, parse_number(field).try_cast(data_type))
    return missing_to_null(field).try_cast(data_type)
