"""Type coercion for comparing values of different types without cast errors or precision loss."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    map_entries,
    regexp_replace,
    to_json,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_MAX_DECIMAL_DIGITS = 38
_BIGINT_DIGITS = 19
# Maximum precision at which distinct numbers always map to distinct doubles.
_DOUBLE_DIGITS = 15
_EXACT_NUMERIC_TYPES = (IntegralType, DecimalType)
_FLOAT_TYPES = (FloatType, DoubleType)
_TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)
# The default JSON timestamp formats drop microseconds.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def contains_map(data_type: DataType) -> bool:
    """Return whether the type is or contains a map, which Spark cannot compare or hash."""
    return _contains_type(data_type, MapType)


def contains_float(data_type: DataType) -> bool:
    """Return whether the type is or contains a floating-point type."""
    return _contains_type(data_type, _FLOAT_TYPES)


def _contains_type(data_type: DataType, types: type | tuple[type, ...]) -> bool:
    match data_type:
        case ArrayType():
            children = [data_type.elementType]
        case MapType():
            children = [data_type.keyType, data_type.valueType]
        case StructType():
            children = [field.dataType for field in data_type]
        case _:
            children = []
    return isinstance(data_type, types) or any(
        _contains_type(child, types) for child in children
    )


def coerce_for_comparison(
    value: Column, data_type: DataType, other_type: DataType
) -> Column:
    """Coerce ``value`` from ``data_type`` so it can be compared with a value of ``other_type``.

    Matching types are compared directly, numbers by value, and dates as midnight timestamps. Other
    combinations are compared as strings, since Spark's implicit cast fails on non-numeric strings.
    """
    if isinstance(data_type, NullType):
        value = value.cast(other_type)
        data_type = other_type
    if (
        isinstance(other_type, NullType)
        or data_type.simpleString() == other_type.simpleString()
    ):
        if isinstance(data_type, MapType) and not contains_map(data_type.valueType):
            return array_sort(map_entries(value))
        return (
            to_json(value, _LOSSLESS_JSON_OPTIONS) if contains_map(data_type) else value
        )
    if isinstance(data_type, IntegralType) and isinstance(other_type, IntegralType):
        return value.cast("bigint")
    if isinstance(data_type, _EXACT_NUMERIC_TYPES) and isinstance(
        other_type, _EXACT_NUMERIC_TYPES
    ):
        return _widen_numeric(
            value, _to_decimal_type(data_type), _to_decimal_type(other_type)
        )
    if isinstance(data_type, NumericType) and isinstance(other_type, NumericType):
        return _coerce_for_float_comparison(value, data_type, other_type)
    if isinstance(data_type, DateType) and isinstance(other_type, _TIMESTAMP_TYPES):
        return value.cast(other_type)
    if isinstance(data_type, _TIMESTAMP_TYPES) and isinstance(other_type, DateType):
        return value
    return value.cast("string")


def _coerce_for_float_comparison(
    value: Column, data_type: DataType, other_type: DataType
) -> Column:
    """Cast to double, or to a string in the exact type's format if a double could lose digits."""
    exact_type = other_type if isinstance(data_type, _FLOAT_TYPES) else data_type
    double = value.cast("double")
    if (
        not isinstance(exact_type, LongType)
        and getattr(exact_type, "precision", 0) <= _DOUBLE_DIGITS
    ):
        return double
    if exact_type is data_type:
        return value.cast("string")
    exact_value = double.try_cast(exact_type)
    is_lossless = exact_value.cast("double") == double
    if isinstance(exact_type, LongType):
        is_lossless &= double < 2.0**63
    return when(is_lossless, exact_value.cast("string")).otherwise(
        double.cast("string")
    )


def _to_decimal_type(data_type: DataType) -> DecimalType:
    return (
        data_type
        if isinstance(data_type, DecimalType)
        else DecimalType(_BIGINT_DIGITS, 0)
    )


def _widen_numeric(
    value: Column, data_type: DecimalType, other_type: DecimalType
) -> Column:
    scale = max(data_type.scale, other_type.scale)
    precision = (
        max(
            data_type.precision - data_type.scale,
            other_type.precision - other_type.scale,
        )
        + scale
    )
    if precision <= _MAX_DECIMAL_DIGITS:
        return value.cast(DecimalType(precision, scale))
    text = value.cast("string")
    return regexp_replace(text, r"\.?0*\z", "") if data_type.scale else text


def encode_as_bigint(value: Column, data_type: DataType) -> Column | None:
    """Encode each distinct value as a unique bigint, or return None for unsupported types."""
    if isinstance(data_type, IntegralType):
        return value.cast("bigint")
    if isinstance(data_type, DateType):
        return unix_date(value).cast("bigint")
    return unix_micros(value) if isinstance(data_type, TimestampType) else None


def identity_text(value: Column, data_type: DataType) -> Column:
    """Encode each distinct value as a unique string, so mixed types can share a grouping key."""
    if isinstance(data_type, (FloatType, DoubleType)):
        # Adding zero normalizes -0.0 to 0.0.
        return (value + 0.0).cast("string")
    if isinstance(data_type, TimestampType):
        # Use epoch time because local times are ambiguous when daylight saving time ends.
        return unix_micros(value).cast("string")
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return to_json(value, _LOSSLESS_JSON_OPTIONS)
    return value.cast("string")
