"""Infer the column types of text exports and validate exports against their source tables."""

from collections.abc import Mapping, Sequence
from itertools import compress, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, every, inline, lit, struct, when
from pyspark.sql.types import StructType

from tieout.functions import fields
from tieout.functions.columns import column, columns, concat_matching_names
from tieout.functions.fields import FieldNormalizer
from tieout.operators.pairing import union_sides, union_all
from tieout.operators.rows import unkeyed_diff
from tieout.validation import check_names

_FIELD_CLASSES = ("empty", "token", "integer", "decimal", "date", "text")


def with_nulls(export: DataFrame, tokens: Sequence[str] = ()) -> DataFrame:
    """Replace empty fields and any of the missing-value ``tokens`` with null."""
    literals = [lit(token) for token in tokens]
    return export.select(
        *[
            fields.missing_to_null(column(name), literals).alias(name)
            for name in export.columns
        ]
    )


def infer_common_formats(
    old: DataFrame, new: DataFrame, formats: Sequence[FieldNormalizer]
) -> dict[str, FieldNormalizer]:
    """Map each text column to the first of ``formats`` that parses all its fields on both sides."""
    candidates = list(product(old.columns, reversed(formats)))
    if not candidates:
        return {}
    checks = [
        every(column(name).isNull() | fmt.is_one(column(name)))
        for name, fmt in candidates
    ]
    return dict(
        compress(candidates, union_sides(old, new, old.columns).agg(*checks).first())
    )


def infer_types(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Return field counts by class and the inferred type for each export (``side``) and column."""
    return union_all(
        [
            _class_counts(export).select(lit(side).alias("side"), "*")
            for side, export in exports.items()
        ]
    ).withColumn("inferred_type", _inferred_type())


def _classify_field(field: Column) -> Column:
    get_code = _FIELD_CLASSES.index
    numeric_code = when(field.contains("."), get_code("decimal")).otherwise(
        get_code("integer")
    )
    return (
        when(field.isNull() | (field == ""), get_code("empty"))
        .when(field.isin(*fields.MISSING_VALUE_TOKENS), get_code("token"))
        .when(fields.is_number(field), numeric_code)
        .when(fields.parse_date(field).isNotNull(), get_code("date"))
        .otherwise(get_code("text"))
    )


def _class_counts(export: DataFrame) -> DataFrame:
    classes = export.select(
        *[_classify_field(column(name)).alias(name) for name in export.columns]
    )

    def count_by_class(name: str) -> Column:
        counts = [
            count_if(column(name) == code).alias(f"{label}_fields")
            for code, label in enumerate(_FIELD_CLASSES)
        ]
        return struct(lit(name).alias("column_name"), *counts)

    return classes.agg(array(*map(count_by_class, export.columns)).alias("all")).select(
        inline("all")
    )


def _inferred_type() -> Column:
    integers, decimals, dates, texts = (
        col(f"{label}_fields") for label in _FIELD_CLASSES[2:]
    )
    non_missing = integers + decimals + dates + texts
    return (
        when(non_missing == 0, "empty")
        .when(non_missing == integers, "integer")
        .when(non_missing == integers + decimals, "decimal")
        .when(non_missing == dates, "date")
        .otherwise("text")
    )


def read_typed(export: DataFrame, schema: StructType) -> DataFrame:
    """Parse the export's fields according to ``schema``, returning null where parsing fails.

    Adds ``bad_columns``, the names of the fields that failed to parse (null if none), and ``raw``,
    a struct of the original fields.
    """
    check_names(schema.names, export.columns)
    typed = export.select(
        *[fields.parse_field(column(f.name), f.dataType).alias(f.name) for f in schema],
        struct(*columns(schema.names)).alias("raw"),
    )
    malformed = {
        name: column(name).isNull() & (col("raw")[name] != "") for name in schema.names
    }
    return typed.select(
        *columns(schema.names),
        concat_matching_names(malformed).alias("bad_columns"),
        "raw",
    )


def validate_export(
    table: DataFrame, export: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Return the typed rows whose occurrence counts differ between a table and its export."""
    check_names(names, table.columns, export.columns)
    table = table.select(*columns(names))
    return (
        unkeyed_diff(table, read_typed(export, table.schema), names)
        .select(*columns(names), "old_rows", "new_rows")
        .toDF(*names, "table_rows", "export_rows")
    )
