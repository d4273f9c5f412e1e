"""Classify data integrity violations as introduced, inherited or repaired by a load."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    lit,
    posexplode,
    when,
)

from tieout.functions.columns import column, columns, all_not_null
from tieout.operators.pairing import align_column_types
from tieout.sources.tables import write_table
from tieout.validation import check_columns, check_names


def count_sequence_gaps(name: str) -> Column:
    """Build a rule that counts the integers missing between 1 and the column's maximum."""
    sequence_number = when(column(name) >= 1, column(name))
    return F.max(sequence_number) - count_distinct(sequence_number)


def count_duplicates(name: str) -> Column:
    """Build a rule that counts duplicate non-null values, excluding first occurrences."""
    return count(column(name)) - count_distinct(column(name))


def nulls(name: str) -> Column:
    """Build a rule that counts null values."""
    return count_if(column(name).isNull())


def mixed(name: str) -> Column:
    """Build a rule that counts inconsistent values: the distinct count minus one."""
    return count_distinct(column(name)) - 1


def find_regressions(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    rules: Mapping[str, Column],
    result_path: str,
) -> DataFrame:
    """Write and return one row per document and ``rule`` with a violation on either side.

    A document is a group of rows with the same ``keys``; rows with a null key column are ignored.
    A rule is an aggregate that counts a document's violations, with null or negative results
    treated as 0. ``old_faults`` and ``new_faults`` are null if the document is missing on that
    side. ``verdict`` is new_document, missed_document, introduced, repaired or inherited. Each side
    is aggregated once before the join, so very large documents do not skew it.
    """
    check_columns(keys, list(rules))
    check_names(keys, old.columns, new.columns)
    counts = array(*[greatest(rule.cast("bigint"), lit(0)) for rule in rules.values()])
    old_agg, new_agg = (
        df.filter(all_not_null(keys)).groupBy(*columns(keys)).agg(counts.alias(name))
        for df, name in zip(
            align_column_types(old, new, keys), ("_old", "_new"), strict=True
        )
    )
    old_count = get("_old", col("_index"))
    new_count = get("_new", col("_index"))
    verdict = (
        when(old_count.isNull(), "new_document")
        .when(new_count.isNull(), "missed_document")
        .when(old_count == 0, "introduced")
        .when(new_count == 0, "repaired")
        .otherwise("inherited")
    )
    violations = (
        old_agg.join(new_agg, list(keys), "full")
        .select("*", posexplode(lit(list(rules))).alias("_index", "_rule"))
        .filter(greatest(old_count, new_count) > 0)
        .select(*columns(keys), "_rule", old_count, new_count, verdict)
        .toDF(*keys, "rule", "old_faults", "new_faults", "verdict")
    )
    return write_table(violations, result_path)
