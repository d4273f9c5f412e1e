"""Record matching for rows and documents whose key has changed."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    count_if,
    explode,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

from tieout.functions.columns import any_of, column, columns, all_not_null
from tieout.operators.joins import balanced_join, lookup
from tieout.operators.pairing import IS_OLD, count_by_side, side_counts, union_sides
from tieout.sources.scratch import stage
from tieout.validation import check_columns, check_names


def find_rekeyed_rows(
    old: DataFrame, new: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return value tuples shared by exactly one old-only and one new-only key, with both keys."""
    check_columns(keys, values, old.columns, new.columns)
    unmatched_keys = stage(one_sided_keys(old, new, keys).drop(IS_OLD), "keys")
    has_value = any_of(value.isNotNull() for value in columns(values))
    rows = union_sides(old, new, [*keys, *values]).filter(has_value)
    unmatched_rows = lookup(rows, unmatched_keys, keys, "inner")

    def get_single_key(on_side: Column) -> Column:
        key = when(on_side, struct(*columns(keys)))
        return when(F.min(key) == F.max(key), F.min(key))

    return (
        unmatched_rows.groupBy(*columns(values))
        .agg(
            get_single_key(col(IS_OLD)).alias("_old"),
            get_single_key(~col(IS_OLD)).alias("_new"),
        )
        .filter(all_not_null(["_old", "_new"]))
        .select(
            *[col("_old")[name].alias(f"old_{name}") for name in keys],
            *[col("_new")[name].alias(f"new_{name}") for name in keys],
            *columns(values),
        )
    )


def find_moved_groups(
    old: DataFrame, new: DataFrame, scope: str, ref: str, amount: str
) -> DataFrame:
    """Return each ``ref`` that was removed from exactly one ``scope`` and added to exactly one other.

    The result includes both scopes, with the row count and total ``amount`` for each.
    """
    check_columns([scope, ref], [amount], old.columns, new.columns)
    unmatched_groups = (
        union_sides(old, new, [scope, ref, amount])
        .filter(all_not_null([scope, ref]))
        .groupBy(*columns([scope, ref]))
        .agg(*side_counts(), F.sum(column(amount)).alias("total"))
        .filter("old_rows = 0 OR new_rows = 0")
    )

    def get_single_group(side: str) -> Column:
        has_rows = col(f"{side}_rows") > 0
        group = struct(
            column(scope).alias(f"{side}_{scope}"),
            f"{side}_rows",
            col("total").alias(f"{side}_total"),
        )
        return when(count_if(has_rows) == 1, F.max(when(has_rows, group))).alias(
            f"_{side}"
        )

    return (
        unmatched_groups.groupBy(column(ref))
        .agg(get_single_group("old"), get_single_group("new"))
        .filter(all_not_null(["_old", "_new"]))
        .select(column(ref), "_old.*", "_new.*")
    )


def one_sided_keys(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct non-null keys found on only one side, indicated by ``_is_old``."""
    check_names(keys, old.columns, new.columns)
    key_not_null = all_not_null(keys)
    return (
        count_by_side(old.filter(key_not_null), new.filter(key_not_null), keys)
        .filter("old_rows = 0 OR new_rows = 0")
        .select(*columns(keys), (col("old_rows") > 0).alias(IS_OLD))
    )


def near_key_matches(
    old: DataFrame, new: DataFrame, scope: Sequence[str], ref: str
) -> DataFrame:
    """Return all old-only and new-only ``ref`` pairs in the same ``scope`` within edit distance 1.

    Leading and trailing spaces and ASCII case are ignored. References are joined on wildcard
    patterns that only near matches share, so cost scales with the match count, not the scope size.
    """
    normalized = translate(trim(column(ref)), ascii_lowercase, ascii_uppercase)
    unmatched_keys = stage(one_sided_keys(old, new, [*scope, ref]), "documents")

    def explode_patterns(side: str, on_side: Column) -> DataFrame:
        return (
            unmatched_keys.filter(on_side)
            .select(
                *columns(scope),
                column(ref).alias(f"{side}_ref"),
                normalized.alias(f"_{side}"),
            )
            .withColumn("_pattern", explode(_wildcard_patterns(col(f"_{side}"))))
        )

    candidates = balanced_join(
        explode_patterns("old", col(IS_OLD)),
        explode_patterns("new", ~col(IS_OLD)),
        [*scope, "_pattern"],
    )
    distance = levenshtein("_old", "_new").alias("distance")
    return (
        candidates.select(*columns(scope), "old_ref", "new_ref", distance)
        .filter("distance <= 1")
        .distinct()
    )


def _wildcard_patterns(text: Column) -> Column:
    """Hash each variant of ``text`` with one wildcard inserted or substituted for a character."""

    def hash_variants(num_replaced: int) -> Column:
        return transform(
            sequence(lit(0), length(text)),
            lambda pos: xxhash64(left(text, pos), substr(text, pos + num_replaced + 1)),
        )

    return array_union(hash_variants(0), hash_variants(1))
