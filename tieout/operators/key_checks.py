"""Data quality checks for the keys used to compare tables."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    grouping,
    lit,
    struct,
    when,
)

from tieout.functions.columns import (
    any_of,
    column,
    columns,
    key_text,
    concat_matching_names,
    all_not_null,
)
from tieout.operators.pairing import count_by_side, union_sides, union_all
from tieout.sources.tables import small_table
from tieout.validation import check_columns, check_names

_SIDES = ("old", "new")


def duplicate_keys(
    old: DataFrame, new: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Count rows, distinct versions and join pairs for non-null keys duplicated on either side."""
    check_columns(keys, values, old.columns, new.columns)
    key_not_null = all_not_null(keys)
    return (
        count_by_side(
            old.filter(key_not_null), new.filter(key_not_null), [*keys, *values]
        )
        .groupBy(*columns(keys))
        .agg(
            *[F.sum(f"{side}_rows").alias(f"{side}_rows") for side in _SIDES],
            *[
                count_if(col(f"{side}_rows") > 0).alias(f"{side}_versions")
                for side in _SIDES
            ],
        )
        .filter("old_rows > 1 OR new_rows > 1")
        .withColumn("pairs", col("old_rows") * col("new_rows"))
    )


def null_keys(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each side's keys that contain a null, with their row counts on both sides."""
    check_names(keys, old.columns, new.columns)
    key_has_null = ~all_not_null(keys)
    side_structs = [
        struct(
            lit(side).alias("side"),
            col(f"{side}_rows").alias("row_count"),
            col(f"{other_side}_rows").alias("other_side_rows"),
        )
        for side, other_side in (_SIDES, reversed(_SIDES))
    ]
    null_columns = concat_matching_names({name: column(name).isNull() for name in keys})
    return (
        count_by_side(old.filter(key_has_null), new.filter(key_has_null), keys)
        .withColumn("_view", explode(array(*side_structs)))
        .filter("_view.row_count > 0")
        .select(
            "_view.side",
            *columns(keys),
            null_columns.alias("null_columns"),
            "_view.row_count",
            "_view.other_side_rows",
        )
    )


def key_text_collisions(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return distinct keys that render as the same string and so look identical in a report."""
    check_names(keys, old.columns, new.columns)
    # A string can only be split into key fields in a few ways, so the window partitions are small.
    key_count = count("*").over(Window.partitionBy("key_text"))
    return (
        union_sides(old, new, keys)
        .select(*columns(keys))
        .distinct()
        .withColumn("key_text", key_text(keys))
        .withColumn("keys_sharing", key_count)
        .filter("keys_sharing > 1")
    )


def candidate_keys(old: DataFrame, new: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return uniqueness and null statistics per side for each non-empty subset of ``names``."""
    check_names(names, old.columns, new.columns)
    aliases = {name: f"field_{index}" for index, name in enumerate(names)}
    subsets = [
        subset for size in range(len(names)) for subset in combinations(names, size + 1)
    ]
    in_subset = {name: grouping(alias) == 0 for name, alias in aliases.items()}
    has_null = any_of(
        in_subset[name] & col(alias).isNull() for name, alias in aliases.items()
    )
    group_counts = (
        count_by_side(old, new, names)
        .toDF(*aliases.values(), *_SIDES)
        .groupingSets(
            [[aliases[name] for name in subset] for subset in subsets],
            *aliases.values(),
        )
        .agg(
            concat_matching_names(in_subset).alias("key_columns"),
            has_null.alias("holds_null"),
            *[F.sum(side).alias(side) for side in _SIDES],
        )
        .select("key_columns", "holds_null", *_SIDES)
    )
    # Add a zero-count group per subset so that empty tables still produce result rows.
    zero_counts = small_table(
        old.sparkSession,
        [(",".join(subset), False, 0, 0) for subset in subsets],
        "key_columns string, holds_null boolean, old bigint, new bigint",
    )
    non_null_rows = when(col("holds_null"), 0).otherwise(col("rows"))
    return (
        union_all([group_counts, zero_counts])
        .unpivot(["key_columns", "holds_null"], list(_SIDES), "side", "rows")
        .groupBy("side", "key_columns")
        .agg(
            F.sum(col("rows") - non_null_rows).alias("null_rows"),
            count_if(non_null_rows > 0).alias("distinct_keys"),
            F.sum(when(non_null_rows > 1, non_null_rows).otherwise(0)).alias(
                "repeated_rows"
            ),
            F.max(non_null_rows).alias("largest_group"),
        )
    )
