"""Skew-resistant joins for inputs where one key holds a large share of the rows.

Adaptive query execution (AQE) cannot split skewed partitions in a full outer join, which table
comparisons require. Instead, only the :mod:`.hot_keys` are salted: each side's rows for a hot key
are split into slices, and each pair of left and right slices is joined in a separate task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tieout.functions.columns import all_of, column, columns, all_not_null
from tieout.functions.values import contains_float, contains_map, identity_text
from tieout.operators.hot_keys import NO_HOT_KEYS, HotKeys, find_hot_keys
from tieout.session import can_broadcast, get_shuffle_partitions

_NUMBERS_PER_BLOCK = 1 << 16
# Joined rows with more duplicates than this are exploded across tasks after a shuffle.
_MAX_LOCAL_COPIES = 64

RowFilter = Callable[[DataFrame], DataFrame]


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    hot_keys: HotKeys | None = None,
    sift: RowFilter | None = None,
) -> DataFrame:
    """Run an inner, left, right or full ``left.join(right, keys, how)``, salting the hot keys.

    Without hot keys this is a plain join, so bucketed inputs are not shuffled.

    Args:
        null_safe: whether to compare join keys with null-safe equality.
        hot_keys: previously sampled hot keys to reuse, or ``NO_HOT_KEYS`` to skip sampling.
        sift: a row-wise transformation, such as a filter, applied to the joined rows. It must
            preserve their columns. Exact duplicates under a key in ``HotKeys.crowded`` are
            processed once and replicated afterwards, so a million duplicates on each side cost
            one comparison.
    """
    if how not in ("inner", "left", "right", "full"):
        raise ValueError(f"unknown kind of join: {how!r}")
    inputs = left, right, keys
    hot = find_hot_keys(*inputs) if hot_keys is None else hot_keys.confirmed(*inputs)
    if sift is None:
        return _join(left, right, keys, how, null_safe, hot)
    skewed = hot.crowded(null_safe)
    if not skewed:
        return sift(_join(left, right, keys, how, null_safe, hot))
    (left_skewed, left), (right_skewed, right) = skewed.split(left, keys), skewed.split(
        right, keys
    )
    regular_df = sift(_join(left, right, keys, how, null_safe, hot))
    skewed_df = _join_distinct_rows(
        left_skewed, right_skewed, keys, null_safe, skewed, sift
    )
    return regular_df.union(skewed_df.select(*columns(regular_df.columns)))


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Run a balanced left or inner join with a lookup table that has at most a few rows per key."""
    hot = _find_lookup_hot_keys(df, lookup_df, keys)
    return balanced_join(df, lookup_df, keys, how, null_safe=null_safe, hot_keys=hot)


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``. Keys containing a null never match."""
    return _filter_by_keys(df, other, keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other``. Keys containing a null never match."""
    return _filter_by_keys(df, other, keys, "left_anti")


def explode_range(
    df: DataFrame,
    first: Column,
    last: Column,
    name: str,
    partition_by: Sequence[Column],
) -> DataFrame:
    """Repeat each row for every number from ``first`` to ``last`` inclusive, as column ``name``.

    One row may expand to billions, so the range is first split into blocks (``_block``), and the
    rows are repartitioned by ``partition_by`` and block.
    """
    block_size = _NUMBERS_PER_BLOCK
    block_start = col("_block")
    numbers = sequence(
        greatest(first, block_start), least(last, block_start + block_size - 1)
    )
    return (
        df.withColumn(
            "_block",
            explode(sequence(first - first % block_size, last, lit(block_size))),
        )
        # An explicit partition count stops AQE from coalescing partitions before they expand.
        .repartition(
            get_shuffle_partitions(df.sparkSession), *partition_by, block_start
        ).withColumn(name, explode(numbers))
    )


def _find_lookup_hot_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> HotKeys:
    """Find hot keys in ``df``, unless broadcasting ``lookup_df`` avoids the shuffle altogether."""
    return (
        NO_HOT_KEYS
        if can_broadcast(lookup_df)
        else find_hot_keys(df, None, keys).current()
    )


def _filter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    distinct_keys = other.select(*columns(keys)).filter(all_not_null(keys)).distinct()
    hot = _find_lookup_hot_keys(df, distinct_keys, keys)
    return _salted_join(df, distinct_keys, keys, how, False, hot).select(
        *columns(df.columns)
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool,
    hot: HotKeys,
) -> DataFrame:
    value_cols = [name for name in [*left.columns, *right.columns] if name not in keys]
    joined = _salted_join(left, right, keys, how, null_safe, hot)
    if hot and how != "inner":
        # A row is only replicated if the sample found matches for it, so a replica joined to an
        # empty slice must not be reported as unmatched.
        left_copied = col("_left_copied")
        right_copied = col("_right_copied")
        is_matched = left_copied.isNotNull() & right_copied.isNotNull()
        joined = joined.filter(is_matched | ~coalesce(left_copied, right_copied))

    def coalesce_key(index: int, name: str) -> Column:
        if how in ("inner", "left"):
            return column(name)
        return coalesce(column(name), col(f"_right_key_{index}")).alias(name)

    return joined.select(
        *[coalesce_key(*key) for key in enumerate(keys)], *columns(value_cols)
    )


def _join_distinct_rows(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    null_safe: bool,
    hot: HotKeys,
    sift: RowFilter,
) -> DataFrame:
    """Join the deduplicated inputs, apply ``sift``, then restore each result's duplicates."""

    def count_duplicates(df: DataFrame, name: str) -> DataFrame:
        if not contains_float(df.schema):
            return df.groupBy(*columns(df.columns)).agg(count("*").alias(name))
        # Grouping on the raw values would normalize -0.0 to 0.0.
        row = struct(*columns(df.columns))
        groups = df.groupBy(identity_text(row, df.schema))
        return groups.agg(F.first(row).alias("row"), count("*").alias(name)).select(
            "row.*", name
        )

    deduplicated = count_duplicates(left, "_left_copies"), count_duplicates(
        right, "_right_copies"
    )
    joined = sift(_join(*deduplicated, keys, "inner", null_safe, hot))
    one = lit(1).cast("bigint")
    copies = col("_left_copies") * col("_right_copies")
    is_small = copies <= _MAX_LOCAL_COPIES
    local_df = joined.filter(is_small).withColumn(
        "_copy", explode(sequence(one, copies))
    )
    shuffled_df = explode_range(
        joined.filter(~is_small), one, copies, "_copy", _hashable_columns(joined)
    )
    return local_df.unionByName(shuffled_df.drop("_block"))


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool,
    hot: HotKeys,
) -> DataFrame:
    right_key_aliases = {name: f"_right_key_{index}" for index, name in enumerate(keys)}
    conditions = [
        column(name).eqNullSafe(col(alias)) if null_safe else column(name) == col(alias)
        for name, alias in right_key_aliases.items()
    ]
    # A sort-merge join sorts fastest when its leading key column decides most comparisons.
    conditions.insert(0, conditions.pop(hot.most_varied))
    if hot:
        left = _salt_rows(left, keys, hot, "left", "right", null_safe)
        right = _salt_rows(right, keys, hot, "right", "left", null_safe)
        conditions.append(col("_left_slice") == col("_right_meets"))
        conditions.append(col("_left_meets") == col("_right_slice"))
    return left.join(
        right.withColumnsRenamed(right_key_aliases), all_of(conditions), how
    )


def _salt_rows(
    df: DataFrame,
    keys: Sequence[str],
    hot: HotKeys,
    side: str,
    other_side: str,
    null_safe: bool,
) -> DataFrame:
    """Assign each row to one slice on its side and replicate it for each slice on the other side.

    The salt is derived from the row's content and input partition, never from its position or a
    random number. A task retried after an executor loss therefore assigns the same salts, and
    exact duplicates stay as spread out as they were in the input.
    """
    own_slices = col(f"_{side}_slices")
    other_slices = col(f"_{other_side}_slices")
    salt = pmod(xxhash64(spark_partition_id(), *_hashable_columns(df)), own_slices)
    can_match = lit(True) if null_safe else all_not_null(keys)
    num_replicas = coalesce(when(can_match, other_slices), lit(1))
    salted = hot.attach(df, keys, "left").select(
        *columns(df.columns),
        when(own_slices > 1, salt.cast("int")).otherwise(0).alias(f"_{side}_slice"),
        (num_replicas > 1).alias(f"_{side}_copied"),
        sequence(lit(0), num_replicas - 1).alias(f"_{side}_meets"),
    )
    salted = salted.withColumn(f"_{side}_meets", explode(f"_{side}_meets"))
    if not hot.multiplies:
        return salted
    salt_cols = (
        ["_left_slice", "_left_meets"]
        if side == "left"
        else ["_right_meets", "_right_slice"]
    )
    # An explicit partition count stops AQE from coalescing partitions before they expand.
    return salted.repartition(
        get_shuffle_partitions(df.sparkSession), *columns([*keys, *salt_cols])
    )


def _hashable_columns(df: DataFrame) -> list[Column]:
    return [
        column(field.name) for field in df.schema if not contains_map(field.dataType)
    ]
