"""Aggregate metrics on how much two tables differ, and where, without row-level output."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_and,
    bool_or,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    log2,
    sequence,
    struct,
    when,
)

from tieout.functions.cells import CHANGED, MISSED, NEW
from tieout.functions.columns import column, columns, all_not_null, sum_of, total
from tieout.operators.crowds import (
    Crowd,
    cell_counts,
    join_value_counts,
    pair_and_split_hot_keys,
)
from tieout.operators.hot_keys import NO_HOT_KEYS
from tieout.operators.joins import balanced_join, lookup
from tieout.operators.pairing import (
    NEW_ROW,
    OLD_ROW,
    cells_of,
    count_by_side,
    side_counts,
    union_sides,
    union_all,
)
from tieout.operators.rules import ENTRY, by_cell
from tieout.sources.scratch import stage
from tieout.validation import check_columns

EQUAL = "Equal"
OUTCOMES = (NEW, MISSED, EQUAL, CHANGED)


def verdict(
    old: DataFrame, new: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return one row with the row, pair and difference counts needed to sign off a load."""
    pairs, hot_data = pair_and_split_hot_keys(old, new, keys, values, "full")
    has_old = col(OLD_ROW).isNotNull()
    has_new = col(NEW_ROW).isNotNull()
    diff_count = sum_of(cell.differs.cast("bigint") for cell in cells_of(pairs, values))
    partial_counts = [
        union_sides(old, new, []).agg(*side_counts()),
        pairs.agg(
            count_if(has_old & has_new).alias("pairs"),
            count_if(has_old & has_new & (diff_count == 0)).alias("equal_pairs"),
            count_if(~has_new).alias("old_only_rows"),
            count_if(~has_old).alias("new_only_rows"),
            F.sum(diff_count).alias("differing_cells"),
        ),
    ]
    if hot_data:
        row_counts = (
            hot_data.rows(values).groupBy("key", "identities").agg(*side_counts())
        )
        hot_cell_counts = cell_counts(hot_data.value_counts(values))
        partial_counts += [
            row_counts.groupBy("key").agg(
                (F.sum("old_rows") * F.sum("new_rows")).alias("pairs"),
                F.sum(col("old_rows") * col("new_rows")).alias("equal_pairs"),
            ),
            hot_cell_counts.select(
                expr("filled + emptied + changed").alias("differing_cells")
            ),
        ]
    count_cols = [*partial_counts[0].columns, *partial_counts[1].columns]
    tables_match = expr("differing_cells + old_only_rows + new_only_rows = 0")
    return (
        union_all(partial_counts)
        .agg(*[total(name).alias(name) for name in count_cols])
        .withColumn("agrees", tables_match)
    )


def difference_counts(
    old: DataFrame, new: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Count differing cells and distinct keys per value column and change type."""
    pairs, hot_data = pair_and_split_hot_keys(old, new, keys, values, "full")
    counts = by_cell(pairs, cells_of(pairs, values)).select(
        *columns(keys), f"{ENTRY}.column_name", f"{ENTRY}.type", lit(1).cast("bigint")
    )
    if hot_data:
        count_cols = {NEW: "filled", MISSED: "emptied", CHANGED: "changed"}
        by_type = [
            struct(lit(t), col(count_cols[t]).alias("cells")) for t in count_cols
        ]
        hot_cells = cell_counts(hot_data.value_counts(values))
        counts = counts.union(
            hot_cells.select("key.*", "column_name", inline(array(*by_type)))
        )
    key_aliases = [f"key_{index}" for index in range(len(keys))]
    return (
        counts.toDF(*key_aliases, "column_name", "type", "cells")
        .filter("cells > 0")
        .groupBy("column_name", "type", *key_aliases)
        .agg(F.sum("cells").alias("cells"))
        .groupBy("column_name", "type")
        .agg(F.sum("cells").alias("cell_count"), F.count("*").alias("key_count"))
    )


def transitions(
    old: DataFrame, new: DataFrame, keys: Sequence[str], col_name: str
) -> DataFrame:
    """Count row pairs per transition from ``old_<col_name>`` to ``new_<col_name>``, as strings.

    ``share`` is the fraction of all pairs with that old value. Null is treated as a distinct value.
    """
    pairs, hot_data = pair_and_split_hot_keys(old, new, keys, [col_name], "inner")
    (cell,) = cells_of(pairs, [col_name])
    value_pairs = pairs.select(cell.old_shown, cell.new_shown, lit(1).cast("bigint"))
    if hot_data:
        value_counts = stage(hot_data.value_counts([col_name], by_text=True), "crowd")
        joined = join_value_counts(value_counts, value_counts)
        value_pairs = value_pairs.union(joined.select("old_text", "new_text", "pairs"))
    by_transition = value_pairs.toDF("old", "new", "pairs").groupBy("old", "new")
    transition_counts = stage(
        by_transition.agg(F.sum("pairs").alias("pairs")), "transitions"
    )
    totals = transition_counts.groupBy("old").agg(F.sum("pairs").alias("from_old"))
    return lookup(transition_counts, totals, ["old"], "inner", null_safe=True).select(
        col("old").alias(f"old_{col_name}"),
        col("new").alias(f"new_{col_name}"),
        "pairs",
        (col("pairs") / col("from_old")).alias("share"),
    )


def change_patterns(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    account_col: str,
) -> DataFrame:
    """Count row pairs and distinct accounts per pattern of columns that change together.

    A pattern has one character per value column: N (null to value), M (value to null), C (changed)
    or a hyphen (unchanged). ``account_col`` must be one of the key columns.
    """
    pairs, hot_data = pair_and_split_hot_keys(old, new, keys, values, "inner")
    codes = [
        _change_code(cell.old.isNotNull(), cell.new.isNotNull(), ~cell.differs)
        for cell in cells_of(pairs, values)
    ]
    patterns = pairs.select(concat(*codes), column(account_col), lit(1).cast("bigint"))
    if hot_data:
        hot_counts = _hot_key_patterns(hot_data, values)
        patterns = patterns.union(
            hot_counts.select("pattern", col("key")[account_col], "pairs")
        )
    return (
        patterns.toDF("pattern", "account", "pairs")
        .groupBy("pattern")
        .agg(F.sum("pairs").alias("pairs"), count_distinct("account").alias("accounts"))
    )


def _change_code(has_old: Column, has_new: Column, is_equal: Column) -> Column:
    return (
        when(is_equal | ~(has_old | has_new), "-")
        .when(~has_old, "N")
        .when(~has_new, "M")
        .otherwise("C")
    )


def _hot_key_patterns(hot_data: Crowd, values: Sequence[str]) -> DataFrame:
    """Count ``pairs`` per ``key`` and ``pattern`` from each key's distinct rows and their counts.

    Each key uses either a join or inclusion-exclusion, whichever produces fewer intermediate rows.
    Both strategies are exact.
    """
    counts = stage(
        hot_data.rows(values).groupBy("key", "identities").agg(*side_counts()), "crowd"
    )
    join_size = count_if(col("old_rows") > 0).cast("double") * count_if(
        col("new_rows") > 0
    )
    has_high_fanout = log2(join_size / F.count("*")) > len(values)
    high_fanout_keys = stage(
        counts.groupBy("key").agg(has_high_fanout.alias("varied")).filter("varied"),
        "keys",
    )
    low_fanout = counts.join(high_fanout_keys, "key", "left_anti")
    patterns = _patterns_by_join(
        low_fanout.withColumnRenamed("identities", "value"), len(values)
    )
    if high_fanout_keys.isEmpty():
        return patterns
    return patterns.union(
        _patterns_by_inclusion_exclusion(
            counts.join(high_fanout_keys, "key", "left_semi"), values
        )
    )


def _patterns_by_join(row_counts: DataFrame, num_cols: int) -> DataFrame:
    """Count patterns by joining each key's distinct old and new rows, weighted by row count."""
    sides = [
        (col("old_value")[index], col("new_value")[index]) for index in range(num_cols)
    ]
    codes = [
        _change_code(old.isNotNull(), new.isNotNull(), old.eqNullSafe(new))
        for old, new in sides
    ]
    joined = join_value_counts(row_counts, row_counts, ["key"])
    return joined.select("key", concat(*codes).alias("pattern"), "pairs")


def _patterns_by_inclusion_exclusion(
    row_counts: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Count patterns by inclusion-exclusion over column subsets, avoiding a pairwise row join.

    Grouping on a subset counts the pairs that are equal in *at least* those columns. Alternating
    sums over its supersets then give the pairs that are equal in *exactly* those columns.
    Subsets are encoded as bitmasks.
    """
    bits = [1 << index for index in range(len(values))]

    def has_bit(mask_col: str, bit: int) -> Column:
        return col(mask_col).bitwiseAND(bit) != 0

    def explode_submasks(mask_col: str) -> Column:
        candidates = sequence(lit(0), col(mask_col))
        return explode(F.filter(candidates, lambda x: x.bitwiseAND(col(mask_col)) == x))

    fields = [col("identities")[index] for index in range(len(values))]
    non_null_mask = sum_of(
        field.isNotNull().cast("int") * bit for field, bit in zip(fields, bits)
    )
    masked = array(
        *[when(has_bit("shared", bit), field) for field, bit in zip(fields, bits)]
    )
    groups = stage(
        row_counts.withColumn("filled", non_null_mask)
        .withColumn("shared", explode_submasks("filled"))
        .groupBy("key", "shared", masked.alias("shown"), "filled")
        .agg(F.sum("old_rows").alias("old_rows"), F.sum("new_rows").alias("new_rows")),
        "patterns",
    )
    on = ["key", "shared", "shown"]
    old, new = [
        groups.filter(f"{side}_rows > 0").selectExpr(
            *on, f"filled AS {side}_filled", f"{side}_rows"
        )
        for side in ("old", "new")
    ]
    inclusive_counts = (
        balanced_join(old, new, on, hot_keys=NO_HOT_KEYS)
        .groupBy("key", "shared", "old_filled", "new_filled")
        .agg(F.sum(col("old_rows") * col("new_rows")).alias("pairs"))
    )
    sign = 1 - 2 * (bit_count(col("shared") - col("equal")) % 2)
    codes = [
        _change_code(
            has_bit("old_filled", b), has_bit("new_filled", b), has_bit("equal", b)
        )
        for b in bits
    ]
    return (
        inclusive_counts.withColumn("equal", explode_submasks("shared"))
        .groupBy("key", concat(*codes).alias("pattern"))
        .agg(F.sum(sign * col("pairs")).alias("pairs"))
        .filter("pairs > 0")
    )


def key_outcomes(
    old: DataFrame, new: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return each key's ``outcome``: New, Missed, Equal (same distinct rows) or Changed.

    Rows with a null in any key column are ignored.
    """
    check_columns(keys, values, old.columns, new.columns)
    key_not_null = all_not_null(keys)
    row_counts = count_by_side(
        old.filter(key_not_null), new.filter(key_not_null), [*keys, *values]
    )
    in_old = col("old_rows") > 0
    in_new = col("new_rows") > 0
    outcome = (
        when(~bool_or(in_old), NEW)
        .when(~bool_or(in_new), MISSED)
        .when(bool_and(in_old & in_new), EQUAL)
        .otherwise(CHANGED)
    )
    return row_counts.groupBy(*columns(keys)).agg(outcome.alias("outcome"))


def match_rates(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    account_col: str,
) -> DataFrame:
    """Return key counts by outcome and the Equal fraction, by the key column ``account_col``."""
    counts = {outcome: count_if(col("outcome") == outcome) for outcome in OUTCOMES}
    return (
        key_outcomes(old, new, keys, values)
        .groupBy(column(account_col))
        .agg(
            *[
                count.alias(f"{outcome.lower()}_keys")
                for outcome, count in counts.items()
            ],
            (counts[EQUAL] / F.count("*")).alias("match_rate"),
        )
    )
