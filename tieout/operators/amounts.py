"""Reconcile amounts: compute control totals and find changes that need review."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    concat,
    conv,
    desc,
    exists,
    greatest,
    left,
    length,
    lit,
    md5,
    nth_value,
    overlay,
    replace,
    reverse,
    row_number,
    sequence,
    struct,
    substr,
    when,
)
from pyspark.sql.types import DecimalType

from tieout.functions.columns import (
    any_of,
    column,
    columns,
    key_text,
    all_not_null,
    total,
)
from tieout.operators.crowds import pair_and_split_hot_keys
from tieout.operators.hot_keys import NO_HOT_KEYS
from tieout.operators.ordering import top_n_per_group, with_running_totals
from tieout.operators.pairing import (
    IS_OLD,
    cells_of,
    pair_latest_rows,
    pair_rows,
    union_sides,
    union_all,
)
from tieout.sources.scratch import stage
from tieout.validation import check_columns

_DECIMAL_SHIFT_FACTORS = (10, 100, 1000)
_DRAW_HEX_DIGITS = 12


def amount_bridge(
    old: DataFrame, new: DataFrame, keys: Sequence[str], amount: str, account: str
) -> DataFrame:
    """Reconcile the old total to the new total, per ``account`` (a key column) and overall.

    Every row satisfies ``old_total + new_amount - missed_amount + changed_amount = new_total``.
    Each input row is counted once, so duplicate keys cause no fan-out.
    """
    check_columns(keys, [amount], old.columns, new.columns)
    unioned = union_sides(old, new, [*keys, amount])
    is_old = F.col(IS_OLD)
    key_totals = unioned.groupBy(*columns(keys)).agg(
        total(when(is_old, column(amount))).alias("_before"),
        total(when(~is_old, column(amount))).alias("_after"),
        (all_not_null(keys) & bool_or(is_old) & bool_or(~is_old)).alias("_shared"),
    )
    old_total = F.col("_before")
    new_total = F.col("_after")
    is_matched = F.col("_shared")
    measures = {
        "old_total": old_total,
        "new_amount": when(~is_matched, new_total),
        "missed_amount": when(~is_matched, old_total),
        "changed_amount": when(is_matched, new_total - old_total),
        "new_total": new_total,
    }
    amount_type = unioned.schema[amount].dataType

    def sum_measure(name: str, measure: Column) -> Column:
        if isinstance(amount_type, DecimalType):
            return total(measure).cast(DecimalType(38, amount_type.scale)).alias(name)
        return total(measure).alias(name)

    account_totals = key_totals.groupBy(column(account)).agg(
        *[sum_measure(*item) for item in measures.items()]
    )
    grand_total = account_totals.agg(
        *[sum_measure(name, F.col(name)) for name in measures]
    )
    return union_all(
        [
            account_totals.select(lit("account").alias("level"), "*"),
            grand_total.withColumn("level", lit("total")),
        ]
    )


def largest_changes(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    amount: str,
    account: str,
    size: int = 10,
) -> DataFrame:
    """Return the ``size`` largest distinct changes in ``amount`` per ``account`` (a key column)."""
    pairs, hot_rows = pair_and_split_hot_keys(old, new, keys, [amount], "inner")
    if hot_rows:
        extremes = [
            _extreme_amounts_per_key(df, keys, amount, size)
            for df in (hot_rows.old, hot_rows.new)
        ]
        pairs = pairs.union(
            pair_rows(*extremes, keys, [amount], "inner", hot_keys=NO_HOT_KEYS)
        )
    (cell,) = cells_of(pairs, [amount])
    old_name = f"old_{amount}"
    new_name = f"new_{amount}"
    detail_cols = columns(
        [*(name for name in keys if name != account), old_name, new_name]
    )
    changes = (
        pairs.filter(cell.changed)
        .select(*columns(keys), cell.old.alias(old_name), cell.new.alias(new_name))
        .distinct()
        .withColumn("delta", column(new_name) - column(old_name))
    )
    ranked = top_n_per_group(
        changes, [account], [F.abs("delta").desc(), *detail_cols], size
    )
    return ranked.select(column(account), "position", *detail_cols, "delta")


def find_entry_errors(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    amount: str,
    recency: Sequence[str],
) -> DataFrame:
    """Find likely data entry errors in a decimal ``amount`` by comparing each key's latest rows.

    ``slip`` is the first matching error type: sign_flip, point_shift (up to three decimal places),
    swapped_digits (adjacent digits transposed) or last_digit (off by the smallest unit).
    """
    pairs = pair_latest_rows(old, new, keys, [amount], recency)
    (cell,) = cells_of(pairs, [amount])
    changes = pairs.filter(cell.changed).select(
        *columns(keys), cell.old.alias(f"old_{amount}"), cell.new.alias(f"new_{amount}")
    )
    before, after = columns(changes.columns[-2:])
    old_digits, new_digits = (
        replace(col.cast("string"), lit(".")) for col in (before, after)
    )

    def is_transposed_at(position: Column) -> Column:
        digit_pair = substr(old_digits, position, lit(2))
        return overlay(old_digits, reverse(digit_pair), position) == new_digits

    is_shifted = any_of(
        (before * factor == after) | (after * factor == before)
        for factor in _DECIMAL_SHIFT_FACTORS
    )
    unscaled_delta = new_digits.try_cast("decimal(38,0)") - old_digits.try_cast(
        "decimal(38,0)"
    )
    error_type = (
        when(before == -after, "sign_flip")
        .when(is_shifted, "point_shift")
        .when(
            exists(sequence(lit(1), length(old_digits)), is_transposed_at),
            "swapped_digits",
        )
        .when(F.abs(unscaled_delta) == 1, "last_digit")
    )
    return changes.withColumn("slip", error_type).filter("slip IS NOT NULL")


def movements(
    old: DataFrame, new: DataFrame, keys: Sequence[str], amount: str
) -> DataFrame:
    """Return each key's nonzero ``movement`` (new sum minus old sum), skipping keys with nulls."""
    check_columns(keys, [amount], old.columns, new.columns)
    signed_amount = when(F.col(IS_OLD), -column(amount)).otherwise(column(amount))
    return (
        union_sides(old, new, [*keys, amount])
        .filter(all_not_null(keys))
        .groupBy(*columns(keys))
        .agg(F.sum(signed_amount).alias("movement"))
        .filter("movement != 0")
    )


def match_offsetting_movements(
    movements_df: DataFrame, keys: Sequence[str], account: str
) -> DataFrame:
    """Match equal and opposite :func:`movements` within an ``account`` one-to-one, in key order.

    Each row has the source key, the destination key and the absolute amount as ``size``.
    """
    other_keys = [name for name in keys if name != account]
    key = struct(*columns(other_keys))
    is_increase = F.col("_rises")
    with_size = movements_df.withColumns(
        {"size": F.abs("movement"), "_rises": F.col("movement") > 0}
    )
    ranked = with_running_totals(
        stage(with_size, "movements"),
        [account, "size", "_rises"],
        columns(other_keys),
        {"_rank": lit(1)},
    )
    legs = {"from": F.max(when(~is_increase, key)), "to": F.max(when(is_increase, key))}
    return (
        ranked.groupBy(column(account), "size", "_rank")
        .agg(
            *[
                leg[name].alias(f"{prefix}_{name}")
                for prefix, leg in legs.items()
                for name in other_keys
            ]
        )
        .dropna()
        .drop("_rank")
    )


def audit_sample(
    movements_df: DataFrame, keys: Sequence[str], size: int, seed: str = ""
) -> DataFrame:
    """Sample ``size`` :func:`movements` with probability proportional to their absolute amount.

    Uses priority sampling (Duffield, Lund and Thorup, 2007): summing ``stands_for`` over the
    movements found to be incorrect gives an unbiased estimate of the total incorrect amount. The
    random draw is the MD5 of ``seed`` and the key string, so the sample is reproducible.
    """
    hash_prefix = left(md5(concat(lit(seed), key_text(keys))), lit(_DRAW_HEX_DIGITS))
    draw = (conv(hash_prefix, 16, 10).cast("double") + 1) / 16**_DRAW_HEX_DIGITS
    weight = F.abs("movement").cast("double")
    order = [desc("_priority"), *columns(keys)]
    top_rows = (
        movements_df.withColumn("_priority", weight / draw)
        .orderBy(*order)
        .limit(size + 1)
    )
    # These unpartitioned windows only process the rows that remain after the limit.
    rank_window = Window.orderBy(*order)
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    threshold = nth_value("_priority", size + 1).over(full_window)
    return top_rows.select(
        row_number().over(rank_window).alias("position"),
        *columns(keys),
        "movement",
        greatest(weight, threshold).alias("stands_for"),
    ).filter(F.col("position") <= size)


def _extreme_amounts_per_key(
    df: DataFrame, keys: Sequence[str], amount: str, size: int
) -> DataFrame:
    """Return each key's ``size`` lowest and highest amounts.

    Only these amounts can appear in the key's largest changes.
    """
    amounts = (
        df.select(*columns([*keys, amount]))
        .filter(column(amount).isNotNull())
        .distinct()
    )
    extremes = [
        top_n_per_group(amounts, keys, [order], size).drop("position")
        for order in (column(amount).asc(), column(amount).desc())
    ]
    return union_all(extremes).distinct()
