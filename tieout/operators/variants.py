"""Cell diffs for dirty data: stale or duplicate rows, numeric noise and inconsistent text."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnan,
    lit,
    sequence,
    struct,
    timestamp_diff,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from tieout.functions.cells import Cell
from tieout.functions.columns import any_of, column, columns
from tieout.functions.text import normalized, word_overlap
from tieout.operators.diff import list_differences, report_columns
from tieout.operators.hot_keys import (
    find_hot_keys,
    find_hot_keys_in_samples,
    sample_rows,
)
from tieout.operators.joins import explode_range
from tieout.operators.ordering import with_running_totals
from tieout.operators.pairing import (
    IS_OLD,
    NEW_ROW,
    OLD_ROW,
    cells_of,
    align_column_types,
    pair_latest_rows,
    pair_rows,
    union_sides,
)
from tieout.operators.rules import by_cell
from tieout.sources.scratch import stage
from tieout.validation import check_columns

_MICROSECOND = Decimal("0.000001")


def latest_diff(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    recency_cols: Sequence[str],
) -> DataFrame:
    """Diff the latest row per key, ignoring stale duplicates and keys that contain a null."""
    return list_differences(
        pair_latest_rows(old, new, keys, values, recency_cols), keys, values
    )


def one_to_one_diff(
    old: DataFrame, new: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Diff rows one-to-one so that duplicates neither multiply nor hide differences.

    Identical rows cancel out one for one, using null-safe equality. A key's remaining rows are
    numbered in value order on each side and paired on that ``occurrence``.
    """
    check_columns(keys, values, old.columns, new.columns)
    old, new = align_column_types(old, new, keys)
    hot_keys = find_hot_keys(old, new, keys)
    net_count = col("_surplus")
    unmatched = (
        union_sides(old, new, [*keys, *values])
        .groupBy(*columns([*keys, *values]))
        .agg(F.sum(when(col(IS_OLD), 1).otherwise(-1)).alias("_surplus"))
        .filter(net_count != 0)
    )
    numbered = with_running_totals(
        stage(unmatched, "remaining") if hot_keys else unmatched,
        keys,
        [value.asc_nulls_last() for value in columns(values)],
        {"_olds": greatest(net_count, lit(0)), "_news": greatest(-net_count, lit(0))},
        hot_keys,
    )
    last = when(net_count > 0, col("_olds")).otherwise(col("_news"))
    first = last - F.abs(net_count) + 1
    if hot_keys:
        group_cols = [*keys, "_block", "occurrence"]
        exploded = explode_range(numbered, first, last, "occurrence", columns(keys))
    else:
        group_cols = [*keys, "occurrence"]
        exploded = numbered.withColumn("occurrence", explode(sequence(first, last)))

    row = struct(*columns(values))
    pairs = exploded.groupBy(*columns(group_cols)).agg(
        F.max(when(net_count > 0, row)).alias(OLD_ROW),
        F.max(when(net_count < 0, row)).alias(NEW_ROW),
    )
    return list_differences(pairs, [*keys, "occurrence"], values)


@dataclass(frozen=True)
class Tolerance:
    """The maximum difference at which two values are treated as equal; the larger limit applies.

    ``absolute`` is in the column's unit: seconds for timestamps and days for dates. ``relative`` is
    a fraction of the larger absolute value.
    """

    absolute: Decimal | int | float = 0
    relative: float = 0.0


def tolerant_diff(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    tolerances: Mapping[str, Tolerance],
) -> DataFrame:
    """Return the cells of matched rows that differ by more than their column's tolerance.

    ``gap`` is new minus old. NaN is treated as null. An infinity equals only itself and has a null
    ``gap``.
    """
    check_columns(keys, list(tolerances), old.columns, new.columns)

    def diff_column(name: str, tolerance: Tolerance) -> Column:
        before = _to_numeric(col(OLD_ROW)[name], old.schema[name].dataType)
        after = _to_numeric(col(NEW_ROW)[name], new.schema[name].dataType)
        cell = Cell(name, before, after, before, after)
        max_abs = greatest(F.abs(before), F.abs(after))
        delta = when(max_abs < float("inf"), after - before)
        exceeds_tolerance = F.abs(delta) > lit(Decimal(str(tolerance.absolute)))
        if tolerance.relative:
            exceeds_tolerance &= F.abs(delta) > max_abs * tolerance.relative
        diff_struct = struct(
            lit(name).alias("column_name"),
            cell.kind.alias("type"),
            delta.cast("double").alias("gap"),
        )
        return when(coalesce(exceeds_tolerance, cell.differs), diff_struct)

    def find_out_of_tolerance(pairs: DataFrame) -> DataFrame:
        entries = array(
            *[diff_column(name, tolerance) for name, tolerance in tolerances.items()]
        )
        return pairs.withColumn("_line", explode(entries)).filter(
            col("_line").isNotNull()
        )

    diffs = pair_rows(
        old, new, keys, list(tolerances), "inner", sift=find_out_of_tolerance
    )
    return diffs.select(*columns(keys), "_line.*")


def _to_numeric(value: Column, data_type: DataType) -> Column:
    """Convert a value to a number for subtraction, without precision loss for exact types."""
    if isinstance(data_type, (FloatType, DoubleType)):
        return when(~isnan(value), value)
    if isinstance(data_type, TimestampType):
        return unix_micros(value) * _MICROSECOND
    if isinstance(data_type, TimestampNTZType):
        micros = timestamp_diff("MICROSECOND", lit("1970-01-01").cast(data_type), value)
        return micros * _MICROSECOND
    if isinstance(data_type, DateType):
        return unix_date(value)
    if isinstance(data_type, IntegralType):
        return value.cast("decimal(19,0)")
    if isinstance(data_type, DecimalType):
        return value
    raise TypeError(
        f"a tolerance needs a number, date or time, not {data_type.simpleString()}"
    )


def normalized_diff(
    old: DataFrame, new: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Diff cells, ignoring case, whitespace and Unicode form in string keys and values.

    The report contains the normalized keys and the original values.
    """
    check_columns(keys, values, old.columns, new.columns)
    string_cols = {
        name for name, dtype in {*old.dtypes} & {*new.dtypes} if dtype == "string"
    }

    def normalize_keys(df: DataFrame) -> DataFrame:
        key_cols = [
            normalized(column(key)) if key in string_cols else column(key)
            for key in keys
        ]
        return df.select(*key_cols, *columns(values)).toDF(*keys, *values)

    def diff_normalized_values(pairs: DataFrame) -> DataFrame:
        cells = cells_of(pairs, values)
        normalized_cols = {}
        normalized_cells = []
        for index, cell in enumerate(cells):
            if cell.name in string_cols:
                # Equal values stay equal after normalization, so only normalize those that differ.
                normalized_cols[f"_old_{index}"] = normalized(
                    when(cell.differs, cell.old)
                )
                normalized_cols[f"_new_{index}"] = normalized(
                    when(cell.differs, cell.new)
                )
                cell = replace(cell, old=col(f"_old_{index}"), new=col(f"_new_{index}"))
            normalized_cells.append(cell)
        differing_pairs = pairs.filter(any_of(cell.differs for cell in cells))
        return by_cell(differing_pairs.withColumns(normalized_cols), normalized_cells)

    old, new = align_column_types(old, new, keys)
    hot_keys = find_hot_keys_in_samples(
        normalize_keys(sample_rows(old)), normalize_keys(sample_rows(new)), keys
    )
    sides = normalize_keys(old), normalize_keys(new)
    diffs = pair_rows(
        *sides, keys, values, hot_keys=hot_keys.current(), sift=diff_normalized_values
    )
    return diffs.select(*report_columns(keys))


def word_diff(
    old: DataFrame, new: DataFrame, keys: Sequence[str], text_col: str
) -> DataFrame:
    """Count the words kept, removed and added for each row pair whose non-null texts differ."""
    check_columns(keys, [text_col], old.columns, new.columns)

    def compute_word_overlap(pairs: DataFrame) -> DataFrame:
        (cell,) = cells_of(pairs, [text_col])
        overlap = word_overlap(cell.old_shown, cell.new_shown)
        return pairs.filter(cell.changed).withColumn("_words", overlap)

    has_text = column(text_col).isNotNull()
    word_counts = col("_words")
    sides = old.filter(has_text), new.filter(has_text)
    return pair_rows(
        *sides, keys, [text_col], "inner", sift=compute_word_overlap
    ).select(
        *columns(keys),
        "_words.*",
        (word_counts["old_words"] - word_counts["kept_words"]).alias("removed_words"),
        (word_counts["new_words"] - word_counts["kept_words"]).alias("added_words"),
    )
