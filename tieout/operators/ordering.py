"""Row numbers, running aggregates and lag values without a single-partition window.

Large groups are range-partitioned into consecutive slices. Window functions run within each slice,
and the carry-over between slices is computed from one summary row per slice.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tieout.functions.columns import all_of, column, columns
from tieout.operators.hot_keys import HotKeys, find_hot_keys
from tieout.sources.scratch import checkpoint, stage
from tieout.sources.tables import small_table

_SLICE = "_slice"


def in_order(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort ``df`` by ``order_by``, ascending with nulls last.

    A sort reads its input twice and re-evaluates expressions for every comparison, so the rows
    are materialized first, together with their sort keys.
    """
    sort_keys = {f"_order_{index}": expr for index, expr in enumerate(order_by)}
    unsorted = stage(df.withColumns(sort_keys), "unsorted")
    return unsorted.orderBy(*map(asc_nulls_last, sort_keys)).drop(*sort_keys)


def with_position(
    df: DataFrame, order_by: Sequence[Column], name: str = "position"
) -> DataFrame:
    """Sort ``df`` with :func:`in_order` and add a global row number starting at 1."""
    id_cols = {_SLICE: spark_partition_id(), name: monotonically_increasing_id()}
    ordered = checkpoint(in_order(df, order_by).withColumns(id_cols))
    # Collects only one row per partition. The generated IDs are consecutive within a partition.
    partition_stats = ordered.groupBy(_SLICE).agg(count("*"), F.max(name)).collect()
    offsets, cumulative_count = [], 0
    for partition_id, row_count, max_id in sorted(partition_stats):
        cumulative_count += row_count
        offsets.append((partition_id, cumulative_count - max_id))
    offsets = small_table(df.sparkSession, offsets, f"{_SLICE} int, _shift bigint")
    return ordered.join(broadcast(offsets), _SLICE).select(
        *columns(df.columns), (col(name) + col("_shift")).alias(name)
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the row number in ``position``.

    Spark also applies this limit before the shuffle, so few rows of a large group are shuffled.
    """
    position = row_number().over(
        Window.partitionBy(*columns(group_by)).orderBy(*order_by)
    )
    return df.withColumn("position", position).filter(col("position") <= n)


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    amounts: Mapping[str, Column],
    hot_groups: HotKeys | None = None,
) -> DataFrame:
    """Add a per-group running sum, including the current row, under each name in ``amounts``."""
    return _apply_running_window(
        df,
        group_by,
        order_by,
        hot_groups,
        within=lambda window: {
            name: F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0))
            for name, amount in amounts.items()
        },
        summaries=amounts,
        merge=F.sum,
        resume=lambda slice_total, carry_over: slice_total
        + coalesce(carry_over, lit(0)),
    )


def with_running_maximum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the per-group running maximum of ``value``, including the current row, as ``name``."""
    return _apply_running_window(
        df,
        group_by,
        order_by,
        None,
        within=lambda window: {name: F.max(value).over(window)},
        summaries={name: value},
        merge=F.max,
        resume=greatest,
    )


def with_previous(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    name: str,
    hot_groups: HotKeys | None = None,
) -> DataFrame:
    """Add the lag of ``value_col`` as ``name``, ordering each group by ``value_col``.

    The first row of a group gets null. To lag whole rows, use a struct with the sort fields first.
    """
    return _apply_running_window(
        df,
        group_by,
        [column(value_col)],
        hot_groups,
        within=lambda window: {name: lag(column(value_col)).over(window)},
        summaries={name: column(value_col)},
        merge=F.max,
        resume=coalesce,
    )


def _apply_running_window(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    hot_groups: HotKeys | None,
    *,
    within: Callable[[WindowSpec], dict[str, Column]],
    summaries: Mapping[str, Column],
    merge: Callable[[Column], Column],
    resume: Callable[[Column, Column], Column],
) -> DataFrame:
    """Apply the window expressions from ``within`` per group, or per slice for hot groups.

    ``merge`` aggregates ``summaries`` over a group's preceding slices, and ``resume`` combines a
    row's slice-local result with that aggregate.
    """
    hot_keys = find_hot_keys(df, None, group_by) if hot_groups is None else hot_groups
    window_cols = within(Window.partitionBy(*columns(group_by)).orderBy(*order_by))
    if not hot_keys:
        return df.withColumns(window_cols)

    hot_rows, regular_rows = hot_keys.split(df, group_by)
    repartitioned = hot_rows.repartitionByRange(*columns(group_by), *order_by)
    sliced = stage(repartitioned.withColumn(_SLICE, spark_partition_id()), "slices")
    slice_keys = [*group_by, _SLICE]

    preceding = Window.partitionBy(*columns(group_by)).orderBy(_SLICE)
    preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
    # Slices are consecutive, so this has fewer rows than the number of hot groups plus partitions.
    carry_over = (
        sliced.groupBy(*columns(slice_keys))
        .agg(*[merge(summary).alias(name) for name, summary in summaries.items()])
        .select(
            *[
                key.alias(f"_place_{index}")
                for index, key in enumerate(columns(slice_keys))
            ],
            *[
                merge(column(name)).over(preceding).alias(f"_carried{name}")
                for name in summaries
            ],
        )
    )
    join_condition = all_of(
        key.eqNullSafe(col(f"_place_{index}"))
        for index, key in enumerate(columns(slice_keys))
    )
    hot_results = (
        sliced.withColumns(
            within(Window.partitionBy(*columns(slice_keys)).orderBy(*order_by))
        )
        .join(broadcast(carry_over), join_condition)
        .select(
            *columns(df.columns),
            *[
                resume(column(name), column(f"_carried{name}")).alias(name)
                for name in summaries
            ],
        )
    )
    return regular_rows.withColumns(window_cols).unionByName(hot_results)
