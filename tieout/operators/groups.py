"""Add group aggregates to rows, using a single shuffle except for hot keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window

from tieout.functions.columns import columns
from tieout.operators.hot_keys import find_hot_keys
from tieout.operators.joins import lookup
from tieout.sources.scratch import stage

# Small enough for a task to sort in memory, assuming narrow rows.
_ROWS_PER_TASK = 2_000_000

AttachAggregates = Callable[[DataFrame, Sequence[str], Mapping[str, Column]], DataFrame]


def apply_within_groups(
    rows: DataFrame,
    group_keys: Sequence[str],
    transform: Callable[[DataFrame, AttachAggregates], DataFrame],
    growth: int = 1,
) -> DataFrame:
    """Apply ``transform``, which must treat groups independently. Group keys must be non-null.

    ``transform`` receives a DataFrame of complete groups and a function that adds named aggregates
    over keys that include ``group_keys``. That function uses a window for non-skewed groups, which
    are shuffled once for all such steps, and a skew-aware join for hot keys. ``growth`` is the
    number of rows that ``transform`` may produce per input row.
    """
    hot_keys = find_hot_keys(rows, None, group_keys)
    skewed, non_skewed = hot_keys.split(rows, group_keys) if hot_keys else (None, rows)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    partitions = max(parallelism, rows.count() * growth // _ROWS_PER_TASK + 1)
    result = transform(
        non_skewed.repartition(partitions, *columns(group_keys)), _attach_by_window
    )
    return (
        result.unionByName(transform(skewed, _attach_by_join)) if hot_keys else result
    )


def _attach_by_window(
    rows: DataFrame, keys: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    window = Window.partitionBy(*columns(keys))
    return rows.withColumns({name: agg.over(window) for name, agg in totals.items()})


def _attach_by_join(
    rows: DataFrame, keys: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    rows = stage(rows, "groups")
    aggs = [agg.alias(name) for name, agg in totals.items()]
    return lookup(
        rows, stage(rows.groupBy(*columns(keys)).agg(*aggs), "totals"), keys, "inner"
    )
