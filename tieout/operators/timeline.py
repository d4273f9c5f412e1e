"""Per-key change history over a series of full, dated snapshots."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    datediff,
    expr,
    get,
    greatest,
    inline,
    lag,
    lead,
    lit,
    map_from_arrays,
    max_by,
    nullif,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tieout.functions.columns import column, columns, all_not_null
from tieout.operators.hot_keys import find_hot_keys
from tieout.operators.pairing import NEW_ROW, OLD_ROW, pack_values, unpack_struct
from tieout.sources.tables import small_table

DATE = "snapshot_date"


@dataclass(frozen=True)
class Snapshots:
    """A table of full snapshots, identified by ``snapshot_date``.

    Rows with a null in any key column are ignored. Rows with the same key and date are
    deduplicated by keeping the one with the greatest values.
    """

    rows: DataFrame
    keys: Sequence[str]
    values: Sequence[str]

    @cached_property
    def dates(self) -> list[date]:
        """The sorted snapshot dates. Safe to collect, as there is at most one per calendar day."""
        return sorted(
            day for (day,) in self.rows.select(DATE).dropna().distinct().collect()
        )

    @property
    def previous_dates(self) -> dict[date, date]:
        """A mapping from each snapshot date except the first to the previous snapshot date."""
        return dict(zip(self.dates[1:], self.dates))

    def on(self, dates: Iterable[date]) -> DataFrame:
        """Filter to the given dates, with partition pruning if the table is partitioned by date."""
        return self.rows.filter(_is_in_dates(dates))

    def pairs(self, date_pairs: Mapping[date, date | None]) -> DataFrame:
        """Pair each key's row on a ``snapshot_date`` with its row in the previous snapshot.

        ``date_pairs`` maps each requested date to the previous one. The snapshots are read once
        and shuffled once, by key, so downstream windows over the key can reuse the partitioning.
        """
        prev_dates = {day: previous for day, previous in date_pairs.items() if previous}
        next_dates = {previous: day for day, previous in prev_dates.items()}
        day, row = col(DATE), col(NEW_ROW)
        window = Window.partitionBy(*columns(self.keys)).orderBy(DATE)
        in_prev_snapshot = lag(day).over(window) == map_dates(day, prev_dates)
        prev_row = when(in_prev_snapshot, lag(row).over(window))
        deleted_on = nullif(map_dates(day, next_dates), col("_next"))
        present = struct(day, col("_before").alias(OLD_ROW), row)
        deleted = struct(
            deleted_on.alias(DATE), row.alias(OLD_ROW), lit(None).alias(NEW_ROW)
        )
        return (
            deduplicate_states(self.states({*date_pairs, *next_dates}), self.keys)
            .withColumns({"_before": prev_row, "_next": lead(day).over(window)})
            .select(*columns(self.keys), inline(array(present, deleted)))
            .filter(_is_in_dates(date_pairs))
        )

    def states(self, dates: Iterable[date]) -> DataFrame:
        """Return the rows for the given dates as key, ``snapshot_date`` and a struct of values."""
        valid_rows = self.on(dates).filter(all_not_null(self.keys))
        return pack_values(valid_rows, [*self.keys, DATE], self.values, NEW_ROW)

    def events(self) -> DataFrame:
        """Return the insert, delete and update pairs. Every key on the first date is an insert."""
        pairs = self.pairs(dict(zip(self.dates, [None, *self.dates])))
        return pairs.filter(~col(OLD_ROW).eqNullSafe(col(NEW_ROW)))


def deduplicate_states(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximum state per key and date, partitioned by key.

    Only rows with hot keys, if any, are pre-aggregated in a separate shuffle.
    """

    def get_max_states(df: DataFrame) -> DataFrame:
        return df.groupBy(*columns(keys), DATE).agg(F.max(NEW_ROW).alias(NEW_ROW))

    if hot_keys := find_hot_keys(states, None, keys):
        hot_rows, other_rows = hot_keys.split(states, keys)
        states = other_rows.union(get_max_states(hot_rows))
    return get_max_states(states.repartition(*columns(keys)))


def date_literal(day: date) -> Column:
    """Return a date literal column. Unlike ``lit``, this supports years before 1000."""
    return expr(f"DATE'{day.isoformat()}'")


def _is_in_dates(dates: Iterable[date]) -> Column:
    return col(DATE).isin([date_literal(day) for day in dates])


def map_dates(day: Column, mapping: Mapping[date, date]) -> Column:
    """Look up ``day`` in ``mapping``, returning null if it is missing."""
    sources, targets = (
        lit([entry.isoformat() for entry in entries]).cast("array<date>")
        for entries in (mapping.keys(), mapping.values())
    )
    return try_element_at(map_from_arrays(sources, targets), day)


def versions(snapshots: Snapshots) -> DataFrame:
    """Build an SCD Type 2 history with one numbered version per key and run of unchanged values.

    ``valid_to`` is the first snapshot date after the run, or null for a current version.
    """
    return _events_to_versions(snapshots.events(), snapshots.keys, snapshots.values)


def merge_late_snapshots(
    history: DataFrame, covered: Sequence[date], late: Snapshots
) -> DataFrame:
    """Merge late-arriving snapshots into the :func:`versions` history of the ``covered`` dates.

    The snapshots behind ``history`` need not be reread: a key's state can change only at a version
    boundary, on a late date, or on the snapshot date that follows a late date.
    """
    keys = late.keys
    values = late.values
    all_dates = sorted({*covered, *late.dates})
    next_dates = {
        day: next_date for day, next_date in pairwise(all_dates) if day in late.dates
    }
    value_struct = struct(*columns(values))
    null = lit(None)

    def explode_states(df: DataFrame, *entries: tuple[Column, Column]) -> DataFrame:
        structs = [
            struct(day.alias(DATE), state.alias(NEW_ROW)) for day, state in entries
        ]
        return df.select(*columns(keys), inline(array(*structs))).dropna(subset=DATE)

    resume_dates = [date_literal(day) for day in next_dates.values() if day in covered]
    existing = explode_states(
        history,
        (col("valid_from"), value_struct),
        (col("valid_to"), null),
        *[(date_literal(day), null) for day in late.dates],
        *[(day, when(_is_valid_on(day), value_struct)) for day in resume_dates],
    )
    day, row = col(DATE), col(NEW_ROW)
    added = explode_states(
        late.states(late.dates), (day, row), (map_dates(day, next_dates), null)
    )
    prev_row = lag(row).over(Window.partitionBy(*columns(keys)).orderBy(DATE))
    events = deduplicate_states(existing.union(added), keys).withColumn(
        OLD_ROW, prev_row
    )
    return _events_to_versions(
        events.filter(~col(OLD_ROW).eqNullSafe(row)), keys, values
    )


def _events_to_versions(
    events: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    # A key has at most one event per date, so the window partitions are small.
    window = Window.partitionBy(*columns(keys)).orderBy(DATE)
    return (
        events.withColumn("valid_to", lead(DATE).over(window))
        .filter(col(NEW_ROW).isNotNull())
        .select(
            *columns(keys),
            row_number().over(window).alias("version"),
            col(DATE).alias("valid_from"),
            "valid_to",
            *unpack_struct(NEW_ROW, values),
        )
    )


def as_of(history: DataFrame, day: date) -> DataFrame:
    """Return the rows of a :func:`versions` history that were valid on ``day``."""
    return history.filter(_is_valid_on(date_literal(day)))


def _is_valid_on(day: Column) -> Column:
    return (col("valid_from") <= day) & ~coalesce(col("valid_to") <= day, lit(False))


def open_differences(snapshots: Snapshots) -> DataFrame:
    """Return cells that still differ from the first snapshot, with their age and times opened."""
    last_date = date_literal(max(snapshots.dates, default=date.min))
    day = col(DATE)
    key_cols = columns(snapshots.keys)

    def summarize_column(name: str) -> Column:
        baseline, before, after = (
            col(row)[name] for row in ("_baseline", OLD_ROW, NEW_ROW)
        )
        opens_diff = before.eqNullSafe(baseline) & ~after.eqNullSafe(baseline)
        current = max_by(after, day)
        open_since = F.max(when(opens_diff, day))
        summary = struct(
            lit(name).alias("column_name"),
            baseline.cast("string").alias("baseline_value"),
            current.cast("string").alias("current_value"),
            count_if(opens_diff).cast("int").alias("times_opened"),
            open_since.alias("open_since"),
            datediff(last_date, open_since).alias("age_days"),
        )
        return when(~current.eqNullSafe(baseline), summary)

    return (
        _events_with_baseline(snapshots)
        .groupBy(*key_cols, "_baseline")
        .agg(array(*map(summarize_column, snapshots.values)).alias("_cells"))
        .select(*key_cols, inline(array_compact("_cells")))
    )


def roll_forward(snapshots: Snapshots) -> DataFrame:
    """Roll forward the count of cells differing from the first snapshot, per later date and column.

    Every row satisfies ``open_before + opened - resolved = open_after``.
    """

    def get_delta(name: str) -> Column:
        baseline, before, after = (
            col(row)[name] for row in ("_baseline", OLD_ROW, NEW_ROW)
        )
        delta = before.eqNullSafe(baseline).cast("int") - after.eqNullSafe(
            baseline
        ).cast("int")
        return delta.alias(name)

    later_dates = snapshots.dates[1:]
    deltas = (
        _events_with_baseline(snapshots)
        .filter(_is_in_dates(later_dates))
        .unpivot(
            [DATE],
            [get_delta(name) for name in snapshots.values],
            "column_name",
            "step",
        )
    )
    zero_deltas = small_table(
        snapshots.rows.sparkSession,
        list(product(later_dates, snapshots.values, [0])),
        f"{DATE} date, column_name string, step int",
    )
    open_after = F.sum(F.sum("step")).over(
        Window.partitionBy("column_name").orderBy(DATE)
    )
    return (
        deltas.union(zero_deltas)
        .groupBy(DATE, "column_name")
        .agg(
            (open_after - F.sum("step")).alias("open_before"),
            count_if(col("step") > 0).alias("opened"),
            count_if(col("step") < 0).alias("resolved"),
            open_after.alias("open_after"),
        )
    )


def _events_with_baseline(snapshots: Snapshots) -> DataFrame:
    """Return the change events with each key's row from the first snapshot as ``_baseline``."""
    baseline_row = when(_is_in_dates(snapshots.dates[:1]), col(NEW_ROW))
    window = Window.partitionBy(*columns(snapshots.keys))
    return snapshots.events().withColumn("_baseline", F.max(baseline_row).over(window))


def change_anomalies(
    snapshots: Snapshots, account_col: str, num_mads: float = 3.0
) -> DataFrame:
    """Find the dates on which an account has an unusually high number of differing keys.

    ``usual`` is the median of the account's counts, including dates with no changes, and ``spread``
    is the median absolute deviation (MAD). A count is an outlier if it exceeds
    ``usual + num_mads * max(spread, 1)``.
    """
    num_dates = len(snapshots.previous_dates)
    per_account = (
        snapshots.pairs(snapshots.previous_dates)
        .filter(~col(OLD_ROW).eqNullSafe(col(NEW_ROW)))
        .groupBy(column(account_col), DATE)
        .agg(F.count("*").alias("differing_keys"))
        .groupBy(column(account_col))
        # The collected list is bounded: at most one entry per date.
        .agg(collect_list(struct(DATE, "differing_keys")).alias("_busy"))
    )

    def get_median(numbers: Column) -> Column:
        ordered = sort_array(numbers)
        return (get(ordered, (num_dates - 1) // 2) + get(ordered, num_dates // 2)) / 2

    zero_counts = array_repeat(lit(0).cast("bigint"), num_dates - size("_busy"))
    counts = concat(col("_busy.differing_keys"), zero_counts)
    median = col("usual")
    return (
        per_account.withColumn("usual", get_median(counts))
        .withColumn(
            "spread", get_median(transform(counts, lambda count: F.abs(count - median)))
        )
        .select(column(account_col), inline("_busy"), "usual", "spread")
        .filter(
            col("differing_keys") > median + num_mads * greatest("spread", lit(1.0))
        )
    )
