"""Nearest-amount matching for rows left unmatched by a keyed comparison.

The result is equivalent to ranking all candidate pairs in a group by amount gap, old key and new
key and matching them greedily, but the candidates are never materialized. A group within the size
limit is matched in a single task. Larger groups are first reduced by distributed passes that only
accept matches guaranteed to be in the greedy result.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    when,
)

from tieout.functions.columns import column, columns, all_not_null
from tieout.functions.nearest import closest_matches
from tieout.operators.joins import lookup
from tieout.operators.ordering import with_running_maximum, with_running_totals
from tieout.operators.pairing import IS_OLD, side_counts, union_sides, union_all
from tieout.sources.filesystem import join_path
from tieout.sources.scratch import (
    make_rolling_stage,
    make_scratch_folder,
    short_lived_scratch,
    stage,
)
from tieout.sources.tables import write_table
from tieout.validation import check_columns

MAX_SWEPT_ROWS = 100_000

# Unmatched rows have the columns ``group``, ``_is_old``, ``amount`` and ``key``. Matches have
# ``group`` and the structs ``old`` and ``new``, each holding an amount and a key.
_RUN = ["group", IS_OLD, "run"]


def match_unpaired_rows(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    same: Sequence[str],
    amount: str,
    max_swept_rows: int = MAX_SWEPT_ROWS,
) -> DataFrame:
    """Pair unmatched rows one-to-one by nearest ``amount``, grouped by the ``same`` columns.

    A row is eligible if none of these columns is null and its key occurs once in its table and
    never in the other. Key columns listed in ``same`` are output once, the rest once per side.
    """
    values = [name for name in [*same, amount] if name not in keys]
    check_columns(keys, values, old.columns, new.columns)
    record = struct(
        struct(*columns(same)).alias("group"),
        IS_OLD,
        column(amount).alias("amount"),
        struct(*columns(keys)).alias("key"),
    )
    unmatched = (
        union_sides(old, new, [*keys, *values])
        .filter(all_not_null(keys))
        .groupBy(*columns(keys))
        .agg(
            when(count("*") == 1, F.max(when(all_not_null(values), record))).alias(
                "_only"
            )
        )
        .filter(col("_only").isNotNull())
        .select("_only.*")
    )
    per_side_keys = [name for name in keys if name not in same]
    return _match_groups(stage(unmatched, "leftovers"), max_swept_rows).select(
        *[col("group")[name].alias(name) for name in keys if name in same],
        *[col("old.key")[name].alias(f"old_{name}") for name in per_side_keys],
        *[col("new.key")[name].alias(f"new_{name}") for name in per_side_keys],
        F.abs(col("new.amount") - col("old.amount")).alias("gap"),
    )


def _match_groups(rows: DataFrame, max_swept_rows: int) -> DataFrame:
    spark, results = rows.sparkSession, []
    output_dir = make_scratch_folder(spark, "matches")
    stage_next = make_rolling_stage(spark, "leftovers")
    # Fall back to the next strategy when the current one finds too few matches.
    strategies = [
        _settle_mirrored_rows,
        _match_chains,
        partial(_match_top_rows, max_swept_rows),
    ]
    strategy = _match_equal_amounts
    while True:
        large_groups = (
            rows.groupBy("group")
            .agg(*side_counts())
            .filter(col("old_rows") + col("new_rows") > max_swept_rows)
            .select("group", expr("old_rows > 0 AND new_rows > 0").alias("is_open"))
        )
        if large_groups.isEmpty():
            return union_all([*results, _sweep(rows)])
        with short_lived_scratch(spark):
            flagged = stage(lookup(rows, large_groups, ["group"]), "leftovers")
            pending = flagged.filter("is_open").drop("is_open")
            confirmed = stage(strategy(pending), "matches")
            matches = union_all([confirmed, _sweep(flagged.filter("is_open IS NULL"))])
            results.append(
                write_table(matches, join_path(output_dir, str(len(results))))
            )
            matched_keys = confirmed.select(
                explode(array("old.key", "new.key")).alias("key")
            )
            rows = stage_next(pending.join(matched_keys, "key", "left_anti"))
            has_stalled = (
                strategy in strategies[:-1] and confirmed.count() < max_swept_rows // 4
            )
        strategy = strategies[strategies.index(strategy) + 1 if has_stalled else 0]


def _sweep(rows: DataFrame) -> DataFrame:
    """Match each group in a single task. The caller must have checked the group sizes."""

    def collect_sorted(on_side: Column) -> Column:
        return sort_array(collect_list(when(on_side, struct("key", "amount"))))

    def get_matched_row(side: str, index: int) -> Column:
        row = col(f"{side}s")[col("match")[index]]
        return struct(row["amount"].alias("amount"), row["key"].alias("key")).alias(
            side
        )

    return (
        rows.groupBy("group")
        .agg(
            collect_sorted(col(IS_OLD)).alias("olds"),
            collect_sorted(~col(IS_OLD)).alias("news"),
        )
        .filter((F.size("olds") > 0) & (F.size("news") > 0))
        .withColumn(
            "match", explode(closest_matches(col("olds.amount"), col("news.amount")))
        )
        .select("group", get_matched_row("old", 0), get_matched_row("new", 1))
    )


def _match_equal_amounts(rows: DataFrame) -> DataFrame:
    """Pair rows with equal amounts in key order, since zero-gap candidates always rank first."""
    group_cols = ["group", "amount"]
    ranked = with_running_totals(
        rows, [*group_cols, IS_OLD], [col("key")], {"rank": lit(1)}
    )
    return _pair_by_slot(ranked, [*group_cols, "rank"])


def _settle_mirrored_rows(rows: DataFrame) -> DataFrame:
    """Match rows across run boundaries, assuming no amount occurs on both sides.

    Sorted by amount, a group splits into runs of consecutive rows from one side. In isolation, a
    boundary between two runs would pair the n-th row below it with the n-th row above it. Such a
    match is confirmed if both rows rank it ahead of their nearest candidate in the other direction.
    A group's best candidate pair always qualifies, so every pass makes progress.
    """
    ranked = with_running_totals(
        _with_runs(rows),
        _RUN,
        [col("amount").desc(), col("key")],
        {"rank_from_top": lit(1)},
    )

    def build_slot(boundary: str, rank: Column, alternative: str) -> Column:
        return struct(
            col(boundary).alias("border"),
            rank.alias("rank"),
            col(alternative).alias("rival"),
        )

    slots = array(
        build_slot("start", col("place") - col("start"), "nearest_above"),
        build_slot("end", col("rank_from_top"), "nearest_below"),
    )
    pairs = _pair_by_slot(
        ranked.select("*", inline(slots)), ["group", "border", "rank"], "rival"
    )

    def prefers(row: Column, partner: Column) -> Column:
        return row["rival"].isNull() | (
            _match_rank(row, partner) < _match_rank(row, row["rival"])
        )

    old, new = col("old"), col("new")
    return pairs.filter(prefers(old, new) & prefers(new, old)).select(
        "group",
        old.dropFields("rival").alias("old"),
        new.dropFields("rival").alias("new"),
    )


def _match_chains(rows: DataFrame) -> DataFrame:
    """Resolve chains of pairs that each depend only on a competing candidate being matched first.

    Consider the two nearest rows across a boundary. Suppose one of them prefers its alternative, a
    single-row run, but prefers its partner to every row beyond that. The pair is then confirmed as
    soon as the alternative's own pair, two boundaries away, is confirmed. A running maximum
    propagates this along a chain of any length.
    """

    def get_dependency_status(current: str, partner: str, alternative: str) -> Column:
        """Return 0 if the row prefers its partner, 1 if only its alternative blocks it, or null."""
        row = col(current)["row"]
        run = col(alternative)
        rank = _match_rank(row, col(partner)["row"])
        is_next_best = (run["size"] == 1) & (
            rank["gap"] <= _match_rank(row, run["beyond"])["gap"]
        )
        return when(run.isNull() | (rank < _match_rank(row, run["row"])), 0).when(
            is_next_best, 1
        )

    below, above = col("below"), col("above")
    pairs = _run_boundaries(rows).select(
        "group",
        "border",
        (col("border") % 2).alias("parity"),
        array("low.row.key", "high.row.key").alias("keys"),
        get_dependency_status("low", "high", "under").alias("below"),
        get_dependency_status("high", "low", "over").alias("above"),
    )
    is_confirmed = (below + above).eqNullSafe(0).cast("int")
    for name, sign, is_blocked in (
        ("upwards", 1, below > above),
        ("downwards", -1, above > below),
    ):
        position = sign * col("border")
        chain_head = when(~is_blocked.eqNullSafe(True), 2 * position + is_confirmed)
        pairs = stage(pairs, "couples")
        pairs = with_running_maximum(
            pairs, ["group", "parity"], [position], chain_head, name
        )
    confirmed = pairs.filter((pmod("upwards", 2) == 1) | (pmod("downwards", 2) == 1))
    slots = confirmed.select("border", explode("keys").alias("key"))
    return _pair_by_slot(rows.join(slots, "key"), ["group", "border"])


def _run_boundaries(rows: DataFrame) -> DataFrame:
    """Return each numbered ``border`` with its runs ``under``, ``low``, ``high`` and ``over``.

    Each run holds its ``size``, its ``row`` nearest the boundary and the nearest row ``beyond`` it.
    """
    runs = _with_runs(rows).groupBy(
        *_RUN, "start", "end", "nearest_below", "nearest_above"
    )
    runs = stage(runs.agg(*_run_min_max_aggs()), "runs")
    runs = stage(
        with_running_totals(runs, ["group"], [col("start")], {"n": lit(1)}), "runs"
    )
    from_above = (
        "struct(highest AS row, nearest_below AS beyond, end - start AS size) AS seen"
    )
    from_below = (
        "struct(lowest AS row, nearest_above AS beyond, end - start AS size) AS seen"
    )
    offsets = {"under": 1, "low": 0, "high": -1, "over": -2}
    struct_exprs = [
        f"struct(n + {offset} border, '{role}' role, {from_below if offset < 0 else from_above})"
        for role, offset in offsets.items()
    ]
    return (
        runs.select("group", inline(array(*map(expr, struct_exprs))))
        .groupBy("group", "border")
        .agg(
            *[
                F.max(when(col("role") == role, col("seen"))).alias(role)
                for role in offsets
            ]
        )
        .dropna(subset=["low", "high"])
    )


def _run_min_max_aggs() -> list[Column]:
    """Return aggregates for a run's ``lowest`` and ``highest`` row; ties go to the smallest key."""
    row = struct("amount", "key")
    descending_order = struct(-col("amount"), "key")
    return [F.min(row).alias("lowest"), min_by(row, descending_order).alias("highest")]


def _match_rank(row: Column, other: Column) -> Column:
    """Return a sort key that ranks ``other`` as a match for ``row``; lower is better."""
    return struct(
        F.abs(other["amount"] - row["amount"]).alias("gap"), other["key"].alias("key")
    )


def _match_top_rows(size: int, rows: DataFrame) -> DataFrame:
    """Match among the ``size`` rows of each group that have the best-ranked candidates.

    Any pair ranked ahead of the last of these candidates has both rows in this subset, so matches
    up to that cutoff equal those for the whole group. This makes progress for any amounts.
    """

    def rank_pair(old: Column, new: Column) -> Column:
        gap = F.abs(new["amount"] - old["amount"])
        return struct(
            gap.alias("gap"), old["key"].alias("old"), new["key"].alias("new")
        )

    def rank_candidate(other: Column) -> Column:
        row = struct("amount", "key")
        rank = when(col(IS_OLD), rank_pair(row, other)).otherwise(rank_pair(other, row))
        return when(other.isNotNull(), rank)

    best_rank = least(*map(rank_candidate, columns(["nearest_below", "nearest_above"])))
    candidates = _with_runs(rows).select(*rows.columns, best_rank.alias("best"))
    ranked = with_running_totals(candidates, ["group"], [col("best")], {"rank": lit(1)})
    top_rows = stage(ranked.filter(col("rank") <= size), "leftovers")
    cutoffs = top_rows.groupBy("group").agg(F.max("best").alias("limit"))
    is_confirmed = rank_pair(col("old"), col("new")) < col("limit")
    return _sweep(top_rows).join(cutoffs, "group").filter(is_confirmed).drop("limit")


def _with_runs(rows: DataFrame) -> DataFrame:
    """Add each row's position by amount within its group (``place``) and its run's metadata."""
    numbered = with_running_totals(
        rows,
        ["group"],
        [col("amount"), col("key")],
        {"place": lit(1), "olds": col(IS_OLD).cast("int")},
    )
    run_id = when(col(IS_OLD), col("place") - col("olds")).otherwise(col("olds"))
    numbered = stage(numbered.withColumn("run", run_id), "runs")
    return stage(lookup(numbered, _summarize_runs(numbered), _RUN), "runs")


def _summarize_runs(numbered: DataFrame) -> DataFrame:
    """Return each run with its two boundaries and the nearest row beyond each."""
    runs = numbered.groupBy(*_RUN).agg(
        (F.min("place") - 1).alias("start"),
        F.max("place").alias("end"),
        *_run_min_max_aggs(),
    )
    below = runs.selectExpr("group", "end AS start", "highest AS nearest_below")
    above = runs.selectExpr("group", "start AS end", "lowest AS nearest_above")
    return (
        runs.select(*_RUN, "start", "end")
        .join(below, ["group", "start"], "left")
        .join(above, ["group", "end"], "left")
    )


def _pair_by_slot(
    rows: DataFrame, slot_cols: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Pair the old and new rows that share ``slot_cols``, assuming at most one row per side."""
    row = struct("amount", "key", *extra_cols)
    return (
        rows.groupBy(*slot_cols)
        .agg(
            F.max(when(col(IS_OLD), row)).alias("old"),
            F.max(when(~col(IS_OLD), row)).alias("new"),
        )
        .filter(all_not_null(["old", "new"]))
        .select("group", "old", "new")
    )
