"""Reconciliation of the same records across multiple source systems."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from tieout.functions.columns import (
    any_of,
    column,
    columns,
    concat_matching_names,
    total,
)
from tieout.operators.diff import diff
from tieout.operators.pairing import (
    max_struct_per_key,
    latest_rows,
    union_all,
    version_order,
)
from tieout.sources.scratch import stage

# Source systems are expected to be few. This limit bounds every collect, per key or overall.
MAX_SOURCES = 10_000


@dataclass(frozen=True)
class MultiSourceTable:
    """A table of rows from multiple sources, identified by the string column ``source``.

    Deduplication per key and source keeps the greatest ``recency``, with the values as tiebreakers.
    """

    rows: DataFrame
    keys: Sequence[str]
    values: Sequence[str]
    source: str
    recency: Sequence[str] = ()

    @cached_property
    def sources(self) -> list[str]:
        """The sorted source names."""
        return source_names(self.rows, self.source)

    def of(self, source: str) -> DataFrame:
        """Return the rows from one source."""
        return self.rows.filter(column(self.source) == source)

    def per_key(self) -> DataFrame:
        """Return a sorted ``_sources`` array and parallel value arrays for each non-null key."""
        known_rows = self.rows.filter(column(self.source).isin(self.sources))
        latest = latest_rows(
            known_rows, [*self.keys, self.source], self.values, self.recency
        )
        records = sort_array(
            collect_list(struct(*columns([self.source, *self.values])))
        )
        return (
            latest.groupBy(*columns(self.keys))
            .agg(records.alias("_copies"))
            .select(
                *columns(self.keys),
                col("_copies")[self.source].alias("_sources"),
                *[col("_copies")[name].alias(name) for name in self.values],
            )
        )


def source_names(df: DataFrame, source: str) -> list[str]:
    """Return the sorted distinct non-null values of the ``source`` column."""
    names = _collect_per_source(df.select(column(source)).dropna().distinct())
    return sorted(name for (name,) in names)


def source_pairs(per_source: DataFrame, names: Sequence[str]) -> DataFrame:
    """Given one row per ``source``, return all pairs as structs ``a`` and ``b`` in source order."""
    later_sources = F.filter(_string_array(names), lambda name: name > col("source"))
    left = per_source.select(
        struct("*").alias("a"), explode(later_sources).alias("source")
    )
    right = per_source.select(struct("*").alias("b"), "source")
    return left.join(right, "source").drop("source")


def _collect_per_source(df: DataFrame) -> list:
    """Collect a table with one row per source, raising if it exceeds ``MAX_SOURCES`` rows."""
    collected = df.take(MAX_SOURCES + 1)
    if len(collected) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources; is this the column that names them?"
        )
    return collected


def _string_array(names: Iterable[str]) -> Column:
    return lit(list(names)).cast("array<string>")


def diff_against_baseline(table: MultiSourceTable, baseline: str) -> DataFrame:
    """Compute the cell-level diff between ``baseline`` and every other source in a single join."""
    other_sources = explode(
        _string_array(name for name in table.sources if name != baseline)
    )
    baseline_df = table.of(baseline).withColumn(table.source, other_sources)
    others_df = table.rows.filter(column(table.source) != baseline)
    return diff(baseline_df, others_df, [table.source, *table.keys], table.values)


def resolve_by_vote(table: MultiSourceTable, preferred: str) -> DataFrame:
    """Resolve each conflicting cell by plurality vote and list the sources that disagree.

    Nulls do not vote. A tie goes to the value of the ``preferred`` source, else to the smallest.
    """

    def has_conflict(name: str) -> Column:
        return array_min(column(name)) != array_max(column(name))

    def build_vote_struct(name: str) -> Column:
        entry = struct(
            lit(name).alias("column_name"),
            column(name).cast("array<string>").alias("texts"),
            _value_ranks(column(name)).alias("camps"),
        )
        return when(has_conflict(name), entry)

    sources = col("_sources")
    ranks = col("_ballot.camps")
    winner = col("_winner")
    preferred_rank = get(ranks, array_position(sources, preferred).cast("int") - 1)

    def score_value(rank: Column) -> Column:
        vote_count = size(F.filter(ranks, lambda other: other == rank))
        is_preferred = rank.eqNullSafe(preferred_rank)
        return struct(
            vote_count.alias("votes"), is_preferred, -rank, rank.alias("camp")
        )

    outvoted_sources = F.filter(
        sources, lambda _, index: ranks[index] != winner["camp"]
    )
    chosen_value = col("_ballot.texts")[array_position(ranks, winner["camp"]) - 1]
    return (
        table.per_key()
        .filter(any_of(map(has_conflict, table.values)))
        .withColumn("_ballot", explode(array(*map(build_vote_struct, table.values))))
        .filter(col("_ballot").isNotNull())
        .withColumn("_winner", array_max(transform(array_compact(ranks), score_value)))
        .select(
            *columns(table.keys),
            "_ballot.column_name",
            chosen_value.alias("chosen_value"),
            "_winner.votes",
            size(array_compact(ranks)).alias("voters"),
            array_join(outvoted_sources, ",").alias("dissenters"),
        )
    )


def _value_ranks(values: Column) -> Column:
    """Replace each non-null value with the count of smaller ones, so equal values share a rank."""
    return transform(
        values,
        lambda x: when(x.isNotNull(), size(F.filter(values, lambda other: other < x))),
    )


def _count_vote_patterns(table: MultiSourceTable) -> DataFrame:
    """Count the ``cells`` per column for each distinct ``votes`` array (source and value rank).

    Agreement and trust depend only on which sources agree with each other. With few sources, the
    number of distinct patterns stays small regardless of the number of keys.
    """
    vote_structs = [
        struct(
            lit(name).alias("column_name"),
            col("_sources").alias("source"),
            _value_ranks(column(name)).alias("camp"),
        )
        for name in table.values
    ]
    pattern_counts = (
        table.per_key()
        .select(inline(array(*vote_structs)))
        .groupBy("column_name", "source", "camp")
        .agg(count("*").alias("cells"))
        .select("column_name", arrays_zip("source", "camp").alias("votes"), "cells")
    )
    return stage(pattern_counts, "constellations")


def agreement(table: MultiSourceTable) -> DataFrame:
    """Return the key overlap and agreement rate for each source pair and value column."""
    votes = _count_vote_patterns(table).withColumn("a", explode("votes"))
    cells = col("cells")
    same_value = col("a.camp") == col("b.camp")
    source_cols = [col("a.source").alias("source_a"), col("b.source").alias("source_b")]
    comparisons = (
        votes.withColumn("b", explode("votes"))
        .filter("a.source < b.source")
        .select(*source_cols, "column_name", cells, same_value.alias("agrees"))
    )
    key_counts = (
        votes.filter(col("column_name") == table.values[0])
        .groupBy("a.source")
        .agg(F.sum(cells).alias("keys"))
    )
    all_pairs = source_pairs(key_counts, table.sources).select(
        *source_cols,
        explode(lit(list(table.values))).alias("column_name"),
        col("a.keys").alias("a_keys"),
        col("b.keys").alias("b_keys"),
    )
    compared_count = total(when(col("agrees").isNotNull(), cells))
    agreeing_count = total(when(col("agrees"), cells))
    return (
        union_all([comparisons, all_pairs])
        .groupBy("source_a", "source_b", "column_name")
        .agg(
            total(cells).alias("shared_keys"),
            (F.max("a_keys") - total(cells)).alias("only_a_keys"),
            (F.max("b_keys") - total(cells)).alias("only_b_keys"),
            compared_count.alias("compared"),
            agreeing_count.alias("agreeing"),
            try_divide(agreeing_count, compared_count).alias("agreement"),
        )
    )


def shared_errors(table: MultiSourceTable, baseline: str) -> DataFrame:
    """Per source pair, count cells where both differ from ``baseline`` and how many of those agree.

    Independent errors rarely coincide. A high ``share`` means that one source copies the other or
    both derive from a third, so their votes should not count twice.
    """
    baseline_votes = F.filter("votes", lambda vote: vote["source"] == baseline)
    wrong_votes = F.filter("votes", lambda vote: vote["camp"] != col("baseline_camp"))
    errors = F.sum("cells")
    shared = total(when(col("a.camp") == col("b.camp"), col("cells")))
    return (
        _count_vote_patterns(table)
        .withColumn("baseline_camp", get(baseline_votes, 0)["camp"])
        .withColumn("a", explode(wrong_votes))
        .withColumn("b", explode(wrong_votes))
        .filter("a.source < b.source")
        .groupBy(col("a.source").alias("source_a"), col("b.source").alias("source_b"))
        .agg(
            errors.alias("both_wrong"),
            shared.alias("wrong_alike"),
            (shared / errors).alias("share"),
        )
    )


def trust(table: MultiSourceTable, iterations: int = 10) -> DataFrame:
    """Estimate each source's reliability from its agreement with other reliable sources.

    All trust scores start at 1. Each iteration sets a source's score to the trust-weighted share of
    votes for its value, averaged over the cells it voted on that have at least two votes.
    """
    votes = (
        _count_vote_patterns(table)
        .withColumn("votes", F.filter("votes", lambda vote: vote["camp"].isNotNull()))
        .filter(size("votes") >= 2)
        .select("votes", "cells", inline("votes"))
    )
    weights = col("weights")

    def sum_weights(vote_array: Column) -> Column:
        def add_weight(acc: Column, vote: Column) -> Column:
            return acc + coalesce(try_element_at(weights, vote["source"]), lit(1.0))

        return aggregate(vote_array, lit(0.0), add_weight)

    agreeing_votes = F.filter("votes", lambda vote: vote["camp"] == col("camp"))
    support = sum_weights(agreeing_votes) / sum_weights(col("votes"))
    aggregations = [
        F.sum("cells").alias("votes"),
        (F.sum(support * col("cells")) / F.sum("cells")).alias("trust"),
    ]

    def update_trust(scores: dict[str, float]) -> DataFrame:
        score_map = map_from_arrays(lit(list(scores)), lit(list(scores.values())))
        weighted = votes.withColumn("weights", score_map.cast("map<string, double>"))
        return weighted.groupBy("source").agg(*aggregations)

    result = update_trust({})
    for _ in range(iterations - 1):
        result = update_trust(
            {row.source: row.trust for row in _collect_per_source(result)}
        )
    return result.withColumnRenamed("source", table.source)


def three_way_merge(
    table: MultiSourceTable, base: str, left: str, right: str
) -> DataFrame:
    """Merge the sources ``left`` and ``right`` cell by cell against their common ``base``.

    If both changed a cell to different values, the base value is kept. ``conflicts`` lists those
    columns, and ``conflicting_cells`` holds all three values of each as strings.
    """
    fields = version_order(table.recency, table.values)
    roles = {"_base": base, "_left": left, "_right": right}
    sides = {role: (table.of(source), fields) for role, source in roles.items()}
    merged, conflicts, details = [], {}, []
    for name in table.values:
        base_val, left_val, right_val = (col(role)[name] for role in roles)
        use_left = left_val.eqNullSafe(right_val) | right_val.eqNullSafe(base_val)
        use_right = left_val.eqNullSafe(base_val)
        merged.append(
            when(use_left, left_val)
            .when(use_right, right_val)
            .otherwise(base_val)
            .alias(name)
        )
        conflicts[name] = ~use_left & ~use_right
        string_cols = [
            col(role)[name].cast("string").alias(f"{role[1:]}_value") for role in roles
        ]
        details.append(
            when(conflicts[name], struct(lit(name).alias("column_name"), *string_cols))
        )
    return max_struct_per_key(table.keys, sides).select(
        *columns(table.keys),
        *merged,
        concat_matching_names(conflicts).alias("conflicts"),
        array_compact(array(*details)).alias("conflicting_cells"),
    )
