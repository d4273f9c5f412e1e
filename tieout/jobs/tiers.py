"""Reconcile two tables with progressively looser match rules, reporting each record exactly once."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tieout.functions.columns import column, columns, all_not_null, total
from tieout.operators.pairing import IS_OLD, union_sides, union_all
from tieout.session import map_concurrently
from tieout.sources.filesystem import join_path
from tieout.sources.scratch import make_rolling_stage, short_lived_scratch, stage
from tieout.sources.tables import write_table
from tieout.validation import check_names


@dataclass(frozen=True)
class MatchTier:
    """A rule that matches records whose ``fields`` (column names or expressions) are all equal."""

    name: str
    fields: Sequence[str | Column]
    nulls_agree: bool = False


def reconcile_in_tiers(
    old: DataFrame,
    new: DataFrame,
    names: Sequence[str],
    tiers: Sequence[MatchTier],
    result_path: str,
) -> DataFrame:
    """Match records tier by tier and return all matches and unmatched records.

    A record is a distinct combination of the ``names`` columns on one side, returned as a struct
    (``old``, ``new``) with its row count (``old_rows``, ``new_rows``). Each tier makes unambiguous
    one-to-one matches among the remaining records and sets ``outcome`` to its name. Unmatched
    records get the outcome ``missed`` or ``new``.

    Overwrites ``<result_path>/matches`` and ``<result_path>/unmatched``. Raises ``RuntimeError``
    if the stored row counts do not add up to the input row counts.
    """
    check_names(names, old.columns, new.columns)
    check_names([*(tier.name for tier in tiers), "missed", "new"])
    spark = old.sparkSession
    with short_lived_scratch(spark):
        stage_records = make_rolling_stage(spark, "records")
        records_df = (
            union_sides(old, new, names)
            .groupBy(IS_OLD, *columns(names))
            .agg(count("*"))
        )
        records_df = records_df.toDF(IS_OLD, *names, "_rows")
        records_df = stage_records(
            records_df.withColumn("_id", monotonically_increasing_id())
        )
        match_dfs = [_format_unmatched(records_df, names).limit(0)]
        for tier in tiers:
            matches_df = stage(_match_records(records_df, names, tier), "matches")
            matched_ids_df = matches_df.select(explode("ids").alias("_id"))
            records_df = stage_records(
                records_df.join(matched_ids_df, "_id", "left_anti")
            )
            match_dfs.append(matches_df.drop("ids"))
        outputs = {
            "matches": union_all(match_dfs),
            "unmatched": _format_unmatched(records_df, names),
        }
        written_dfs = map_concurrently(
            spark, lambda n: write_table(outputs[n], join_path(result_path, n)), outputs
        )

    outcomes_df = union_all(written_dfs)
    output_counts = tuple(outcomes_df.agg(total("old_rows"), total("new_rows")).first())
    if output_counts != (input_counts := (old.count(), new.count())):
        raise RuntimeError(
            f"accounted for {output_counts} old and new rows out of {input_counts}"
        )
    return outcomes_df


def _sides(names: Sequence[str]) -> dict[str, Column]:
    record = struct(*columns(names))
    is_old = col(IS_OLD)
    row_count = col("_rows")
    return {
        "old": when(is_old, record),
        "old_rows": when(is_old, row_count).otherwise(0),
        "new": when(~is_old, record),
        "new_rows": when(~is_old, row_count).otherwise(0),
    }


def _match_records(
    records_df: DataFrame, names: Sequence[str], tier: MatchTier
) -> DataFrame:
    """Find one-to-one matches by aggregating, so groups of any size are reduced before the shuffle."""
    match_keys = {
        f"_term_{index}": column(field) if isinstance(field, str) else field
        for index, field in enumerate(tier.fields)
    }
    is_one_to_one = (count("*") == 2) & (count_if(IS_OLD) == 1)
    side_cols = _sides(names)
    return (
        records_df.withColumns(match_keys)
        .filter(all_not_null([] if tier.nulls_agree else match_keys))
        .groupBy(*match_keys)
        .agg(
            when(is_one_to_one, array(F.min("_id"), F.max("_id"))).alias("ids"),
            *[F.max(expr).alias(name) for name, expr in side_cols.items()],
        )
        .dropna(subset="ids")
        .select(lit(tier.name).alias("outcome"), *side_cols, "ids")
    )


def _format_unmatched(records_df: DataFrame, names: Sequence[str]) -> DataFrame:
    outcome = when(col(IS_OLD), "missed").otherwise("new").alias("outcome")
    return records_df.select(
        outcome, *[expr.alias(name) for name, expr in _sides(names).items()]
    )
