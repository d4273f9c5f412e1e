"""Detect one-to-many splits and many-to-one merges of document lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    explode_outer,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from tieout.functions.columns import column, columns, all_not_null
from tieout.functions.subset_sums import UNDECIDED, sum_matches
from tieout.operators.joins import semi_join
from tieout.operators.pairing import IS_OLD, side_counts, union_sides, union_all
from tieout.sources.scratch import stage
from tieout.validation import check_columns


def match_splits(
    old: DataFrame,
    new: DataFrame,
    document_keys: Sequence[str],
    line_col: str,
    amount_col: str,
    *,
    most_lines: int = 400,
    most_steps: int = 5_000_000,
) -> DataFrame:
    """Match each unmatched line to those on the other side of its document that sum to it exactly.

    A line is eligible if its amount is non-null and non-zero, and its key has no nulls and occurs
    exactly once across both sides. Matches are chosen greedily: fewest parts first, then ``split``
    before ``merge``, then by line number. The result has one row per part.

    An exact subset-sum search runs in parallel across documents. A document with more than
    ``most_lines`` eligible lines, or whose search exceeds ``most_steps``, is neither approximated
    nor dropped: it gets a row of kind ``undecided`` in addition to any matches already confirmed.
    """
    keys = [*document_keys, line_col]
    check_columns(keys, [amount_col], old.columns, new.columns)
    unmatched_lines = stage(
        union_sides(old, new, [*keys, amount_col])
        .filter(all_not_null(keys))
        .groupBy(
            struct(*columns(document_keys)).alias("document"),
            column(line_col).alias("line"),
        )
        .agg(
            F.max(IS_OLD).alias(IS_OLD),
            when(count("*") == 1, F.max(column(amount_col))),
        )
        .toDF("document", "line", IS_OLD, "amount")
        .filter("amount <> 0"),
        "leftovers",
    )
    line_counts = unmatched_lines.groupBy("document").agg(*side_counts())
    candidate_docs = stage(line_counts.filter("old_rows * new_rows >= 2"), "documents")
    is_within_limit = col("old_rows") + col("new_rows") <= most_lines

    def collect_sorted_lines(condition: Column, name: str) -> Column:
        return sort_array(
            collect_list(when(condition, struct("line", "amount")))
        ).alias(name)

    def get_match_columns(role: str, split_col: str, merge_col: str) -> list[Column]:
        rows = when(col("kind") == "split", col(split_col)).otherwise(col(merge_col))
        row = rows[col(role)]
        return [
            row["line"].alias(f"{role}_{line_col}"),
            row["amount"].alias(f"{role}_{amount_col}"),
        ]

    match_array = sum_matches(col("olds.amount"), col("news.amount"), most_steps)
    matches = (
        semi_join(unmatched_lines, candidate_docs.filter(is_within_limit), ["document"])
        .groupBy("document")
        .agg(
            collect_sorted_lines(col(IS_OLD), "olds"),
            collect_sorted_lines(~col(IS_OLD), "news"),
        )
        .select("*", inline(match_array))
        .withColumn("part", explode_outer("parts"))
        .select(
            "document.*",
            "kind",
            *get_match_columns("whole", "olds", "news"),
            *get_match_columns("part", "news", "olds"),
            array_size("parts").alias("parts"),
        )
    )
    oversized_docs = candidate_docs.filter(~is_within_limit).select(
        "document.*", lit(UNDECIDED).alias("kind")
    )
    return union_all([matches, oversized_docs])
