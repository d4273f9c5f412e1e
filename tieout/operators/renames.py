"""Resolve chains of renamed document references to their final reference."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count_if, lit, struct

from tieout.functions.columns import column, columns, all_not_null
from tieout.operators.diff import differing_cells, report_columns
from tieout.operators.joins import balanced_join, lookup
from tieout.operators.pairing import (
    NEW_ROW,
    OLD_ROW,
    align_column_types,
    latest_rows,
    pack_values,
)
from tieout.sources.scratch import make_rolling_stage
from tieout.validation import check_columns


def resolve_rename_chains(
    renames: DataFrame, scope: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Map each ``old_ref`` in a rename log to the ``final_ref`` at the end of its chain.

    The latest entry by ``recency`` determines a reference's successor (``new_ref``) within its
    ``scope``. References whose chain leads to a cycle are dropped. Pointer jumping doubles the hops
    covered in each iteration, so a chain of length n takes about log2(n) iterations.
    """
    source_keys = [*scope, "old_ref"]
    target_keys = [*scope, "new_ref"]
    valid_renames = renames.filter(all_not_null(["new_ref", *recency]))
    edges = latest_rows(valid_renames, source_keys, ["new_ref"], recency).withColumn(
        "_ended", lit(False)
    )
    rolling_stage = make_rolling_stage(renames.sparkSession, "renames")

    def stage_edges(df: DataFrame) -> tuple[DataFrame, int]:
        observation = Observation()
        staged = rolling_stage(
            df.observe(observation, count_if(~col("_ended")).alias("open"))
        )
        return staged, observation.get["open"]

    edges, unresolved_count = stage_edges(edges)
    while unresolved_count:
        successors = edges.select(
            *columns(scope),
            col("old_ref").alias("new_ref"),
            struct("new_ref", "_ended").alias("_onward"),
        )
        updated_edges = lookup(
            edges.filter(~col("_ended")), successors, target_keys
        ).select(
            *columns(source_keys),
            coalesce("_onward.new_ref", "new_ref").alias("new_ref"),
            coalesce("_onward._ended", lit(True)).alias("_ended"),
        )
        edges, remaining_count = stage_edges(
            updated_edges.unionByName(edges.filter("_ended"))
        )
        if remaining_count == unresolved_count:
            # Only cyclic chains remain: an acyclic one would have resolved another reference.
            break
        unresolved_count = remaining_count
    return edges.filter("_ended").select(
        *columns(source_keys), col("new_ref").alias("final_ref")
    )


def diff_across_renames(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    ref_col: str,
    ref_mapping: DataFrame,
) -> DataFrame:
    """Compute a cell diff after remapping the old side's key column ``ref_col``.

    ``ref_mapping`` is the output of :func:`resolve_rename_chains`. ``original_ref`` holds the old
    row's reference before remapping, or null if there is no old row.
    """
    check_columns(keys, values, old.columns, new.columns)
    ref_mapping = ref_mapping.withColumnRenamed("old_ref", ref_col)
    join_keys = [name for name in ref_mapping.columns if name != "final_ref"]
    renamed = lookup(
        old.select(*columns([*keys, *values])), ref_mapping, join_keys
    ).withColumns(
        {
            "original_ref": column(ref_col),
            ref_col: coalesce("final_ref", column(ref_col)),
        }
    )
    renamed, new = align_column_types(renamed, new, keys)
    id_cols = [*keys, "original_ref"]
    sides = pack_values(renamed, id_cols, values, OLD_ROW), pack_values(
        new, keys, values, NEW_ROW
    )
    diffs = balanced_join(*sides, keys, "full", sift=differing_cells(values))
    return diffs.select(*report_columns(id_cols))
