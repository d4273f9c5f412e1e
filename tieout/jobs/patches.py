"""Cell-level patches, and three-way merges of independently edited copies of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, when

from tieout.functions.columns import any_of, columns, all_not_null
from tieout.operators.multi_source import MultiSourceTable, three_way_merge
from tieout.operators.pairing import OLD_ROW, pack_values, union_all, version_order
from tieout.operators.variants import latest_diff
from tieout.sources.filesystem import join_path
from tieout.sources.scratch import short_lived_scratch, stage
from tieout.sources.tables import write_table
from tieout.validation import check_columns


def write_patch(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    recency_cols: Sequence[str],
    patch_path: str,
) -> DataFrame:
    """Write the cell-level diff between the latest rows of ``old`` and ``new`` as a patch."""
    return write_table(latest_diff(old, new, keys, values, recency_cols), patch_path)


def apply_patch(
    old: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    recency_cols: Sequence[str],
    patch_path: str,
) -> DataFrame:
    """Apply a stored patch to ``old`` and return the new rows with a ``patched_cells`` count.

    Patched values are cast to the column types of ``old``. Rows whose value columns are all null
    are dropped.
    """
    check_columns(keys, values, old.columns)
    patch_df = old.sparkSession.read.parquet(str(patch_path))
    packed_dfs = [
        pack_values(
            old.filter(all_not_null(keys)),
            keys,
            version_order(recency_cols, values),
            OLD_ROW,
        ),
        pack_values(patch_df, keys, ["column_name", "new_value"], "_cell"),
    ]

    def patch_column(name: str) -> Column:
        cell = F.max(when(col("_cell.column_name") == name, col("_cell")))
        value = cell["new_value"].cast(old.schema[name].dataType)
        return when(cell.isNotNull(), value).otherwise(F.max(OLD_ROW)[name]).alias(name)

    return (
        union_all(packed_dfs)
        .groupBy(*columns(keys))
        .agg(
            *map(patch_column, values),
            count("_cell").cast("int").alias("patched_cells")
        )
        .filter(any_of(value.isNotNull() for value in columns(values)))
    )


def write_three_way_merge(
    table: MultiSourceTable, base: str, left: str, right: str, result_path: str
) -> DataFrame:
    """Write a three-way merge to ``<result_path>/merged`` and return that table.

    Cells that both sides changed to different values are written to ``<result_path>/conflicts``.
    """
    with short_lived_scratch(table.rows.sparkSession):
        merged_df = stage(three_way_merge(table, base, left, right), "merge")
        conflicts_df = merged_df.select(
            *columns(table.keys), inline("conflicting_cells")
        )
        write_table(conflicts_df, join_path(result_path, "conflicts"))
        return write_table(
            merged_df.drop("conflicting_cells"), join_path(result_path, "merged")
        )
