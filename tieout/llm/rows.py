"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    create_map,
    desc,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from tieout.functions.columns import column, columns
from tieout.sources.scratch import stage

_BROADCAST_GROUPS = 100_000
_LARGEST_GROUPS = 1000
_MOST_LABELS = 1000
_ROWS_PER_STRATUM = 50


def clean_text_column(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``rows``."""
    existing_names = {col_name.lower() for col_name in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct to ``rows`` as columns, replacing any with the same names."""
    temp_name = unique_column_name(rows, "record")
    rows = rows.withColumn(temp_name, struct_col)
    fields = rows.schema[temp_name].dataType.names
    return rows.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def attach(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Left-join ``rows`` to ``groups``, which has one row per ``key`` and a row count in ``size``.

    ``groups`` should be a narrow, materialized table. If it has too many rows to broadcast, only
    the 1,000 largest groups are broadcast. This limits skew: no shuffled key holds more than 0.1%
    of the rows.
    """
    if groups.count() <= _BROADCAST_GROUPS:
        return rows.join(broadcast(groups), key, "left")
    largest_groups = broadcast(groups.orderBy(desc(size), key).limit(_LARGEST_GROUPS))
    remaining_rows = rows.join(largest_groups, key, "left_anti").join(
        groups, key, "left"
    )
    return rows.join(largest_groups, key).unionByName(remaining_rows)


def row_key(id_column: str, text_column: str) -> Column:
    """Build a non-null document key from the id and text hash, as ids may be duplicated or null."""
    return concat_ws(
        ":", column(id_column).cast("string"), xxhash64(column(text_column))
    )


def deduplicate_by_group(
    docs: DataFrame,
    candidates: DataFrame,
    group_column: str,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Keep one row of ``docs`` per ``group_column`` value in ``candidates``, joining on ``row_key``.

    Among rows with the same id and text, keep the one with the lowest hash of its other columns.
    """
    join_key = unique_column_name(docs, "row_key")
    rank_column = unique_column_name(docs, "copy")
    keys_to_keep = (
        candidates.groupBy(group_column)
        .agg(F.min("row_key").alias(join_key))
        .select(join_key)
    )
    tiebreaker = to_json(
        struct(*columns(name for name in docs.columns if name != text_column))
    )
    dedup_window = Window.partitionBy(join_key).orderBy(xxhash64(tiebreaker))
    return (
        docs.withColumn(join_key, row_key(id_column, text_column))
        .withColumn(rank_column, row_number().over(dedup_window))
        .filter(col(rank_column) == 1)
        .join(keys_to_keep, join_key, "left_semi")
        .select(*columns(docs.columns))
    )


def sample_per_label(examples: DataFrame, max_per_label: int) -> tuple[DataFrame, dict]:
    """Sample at most ``max_per_label`` distinct ``text`` values for each ``label``.

    Return the sample and the input row count of each label. Sampling is by text hash, so it is
    independent of partitioning and duplicates count once. Rows with a null label are dropped.
    """
    examples = examples.filter(col("label").isNotNull())
    label_counts = dict(
        sorted(examples.groupBy("label").count().limit(_MOST_LABELS + 1).collect())
    )
    if len(label_counts) > _MOST_LABELS:
        raise ValueError(f"more than {_MOST_LABELS} different labels")
    if not label_counts:
        return examples, label_counts
    label_count = create_map(
        *[lit(x) for entry in label_counts.items() for x in entry]
    )[col("label")]
    num_strata = max(1, max_per_label // _ROWS_PER_STRATUM)
    stratum_window = Window.partitionBy(
        "label", pmod(F.hash("lot"), num_strata)
    ).orderBy("lot")
    sample = (
        examples.withColumn("lot", xxhash64("text"))
        .filter(pmod("lot", label_count) < 2 * max_per_label)
        .dropDuplicates(["label", "lot"])
        .withColumn("place", row_number().over(stratum_window))
        .filter(col("place") <= max_per_label // num_strata)
    )
    return stage(sample.select("label", "text"), "sample"), label_counts
