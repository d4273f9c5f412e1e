"""Distinguish formatting differences and truncation from real edits in text exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    inline,
    left,
    lit,
    lower,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tieout.functions.cells import CHANGED
from tieout.functions.columns import column, total
from tieout.functions.fields import parse_number, is_number
from tieout.functions.text import composed, without_white_space
from tieout.operators.crowds import (
    CELL_KEY,
    Crowd,
    join_value_counts,
    pair_and_split_hot_keys,
)
from tieout.operators.pairing import cells_of
from tieout.operators.rules import ENTRY, by_cell
from tieout.sources.scratch import stage
from tieout.validation import check_columns

# Each cause applies if the values are equal after its normalization. Listed in precedence order.
_TEXT_NORMALIZERS = {
    "white_space": without_white_space,
    "letter_case": lower,
    "unicode_form": composed,
}


def classify_change_cause(old: Column, new: Column) -> Column:
    """Return the first cause that explains the difference between two unequal strings."""
    cause = when(
        is_number(old) & is_number(new),
        when(parse_number(old) == parse_number(new), "number_format").otherwise(
            "number_change"
        ),
    )
    for name, normalize in _TEXT_NORMALIZERS.items():
        cause = cause.when(normalize(old) == normalize(new), name)
    return cause.when(
        old.startswith(new) | new.startswith(old), "truncation"
    ).otherwise("other")


def change_causes(
    old: DataFrame, new: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Count paired cells with unequal strings by value column and :func:`classify_change_cause`."""
    check_columns(keys, values, old.columns, new.columns)
    string_cols = {name: column(name).cast("string") for name in values}
    old = old.withColumns(string_cols)
    new = new.withColumns(string_cols)
    pairs, hot_rows = pair_and_split_hot_keys(old, new, keys, values, "inner")
    changes = by_cell(pairs, cells_of(pairs, values)).select(f"{ENTRY}.*")
    causes = changes.filter(F.col("type") == CHANGED).select(
        "column_name",
        classify_change_cause(F.col("old_value"), F.col("new_value")).alias("cause"),
        lit(1).cast("bigint").alias("pairs"),
    )
    if hot_rows:
        causes = causes.union(_hot_key_causes(hot_rows, values))
    cause_counts = causes.groupBy("column_name", "cause").agg(
        F.sum("pairs").alias("cell_count")
    )
    return cause_counts.filter("cell_count > 0")


def _hot_key_causes(hot_rows: Crowd, values: Sequence[str]) -> DataFrame:
    """Count all unequal pairs under a default cause, then reclassify the few similar pairs."""
    value = F.col("value")
    old_rows = F.col("old_rows")
    new_rows = F.col("new_rows")
    counts = stage(hot_rows.value_counts(values).filter(value.isNotNull()), "causes")

    def count_unequal_pairs(condition: Column) -> Column:
        old_count = when(condition, old_rows)
        new_count = when(condition, new_rows)
        return total(old_count) * total(new_count) - total(old_count * new_count)

    numeric_count = count_unequal_pairs(is_number(value))
    default_counts = counts.groupBy(*CELL_KEY).agg(
        numeric_count.alias("number_change"),
        (count_unequal_pairs(lit(True)) - numeric_count).alias("other"),
    )
    baseline = default_counts.unpivot(
        "column_name", ["number_change", "other"], "cause", "pairs"
    )

    old, new = F.col("old_value"), F.col("new_value")
    similar_pairs = (
        join_value_counts(
            _with_similarity_hashes(counts, True),
            _with_similarity_hashes(counts, False),
            [*CELL_KEY, "likeness"],
        )
        .filter(old != new)
        .distinct()
        .withColumn("cause", classify_change_cause(old, new))
    )
    default_cause = when(is_number(old) & is_number(new), "number_change").otherwise(
        "other"
    )
    reversal = struct(default_cause.alias("cause"), (-F.col("pairs")).alias("pairs"))
    adjustments = array(struct("cause", "pairs"), reversal)
    return baseline.union(similar_pairs.select("column_name", inline(adjustments)))


def _with_similarity_hashes(counts: DataFrame, is_old: bool) -> DataFrame:
    """Explode each value into hashed blocking keys shared with similar values on the other side."""
    value = F.col("value")
    normalized = [normalize(value) for normalize in _TEXT_NORMALIZERS.values()]
    normalized.append(coalesce(parse_number(value).cast("string"), value))
    normalized_hashes = [
        xxhash64(lit(f"form {index}"), col) for index, col in enumerate(normalized)
    ]
    value_hash = xxhash64(lit(is_old), value)
    prefix_hashes = transform(
        sequence(lit(0), F.length(value)),
        lambda length: xxhash64(lit(not is_old), left(value, length)),
    )
    hashes = concat(array(*normalized_hashes, value_hash), prefix_hashes)
    return counts.withColumn("likeness", hashes).withColumn(
        "likeness", explode("likeness")
    )
