"""Count row pairs for hot keys without materializing them.

A key with a million rows on each side produces a trillion pairs. A report has to list them, but
counts can be derived from the value frequencies on each side. Operators that only need counts
therefore join the regular keys and compute the hot keys' counts arithmetically.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, col, inline, lit, struct, when

from tieout.functions.columns import column, columns, total
from tieout.functions.values import coerce_for_comparison, identity_text
from tieout.operators.hot_keys import HotKeys, find_hot_keys
from tieout.operators.joins import balanced_join
from tieout.operators.pairing import IS_OLD, align_column_types, pair_rows, side_counts
from tieout.validation import check_columns

CELL_KEY = ["key", "column_name"]


@dataclass(frozen=True)
class Crowd:
    """Rows whose key has no nulls and is hot on both sides. The number of such keys is bounded."""

    old: DataFrame
    new: DataFrame
    keys: Sequence[str]

    def select(self, old: Mapping[str, Column], new: Mapping[str, Column]) -> "Crowd":
        """Project each side to its key columns and the given value expressions."""

        def project_side(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
            aliased = [expr.alias(name) for name, expr in exprs.items()]
            return df.select(*columns(self.keys), *aliased)

        return Crowd(
            project_side(self.old, old), project_side(self.new, new), self.keys
        )

    def rows(self, values: Sequence[str]) -> DataFrame:
        """Union both sides as ``key``, ``_is_old`` and the values' ``identities`` and ``texts``."""

        def project_side(df: DataFrame, other_df: DataFrame, is_old: bool) -> DataFrame:
            coerced = [
                coerce_for_comparison(
                    column(name),
                    df.schema[name].dataType,
                    other_df.schema[name].dataType,
                )
                for name in values
            ]
            types = [field.dataType for field in df.select(*coerced).schema]
            return df.select(
                struct(*columns(self.keys)).alias("key"),
                lit(is_old).alias(IS_OLD),
                array(*map(identity_text, coerced, types)).alias("identities"),
                array(*[value.cast("string") for value in columns(values)]).alias(
                    "texts"
                ),
            )

        return project_side(self.old, self.new, True).union(
            project_side(self.new, self.old, False)
        )

    def value_counts(
        self, values: Sequence[str], *, by_text: bool = False
    ) -> DataFrame:
        """Count ``old_rows`` and ``new_rows`` per ``key``, ``column_name`` and ``value``.

        Null values are included. ``old_text`` and ``new_text`` are the value's string
        representation on each side. ``by_text`` counts equal values separately if their
        representations differ, such as 0.0 and -0.0.
        """
        cells = arrays_zip(
            lit(list(values)).alias("column_name"), "identities", "texts"
        )
        is_old, text = col(IS_OLD), col("texts")
        return (
            self.rows(values)
            .select("key", IS_OLD, inline(cells))
            .groupBy(
                *CELL_KEY,
                col("identities").alias("value"),
                *([text] if by_text else []),
            )
            .agg(
                F.min(when(is_old, text)).alias("old_text"),
                F.min(when(~is_old, text)).alias("new_text"),
                *side_counts(),
            )
            .drop("texts")
        )


def split_hot_key_rows(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, HotKeys, Crowd | None]:
    """Split out the rows whose key is hot on both sides.

    Returns the remaining old and new rows, the hot keys to use when joining them, and the
    split-out rows as a :class:`Crowd`, or None if there are none.
    """
    old, new = align_column_types(old, new, keys)
    hot_keys = find_hot_keys(old, new, keys).current()
    shared_hot_keys = hot_keys.crowded()
    if not shared_hot_keys:
        return old, new, hot_keys, None
    (old_hot, old), (new_hot, new) = shared_hot_keys.split(
        old, keys
    ), shared_hot_keys.split(new, keys)
    return old, new, hot_keys, Crowd(old_hot, new_hot, keys)


def pair_and_split_hot_keys(
    old: DataFrame, new: DataFrame, keys: Sequence[str], values: Sequence[str], how: str
) -> tuple[DataFrame, Crowd | None]:
    """Return the row pairs for regular keys, and any rows whose key is hot on both sides."""
    check_columns(keys, values, old.columns, new.columns)
    old, new, hot_keys, hot_rows = split_hot_key_rows(old, new, keys)
    return pair_rows(old, new, keys, values, how, hot_keys=hot_keys), hot_rows


def cell_counts(value_counts: DataFrame) -> DataFrame:
    """Count pairs by change type for each ``key`` and ``column_name``.

    ``filled``, ``emptied``, ``changed`` and ``unchanged`` count pairs; the last two require both
    values to be non-null. ``old_rows`` and ``new_rows`` count rows, and ``old_values`` and
    ``new_values`` count rows with a non-null value.
    """
    old_rows = col("old_rows")
    new_rows = col("new_rows")
    has_value = col("value").isNotNull()
    old_values = total(when(has_value, old_rows))
    new_values = total(when(has_value, new_rows))
    unchanged = total(when(has_value, old_rows * new_rows))
    return value_counts.groupBy(*CELL_KEY).agg(
        F.sum(old_rows).alias("old_rows"),
        F.sum(new_rows).alias("new_rows"),
        old_values.alias("old_values"),
        new_values.alias("new_values"),
        ((F.sum(old_rows) - old_values) * new_values).alias("filled"),
        (old_values * (F.sum(new_rows) - new_values)).alias("emptied"),
        (old_values * new_values - unchanged).alias("changed"),
        unchanged.alias("unchanged"),
    )


def join_value_counts(
    old_counts: DataFrame, new_counts: DataFrame, on: Sequence[str] = tuple(CELL_KEY)
) -> DataFrame:
    """Join each ``old_value`` to each ``new_value`` per key and column, with their ``pairs`` count.

    The inputs are value counts; the caller must keep the number per key small. Their text columns
    are passed through.
    """

    def project_side(counts: DataFrame, side: str) -> DataFrame:
        present = counts.filter(col(f"{side}_rows") > 0)
        side_cols = [name for name in counts.columns if name.startswith(f"{side}_")]
        return present.select(*on, col("value").alias(f"{side}_value"), *side_cols)

    sides = project_side(old_counts, "old"), project_side(new_counts, "new")
    hot_keys = replace(find_hot_keys(*sides, on).current(), multiplies=True)
    joined = balanced_join(*sides, on, hot_keys=hot_keys)
    extra_keys = [name for name in on if name not in CELL_KEY]
    return joined.withColumn("pairs", col("old_rows") * col("new_rows")).drop(
        *extra_keys
    )
