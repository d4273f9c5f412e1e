"""Column-level profiling: schema changes, counts, distribution drift and rename detection."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    map_from_arrays,
    stack,
    struct,
    try_divide,
    try_element_at,
    when,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from tieout.functions.columns import column, total
from tieout.functions.values import (
    coerce_for_comparison,
    encode_as_bigint,
    identity_text,
)
from tieout.operators.crowds import cell_counts, split_hot_key_rows
from tieout.operators.joins import balanced_join
from tieout.operators.ordering import with_running_totals
from tieout.operators.pairing import (
    IS_OLD,
    NEW_ROW,
    OLD_ROW,
    pack_values,
    side_counts,
    union_sides,
    union_all,
)
from tieout.sources.scratch import stage
from tieout.sources.tables import small_table
from tieout.validation import check_names

_ORDERED_TYPES = (NumericType, DateType, TimestampType, TimestampNTZType)


def profile_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the types, schema change, and exact null and distinct counts of every column.

    All columns of both sides are counted in one aggregation.
    """
    types = {"old": dict(old.dtypes), "new": dict(new.dtypes)}
    names = list({**types["old"], **types["new"]})
    value_counts = (
        _unpivot_for_profile(old, True)
        .union(_unpivot_for_profile(new, False))
        .groupBy("column_name", "number", "text")
        .agg(*side_counts())
    )
    all_columns = small_table(
        old.sparkSession, [[name] for name in names], "column_name string"
    )
    declared_types = {side: _lookup_by_column_name(types[side]) for side in types}
    is_null = col("number").isNull() & col("text").isNull()

    def aggregate_per_side(metric: str, count_fn) -> list[Column]:
        return [
            when(dtype.isNotNull(), count_fn(col(f"{side}_rows"))).alias(
                f"{side}_{metric}"
            )
            for side, dtype in declared_types.items()
        ]

    schema_change = (
        when(declared_types["old"].isNull(), "added")
        .when(declared_types["new"].isNull(), "dropped")
        .when(declared_types["old"] != declared_types["new"], "retyped")
        .otherwise("same")
    )
    return (
        union_all([value_counts, all_columns])
        .groupBy("column_name")
        .agg(
            *[dtype.alias(f"{side}_type") for side, dtype in declared_types.items()],
            schema_change.alias("schema_change"),
            *aggregate_per_side("nulls", lambda count: total(when(is_null, count))),
            *aggregate_per_side(
                "distinct", lambda count: count_if(~is_null & (count > 0))
            ),
        )
    )


def _unpivot_for_profile(df: DataFrame, is_old: bool) -> DataFrame:
    """Unpivot each cell to ``number`` (cheaper to group) if its type allows, else to ``text``."""
    stack_args = []
    for field in df.schema:
        value = column(field.name)
        if (encoded := encode_as_bigint(value, field.dataType)) is not None:
            stack_args += [lit(field.name), encoded, lit(None)]
        else:
            stack_args += [
                lit(field.name),
                lit(None),
                identity_text(value, field.dataType),
            ]
    stacked = stack(lit(len(df.columns)), *stack_args).alias(
        "column_name", "number", "text"
    )
    return df.select(lit(is_old).alias(IS_OLD), stacked)


def _lookup_by_column_name(mapping: Mapping[str, str]) -> Column:
    lookup_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return try_element_at(lookup_map, col("column_name"))


def distribution_drift(
    old: DataFrame, new: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Compute the exact distance (0 to 1) between each column's old and new non-null distributions.

    Numeric, date and timestamp columns use the Kolmogorov-Smirnov distance, and other columns use
    the total variation distance. The distance is null if either side has no non-null values.
    """
    check_names(names, old.columns, new.columns)
    unioned = union_sides(old, new, names)
    ordered_cols = [
        name
        for name in names
        if isinstance(unioned.schema[name].dataType, _ORDERED_TYPES)
    ]
    # Each ordered column keeps its type in a separate sort column, so one sort handles them all.
    sort_cols = {name: f"slot_{index}" for index, name in enumerate(ordered_cols)}
    histograms = stage(_histograms(unioned, names, sort_cols), "histograms")
    all_columns = small_table(
        old.sparkSession, [[name] for name in names], "column_name string"
    )
    totals = (
        union_all([histograms, all_columns])
        .groupBy("column_name")
        .agg(
            total("old_rows").alias("old_values"), total("new_rows").alias("new_values")
        )
    )

    is_ordered = col("column_name").isin(ordered_cols)
    frequencies = {"old_mass": col("old_rows"), "new_mass": col("new_rows")}
    distributions = histograms.filter(~is_ordered).withColumns(frequencies)
    if ordered_cols:
        order_by = [col(sort_col) for sort_col in sort_cols.values()]
        ordered_bins = histograms.filter(is_ordered)
        distributions = distributions.unionByName(
            with_running_totals(ordered_bins, ["column_name"], order_by, frequencies)
        )
    abs_diff = F.abs(
        try_divide("old_mass", "old_values") - try_divide("new_mass", "new_values")
    )
    distance = (
        when(is_ordered, F.max(abs_diff))
        .when(F.sum(abs_diff) > 2, 1.0)
        .otherwise(F.sum(abs_diff) / 2)
    )
    # ``totals`` has one row per column, so it is safe to broadcast.
    return (
        union_all([distributions, all_columns])
        .join(broadcast(totals), "column_name")
        .groupBy("column_name", "old_values", "new_values")
        .agg(distance.alias("distance"))
    )


def _histograms(
    unioned: DataFrame, names: Sequence[str], sort_cols: Mapping[str, str]
) -> DataFrame:
    def build_bin_key(name: str) -> Column:
        value = column(name)
        dtype = unioned.schema[name].dataType
        text = when(lit(name not in sort_cols), identity_text(value, dtype))
        sort_values = [
            when(lit(source == name), column(source)).alias(alias)
            for source, alias in sort_cols.items()
        ]
        bin_key = struct(
            lit(name).alias("column_name"), text.alias("text"), *sort_values
        )
        return when(value.isNotNull(), bin_key)

    return (
        unioned.select(IS_OLD, inline(array(*map(build_bin_key, names))))
        .filter(col("column_name").isNotNull())
        .groupBy("column_name", "text", *sort_cols.values())
        .agg(*side_counts())
    )


def renamed_columns(
    old: DataFrame, new: DataFrame, keys: Sequence[str], threshold: float = 0.9
) -> DataFrame:
    """Detect renames from the match rate of each dropped and added column pair, ignoring nulls."""
    check_names(keys, old.columns, new.columns)
    dropped = [name for name in old.columns if name not in new.columns]
    added = [name for name in new.columns if name not in old.columns]
    candidates = {
        f"_guess_{index}": pair for index, pair in enumerate(product(dropped, added))
    }
    counts = [
        small_table(
            old.sparkSession,
            [(label, *pair, 0, 0) for label, pair in candidates.items()],
            "guess string, old_column string, new_column string, compared bigint, agreeing bigint",
        )
    ]
    if candidates:
        counts += _agreement_counts(old, new, keys, candidates)
    match_rate = try_divide(F.sum("agreeing"), F.sum("compared"))
    return (
        union_all(counts)
        .groupBy("guess")
        .agg(
            *[F.max(name).alias(name) for name in ("old_column", "new_column")],
            *[F.sum(name).alias(name) for name in ("compared", "agreeing")],
            match_rate.alias("agreement"),
            coalesce(match_rate >= threshold, lit(False)).alias("likely_rename"),
        )
        .drop("guess")
    )


def _agreement_counts(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    candidates: Mapping[str, tuple[str, str]],
) -> list[DataFrame]:
    def build_operands(
        get_old_field, get_new_field
    ) -> tuple[dict[str, Column], dict[str, Column]]:
        old_exprs, new_exprs = {}, {}
        for label, (old_name, new_name) in candidates.items():
            old_type = old.schema[old_name].dataType
            new_type = new.schema[new_name].dataType
            old_exprs[label] = coerce_for_comparison(
                get_old_field(old_name), old_type, new_type
            )
            new_exprs[label] = coerce_for_comparison(
                get_new_field(new_name), new_type, old_type
            )
        return old_exprs, new_exprs

    old, new, hot_keys, hot_rows = split_hot_key_rows(old, new, keys)
    dropped, added = (list(dict.fromkeys(names)) for names in zip(*candidates.values()))
    pairs = balanced_join(
        pack_values(old, keys, dropped, OLD_ROW),
        pack_values(new, keys, added, NEW_ROW),
        keys,
        hot_keys=hot_keys,
    )
    old_exprs, new_exprs = build_operands(col(OLD_ROW).getField, col(NEW_ROW).getField)
    match_flags = [
        (old_exprs[label] == new_exprs[label]).alias(label) for label in candidates
    ]
    counts = [
        pairs.unpivot([], match_flags, "guess", "agrees")
        .groupBy("guess")
        .agg(F.count("agrees").alias("compared"), count_if("agrees").alias("agreeing"))
    ]
    if hot_rows:
        value_counts = hot_rows.select(*build_operands(column, column)).value_counts(
            list(candidates)
        )
        counts.append(
            cell_counts(value_counts).selectExpr(
                "column_name AS guess",
                "changed + unchanged AS compared",
                "unchanged AS agreeing",
            )
        )
    return counts
