"""Low-cost estimates from sketches and samples, for profiling data before a full comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    to_json,
    try_divide,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, IntegralType, LongType

from tieout.functions.columns import column, columns, all_not_null, total
from tieout.operators.crowds import (
    CELL_KEY,
    Crowd,
    cell_counts,
    join_value_counts,
    pair_and_split_hot_keys,
)
from tieout.operators.multi_source import source_names, source_pairs
from tieout.operators.ordering import with_running_totals
from tieout.operators.pairing import (
    IS_OLD,
    cells_of,
    align_column_types,
    union_sides,
    union_all,
)
from tieout.operators.rules import ENTRY, by_cell
from tieout.operators.summaries import OUTCOMES, key_outcomes
from tieout.sources.scratch import stage
from tieout.validation import check_columns, check_names

# Log2 of the sketch sizes. The standard errors are about 0.4%.
_DISTINCT_SKETCH_BITS = 16
_KEY_SKETCH_BITS = 16
# Keeps the frequent-items sketch error below 0.1% of a column's differing cells.
_TRACKED_REPLACEMENTS = 2_000
_NEGLIGIBLE_FRACTION = 0.001
_QUANTILE_ACCURACY = 10_000
# Number of points used to approximate each distribution when merging distributions.
_QUANTILE_POINTS = 2_000
_SAMPLE_RESOLUTION = 1_000_000


def distinct_counts(old: DataFrame, new: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count each column's non-nulls (exact) and distinct values (HLL, per side and combined)."""
    check_names(names, old.columns, new.columns)

    def profile_column(name: str) -> Column:
        old_hashes, new_hashes = (
            when(on_side & column(name).isNotNull(), xxhash64(column(name)))
            for on_side in (col(IS_OLD), ~col(IS_OLD))
        )
        sketches = [
            hll_sketch_agg(h, _DISTINCT_SKETCH_BITS) for h in (old_hashes, new_hashes)
        ]
        return struct(
            lit(name).alias("column_name"),
            count(old_hashes).alias("old_values"),
            count(new_hashes).alias("new_values"),
            hll_sketch_estimate(sketches[0]).alias("old_distinct"),
            hll_sketch_estimate(sketches[1]).alias("new_distinct"),
            hll_sketch_estimate(hll_union(*sketches)).alias("combined_distinct"),
        )

    stats = union_sides(old, new, names).agg(
        array(*map(profile_column, names)).alias("profiles")
    )
    return stats.select(inline("profiles"))


def key_sketches(df: DataFrame, keys: Sequence[str], source_col: str) -> DataFrame:
    """Build a theta ``sketch`` (under 1 MB) of each source's keys, skipping keys with nulls."""
    sketch = theta_sketch_agg(xxhash64(*columns(keys)), _KEY_SKETCH_BITS)
    return (
        df.filter(all_not_null([*keys, source_col]))
        .groupBy(column(source_col).alias("source"))
        .agg(sketch.alias("sketch"))
    )


def key_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the per-source and shared key counts for each pair of :func:`key_sketches`."""
    a_keys = theta_sketch_estimate("a.sketch")
    b_keys = theta_sketch_estimate("b.sketch")
    shared_keys = theta_sketch_estimate(theta_intersection("a.sketch", "b.sketch"))
    return source_pairs(sketches, source_names(sketches, "source")).select(
        col("a.source").alias("source_a"),
        col("b.source").alias("source_b"),
        a_keys.alias("a_keys"),
        b_keys.alias("b_keys"),
        least(shared_keys, a_keys, b_keys).alias("shared_keys"),
    )


def sampled_outcomes(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    fraction: float = 0.1,
) -> DataFrame:
    """Return the rates of New, Missed, Equal and Changed keys in a sample of the keys.

    Keys are sampled by hash before any shuffle, so both sides and all reruns use the same keys.
    """
    check_columns(keys, values, old.columns, new.columns)
    old, new = align_column_types(old, new, keys)
    in_sample = (
        pmod(xxhash64(*columns(keys)), _SAMPLE_RESOLUTION)
        < fraction * _SAMPLE_RESOLUTION
    )

    def summarize(outcome: str) -> Column:
        keys_with_outcome = count_if(col("outcome") == outcome)
        return struct(
            lit(outcome).alias("outcome"),
            count("*").alias("sample_size"),
            keys_with_outcome.alias("sampled_keys"),
            try_divide(keys_with_outcome, count("*")).alias("rate"),
        )

    outcomes = key_outcomes(old.filter(in_sample), new.filter(in_sample), keys, values)
    return outcomes.agg(array(*map(summarize, OUTCOMES)).alias("shares")).select(
        inline("shares")
    )


def frequent_replacements(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    min_share: float = 0.0075,
) -> DataFrame:
    """Find old-to-new replacements estimated at ``min_share`` or more of a column's differences.

    Estimates are within 0.2% of ``column_cells``, the exact count of differing cells. By default,
    every replacement with a share of at least 1% is therefore reported, and none below 0.5%.
    """
    pairs, skewed = pair_and_split_hot_keys(old, new, keys, values, "inner")
    replacement = to_json(array("old_value", "new_value"))
    top_k = lit(round(1 / _NEGLIGIBLE_FRACTION))
    max_tracked = lit(_TRACKED_REPLACEMENTS)
    top_items = (
        by_cell(pairs, cells_of(pairs, values))
        .select(f"{ENTRY}.*")
        .groupBy("column_name")
        .agg(
            count("*").alias("column_cells"),
            call_function("approx_top_k", replacement, top_k, max_tracked).alias("top"),
        )
    )
    top_items = stage(top_items, "replacements")
    value_pair = from_json("item", "array<string>")
    counts = top_items.select("column_name", inline("top")).select(
        "column_name",
        value_pair[0].alias("old_value"),
        value_pair[1].alias("new_value"),
        "count",
    )
    totals = top_items.select("column_name", "column_cells")
    if skewed:
        skewed_counts, skewed_totals = _hot_key_replacements(skewed, values)
        counts = counts.union(skewed_counts)
        totals = totals.union(skewed_totals)
    totals = totals.groupBy("column_name").agg(
        F.sum("column_cells").alias("column_cells")
    )
    # ``totals`` has one row per column, so it is safe to broadcast.
    return (
        counts.join(broadcast(totals), "column_name")
        .groupBy("column_name", "old_value", "new_value", "column_cells")
        .agg(F.sum("count").alias("cell_count"))
        .filter(col("cell_count") >= min_share * col("column_cells"))
    )


def _with_key_totals(
    skewed: Crowd, values: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return hot-key value counts with per-key cell totals as ``whole``, and the totals alone."""
    counts = stage(skewed.value_counts(values), "crowd")
    totals = stage(cell_counts(counts), "crowd")
    # Safe to broadcast: one row per many-to-many hot key and column.
    key_totals = broadcast(
        totals.select(*CELL_KEY, struct("*").dropFields(*CELL_KEY).alias("whole"))
    )
    return counts.join(key_totals, CELL_KEY), totals


def _hot_key_replacements(
    skewed: Crowd, values: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return replacement counts (omitting values rare in their key) and differing-cell totals."""
    counts, totals = _with_key_totals(skewed, values)
    threshold = _NEGLIGIBLE_FRACTION * expr(
        "whole.filled + whole.emptied + whole.changed"
    )
    old_df = counts.filter(expr("old_rows * (whole.new_rows - new_rows)") > threshold)
    new_df = counts.filter(expr("new_rows * (whole.old_rows - old_rows)") > threshold)
    replacements = join_value_counts(old_df, new_df).filter(
        "old_value IS DISTINCT FROM new_value"
    )
    return (
        replacements.select("column_name", "old_text", "new_text", "pairs"),
        totals.selectExpr("column_name", "filled + emptied + changed"),
    )


def change_quantiles(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of the absolute changes in numeric columns and date columns (in days).

    Each ``change_size`` is an observed change within one percentage point of the requested rank.
    """
    check_columns(keys, values, old.columns, new.columns)
    old, new = align_column_types(
        _dates_as_days(old, values), _dates_as_days(new, values), values
    )
    # Numeric columns with no common exact type were cast to string, so fall back to double.
    casts = {
        name: column(name).cast("double")
        for name in values
        if (name, "string") in old.dtypes
    }
    old, new = old.withColumns(casts), new.withColumns(casts)
    pairs, skewed = pair_and_split_hot_keys(old, new, keys, values, "inner")
    deltas = [
        F.abs(c.new - c.old).cast("double").alias(c.name)
        for c in cells_of(pairs, values)
    ]
    sizes = pairs.unpivot([], deltas, "column_name", "size").filter("size > 0")

    def compute_quantiles(ranks: Sequence[float]) -> DataFrame:
        quantiles = percentile_approx(
            "size", expr(f"array{(*ranks, 1.0)}"), _QUANTILE_ACCURACY
        )
        return sizes.groupBy("column_name").agg(
            count("*").alias("changes"), quantiles.alias("found")
        )

    if skewed:
        ranks = [step / _QUANTILE_POINTS for step in range(1, _QUANTILE_POINTS)]
        quantiles_df = _merge_quantiles(
            compute_quantiles(ranks), skewed, values, percentiles
        )
    else:
        quantiles_df = compute_quantiles(
            [percentile / 100 for percentile in percentiles]
        )
    requested = posexplode(lit(list(percentiles))).alias("index", "percentile")
    return quantiles_df.select("*", requested).select(
        "column_name",
        "percentile",
        "changes",
        expr("found[index]").alias("change_size"),
    )


def _dates_as_days(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Convert dates to epoch days and widen integers so that subtraction cannot overflow."""
    conversions = {}
    for name in names:
        data_type = df.schema[name].dataType
        if isinstance(data_type, DateType):
            conversions[name] = unix_date(column(name))
        elif isinstance(data_type, IntegralType):
            wider_type = "decimal(19,0)" if data_type == LongType() else "bigint"
            conversions[name] = column(name).cast(wider_type)
    return df.withColumns(conversions)


def _merge_quantiles(
    non_skewed: DataFrame,
    skewed: Crowd,
    values: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Compute percentiles from evenly spaced quantiles of non-skewed keys plus hot-key changes."""
    non_skewed = stage(non_skewed, "quantiles")
    counts, totals = _with_key_totals(skewed, values)
    weighted = [
        non_skewed.select(
            "column_name",
            explode("found").alias("size"),
            (col("changes") / F.size("found")).alias("weight"),
        )
    ]
    for name in values:
        typed = counts.filter((col("column_name") == name) & col("value").isNotNull())
        typed = typed.withColumn(
            "value", col("value").try_cast(skewed.old.schema[name].dataType)
        )
        weighted.append(
            join_value_counts(
                _bin_value_counts(typed, "old", "new"),
                _bin_value_counts(typed, "new", "old"),
            ).select(
                "column_name",
                F.abs(col("new_value") - col("old_value")).cast("double").alias("size"),
                col("pairs").cast("double").alias("weight"),
            )
        )
    points = union_all(weighted).filter("size > 0").groupBy("column_name", "size")
    points = stage(points.agg(F.sum("weight").alias("weight")), "quantiles")
    column_totals = (
        union_all([non_skewed, totals.withColumnRenamed("changed", "changes"), points])
        .groupBy("column_name")
        .agg(total("changes").alias("changes"), F.sum("weight").alias("mass"))
    )
    running_weight = {"below": col("weight")}
    cumulative = with_running_totals(
        points, ["column_name"], [col("size")], running_weight
    )
    quantiles = [
        F.min(when(col("below") >= col("mass") * percentile / 100, col("size")))
        for percentile in percentiles
    ]
    return (
        cumulative.join(broadcast(column_totals), "column_name")
        .groupBy("column_name", "changes")
        .agg(
            array(*[coalesce(size, F.max("size")) for size in quantiles]).alias("found")
        )
    )


def _bin_value_counts(counts: DataFrame, side: str, other: str) -> DataFrame:
    """Group one side's values into about ``_QUANTILE_POINTS`` bins per key.

    Each bin accounts for an equal share of the key's changes. A value gets its own bin if it
    crosses a bin boundary or is the majority value on the other side.
    """
    rows = col(f"{side}_rows")
    mismatches = expr(f"whole.{other}_values - {other}_rows")
    present = counts.filter((rows > 0) & (col("whole.changed") > 0))
    cumulative = with_running_totals(
        present, CELL_KEY, [col("value")], {"upto": rows * mismatches}
    )

    def get_bin(changes: Column) -> Column:
        return floor(changes / col("whole.changed") * _QUANTILE_POINTS)

    first_bin = get_bin(col("upto") - rows * mismatches)
    last_bin = get_bin(col("upto"))
    needs_own_bin = (first_bin != last_bin) | (mismatches < col(f"{other}_rows"))
    return cumulative.groupBy(
        *CELL_KEY, first_bin, when(needs_own_bin, col("value"))
    ).agg(F.max("value").alias("value"), F.sum(rows).alias(f"{side}_rows"))
