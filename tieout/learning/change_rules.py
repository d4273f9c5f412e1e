"""Summarize a large diff with a few rules, such as "amount times 1.03 where channel = api".

For each changed cell, infer the *effects* (transformations) that reproduce its new value exactly.
A rule applies an effect to a *segment*: the rows matching up to two conditions. Frequent rules are
selected greedily by gain: newly explained cells minus incorrectly predicted rows.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    datediff,
    explode,
    inline,
    length,
    lit,
    lower,
    trim,
    try_divide,
    try_subtract,
    upper,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, NumericType, StringType

from tieout.functions.cells import Cell
from tieout.functions.columns import any_of, columns
from tieout.functions.fields import plain_number
from tieout.operators.joins import lookup, semi_join
from tieout.operators.pairing import (
    NEW_ROW,
    OLD_ROW,
    cells_of,
    max_struct_per_key,
    align_column_types,
    union_all,
    version_order,
)
from tieout.sources.scratch import stage
from tieout.sources.tables import small_table
from tieout.validation import check_columns, check_names

_RULE_COLUMNS = ["column_name", "effect", "condition"]
_RULE_SCHEMA = (
    "kind string, rule_id int, column_name string, effect string, condition string, "
    "cells bigint, segment_rows bigint, precision double"
)
_MIN_CELLS = 10


def explain_changes(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    context_cols: Sequence[str],
    recency_cols: Sequence[str] = (),
    *,
    max_rules: int = 10,
    min_share: float = 0.002,
) -> DataFrame:
    """Return change rules for matched keys (``kind`` = ``rule``) and one row per unexplained cell.

    Conditions test ``context_cols``, using the old value if the column exists in ``old``. A rule
    must hold for most matched keys in its segment and explain at least ``min_share`` of the changed
    cells of all matched keys. Rules do not apply to keys present on only one side; their cells are
    listed with ``condition`` set to ``new key`` or ``missed key``. The ``cells`` column sums to
    the number of cells that differ between the latest rows.
    """
    pairs_df = stage(
        _build_change_features(old, new, keys, values, context_cols, recency_cols),
        "changes",
    )
    cells_df = pairs_df.select(
        *columns(keys), "_context", "_one_sided", inline("_changes")
    )
    is_matched = col("_one_sided").isNull()
    updates_df = cells_df.filter(is_matched)
    min_support = max(_MIN_CELLS, min_share * updates_df.count())
    candidates_df = _find_candidate_rules(
        pairs_df.filter(is_matched), updates_df, len(context_cols), min_support
    )
    rules = _select_rules_greedily(
        updates_df, candidates_df, len(context_cols), min_support, max_rules
    )

    unexplained_df = cells_df.filter(
        ~(is_matched & _matches_any_rule(rules, len(context_cols)))
    ).select(
        col("_one_sided").alias("condition"),
        lit("unexplained").alias("kind"),
        lit(1).cast("bigint").alias("cells"),
        "column_name",
        *columns(keys),
        "old_value",
        "new_value",
    )
    rule_rows = [
        ("rule", rule_id, *rule) for rule_id, rule in enumerate(rules, start=1)
    ]
    return union_all(
        [small_table(old.sparkSession, rule_rows, _RULE_SCHEMA), unexplained_df]
    )


def _build_change_features(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    context_cols: Sequence[str],
    recency_cols: Sequence[str],
) -> DataFrame:
    """Return one row per key with the conditions it satisfies and its changed cells."""
    check_columns(keys, values, old.columns, new.columns)
    check_names(context_cols, [*old.columns, *new.columns])
    old, new = align_column_types(old, new, [*keys, *values])
    side_by_col = {
        name: OLD_ROW if name in old.columns else NEW_ROW for name in context_cols
    }
    sides = {
        side: (
            df,
            version_order(
                recency_cols,
                [*values, *(n for n in context_cols if side_by_col[n] == side)],
            ),
        )
        for side, df in ((OLD_ROW, old), (NEW_ROW, new))
    }
    pairs_df = max_struct_per_key(keys, sides)
    key_status = when(col(OLD_ROW).isNull(), "new key").when(
        col(NEW_ROW).isNull(), "missed key"
    )

    def format_condition(name: str) -> Column:
        value = col(side_by_col[name])[name].cast("string")
        return coalesce(concat(lit(f"{name} = "), value), lit(f"{name} is null"))

    def build_change(cell: Cell) -> Column:
        effects = array_compact(
            array(*_infer_effects(cell, old.schema[cell.name].dataType))
        )
        return when(cell.differs, cell.entry(cell.kind).withField("effects", effects))

    return pairs_df.select(
        *columns(keys),
        key_status.alias("_one_sided"),
        array(*map(format_condition, context_cols))
        .cast("array<string>")
        .alias("_context"),
        array_compact(array(*map(build_change, cells_of(pairs_df, values)))).alias(
            "_changes"
        ),
    )


def _infer_effects(cell: Cell, data_type: DataType) -> list[Column]:
    """Return a description per candidate effect, null if it does not produce the new value."""

    def format_effect(operation: str, operand: Column) -> Column:
        return concat(lit(f"{operation} "), operand.cast("string"))

    effects = [coalesce(format_effect("set to", cell.new), lit("emptied"))]
    if isinstance(data_type, DateType):
        effects.append(format_effect("days added:", datediff(cell.new, cell.old)))
    elif isinstance(data_type, StringType):
        transforms = {"upper-cased": upper, "lower-cased": lower, "trimmed": trim}
        effects += [
            when(func(cell.old) == cell.new, name) for name, func in transforms.items()
        ]
    elif isinstance(data_type, NumericType):
        before = cell.old.cast("double")
        after = cell.new.cast("double")
        # The product may have been rounded up or down to the column's scale.
        rounding_unit = (
            10.0 ** -data_type.scale if isinstance(data_type, DecimalType) else 0.0
        )
        tolerance = 0.99 * rounding_unit + 1e-12 * F.abs(after)
        factors = [
            try_divide(after, before).try_cast(f"decimal(18,{n})") for n in (2, 3)
        ]
        valid_factors = [
            when((f != 1) & (F.abs(before * f - after) <= tolerance), f)
            for f in factors
        ]
        effects.append(
            format_effect(
                "times", plain_number(coalesce(*valid_factors).cast("string"))
            )
        )
        effects.append(format_effect("plus", try_subtract(cell.new, cell.old)))
    return effects


def _build_segment_conditions(num_context_cols: int) -> Column:
    """Build an array of all segment conditions that a row's ``_context`` satisfies."""
    conditions = [col("_context")[i] for i in range(num_context_cols)]
    conjunctions = [concat_ws(" and ", *pair) for pair in combinations(conditions, 2)]
    return array(lit("always"), *conditions, *conjunctions)


def _find_candidate_rules(
    pairs_df: DataFrame, cells_df: DataFrame, num_context_cols: int, min_support: float
) -> DataFrame:
    """Find rules with at least ``min_support`` hits that hold for most of their ``segment_rows``."""
    effect_keys = _RULE_COLUMNS[:2]
    effects_df = cells_df.select(
        "column_name", explode("effects").alias("effect"), "_context"
    )
    frequent_df = (
        effects_df.groupBy(*effect_keys).count().filter(col("count") >= min_support)
    )
    hits_df = (
        semi_join(effects_df, stage(frequent_df, "effects"), effect_keys)
        .withColumn("condition", explode(_build_segment_conditions(num_context_cols)))
        .groupBy(*_RULE_COLUMNS)
        .agg(count("*").alias("hits"))
        .filter(col("hits") >= min_support)
    )
    contexts_df = pairs_df.groupBy("_context").count()
    segments_df = contexts_df.withColumn(
        "condition", explode(_build_segment_conditions(num_context_cols))
    )
    candidates_df = (
        lookup(segments_df, stage(hits_df, "rules"), ["condition"], "inner")
        .groupBy(*_RULE_COLUMNS, "hits")
        .agg(F.sum("count").alias("segment_rows"))
        .filter("2 * hits > segment_rows")
    )
    return stage(candidates_df, "rules")


def _select_rules_greedily(
    cells_df: DataFrame,
    candidates_df: DataFrame,
    num_context_cols: int,
    min_support: float,
    max_rules: int,
) -> list[Row]:
    """Repeatedly select the candidate with the highest gain on the remaining unexplained cells."""
    coverage_df = (
        lookup(
            cells_df.withColumn("effect", explode("effects")),
            candidates_df,
            _RULE_COLUMNS[:2],
            "inner",
        )
        .filter(
            array_contains(
                _build_segment_conditions(num_context_cols), col("condition")
            )
        )
        .groupBy(*candidates_df.columns, "effects", "_context")
        .count()
    )
    coverage_df = stage(coverage_df, "rules")
    gain = col("cells") - (col("segment_rows") - col("hits"))
    rules = []
    while len(rules) < max_rules:
        best_rule = (
            coverage_df.filter(~_matches_any_rule(rules, num_context_cols))
            .groupBy(*candidates_df.columns)
            .agg(F.sum("count").alias("cells"))
            .filter((col("cells") >= min_support) & (gain >= min_support / 2))
            .orderBy(gain.desc(), length("condition"), *_RULE_COLUMNS)
            .select(
                *_RULE_COLUMNS,
                "cells",
                "segment_rows",
                col("hits") / col("segment_rows"),
            )
            .first()
        )
        if best_rule is None:
            break
        rules.append(best_rule)
    return rules


def _matches_any_rule(rules: Sequence[Row], num_context_cols: int) -> Column:
    return any_of(
        (col("column_name") == rule.column_name)
        & array_contains("effects", rule.effect)
        & array_contains(_build_segment_conditions(num_context_cols), rule.condition)
        for rule in rules
    )
