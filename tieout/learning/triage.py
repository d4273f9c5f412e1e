"""Classify differences as defects or harmless, using past review verdicts as labels."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    datediff,
    floor,
    length,
    lit,
    log,
    signum,
    transform,
    try_divide,
    when,
)

from tieout.functions.fields import parse_date, parse_number
from tieout.learning.traits import TraitModel, report_metrics, build_features
from tieout.operators.causes import classify_change_cause
from tieout.sources.scratch import stage
from tieout.sources.store import VersionedStore

DEFECT, HARMLESS = "defect", "harmless"
_HOLDOUT_MODULUS = 5
_REG_PARAM = 2.0
# Matches categorical codes, such as statuses, for which the specific transition matters.
_CODE_PATTERN = r"\A\p{L}{1,16}\z"


def triage_queue(queue_df: DataFrame, result_path: str) -> DataFrame:
    """Train on a review queue and return ``review_id, split, score, predicted`` for every row.

    Labeled rows whose ``review_id`` is a multiple of five are held out. The ``model`` and its
    holdout metrics (``quality``) are committed as a new version of the store at ``result_path``.
    """
    split = (
        when(~coalesce(col("verdict").isin(DEFECT, HARMLESS), lit(False)), "open")
        .when(col("review_id") % _HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    examples_df = _add_features(queue_df).select(
        "review_id",
        split.alias("split"),
        "traits",
        (col("verdict") == DEFECT).alias("label"),
    )
    examples_df = stage(examples_df, "triage")
    with VersionedStore(queue_df.sparkSession, result_path).commit() as step:
        model = TraitModel.train(
            examples_df.filter("split = 'train'"), _REG_PARAM, step
        )
        scored_df = _add_prediction(model.score(examples_df))
        report_metrics(_compute_metrics(scored_df.filter("split = 'test'")), step)
    return scored_df.drop("label")


def score_report(report_df: DataFrame, model: TraitModel) -> DataFrame:
    """Add the defect probability (``score``) and ``predicted`` label to a cell-level diff report."""
    return _add_prediction(model.score(_add_features(report_df)))


def _add_prediction(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn(
        "predicted", when(col("score") >= 0.5, DEFECT).otherwise(HARMLESS)
    )


def _compute_metrics(test_df: DataFrame) -> DataFrame:
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="count", numBins=0
    )
    counts_df = test_df.groupBy(
        "score", col("label").cast("double").alias("label")
    ).count()
    has_both_classes = bool_or("label") & ~bool_and("label")
    return test_df.agg(
        count("*").alias("test_rows"),
        avg(((col("predicted") == DEFECT) == col("label")).cast("int")).alias(
            "accuracy"
        ),
        when(has_both_classes, evaluator.evaluate(counts_df)).alias("area_under_roc"),
    )


def _add_features(report_df: DataFrame) -> DataFrame:
    """Add features describing each difference, both alone and crossed with the column name."""
    old, new = col("old_value"), col("new_value")
    change_type = (
        when(old.eqNullSafe(new), "equal")
        .when(old.isNull(), "filled")
        .when(new.isNull(), "emptied")
        .otherwise(classify_change_cause(old, new))
    )
    temp_cols = {
        "_kind": change_type,
        "_from": parse_number(old).cast("double"),
        "_to": parse_number(new).cast("double"),
        "_since": parse_date(old),
        "_until": parse_date(new),
    }
    before = col("_from")
    after = col("_to")
    days = datediff("_until", "_since")
    ratio = try_divide(after, before)
    base_features = build_features(
        {
            "kind": col("_kind"),
            "length": concat_ws(" ", "_kind", signum(length(new) - length(old))),
            "step": _signed_magnitude(after - before, 10.0),
            "growth": _signed_magnitude(ratio - 1, 3.0),
            "negated": when(ratio == -1, True),
            "shift": _signed_magnitude(days, 3.0),
            "unreadable_date": when(
                col("_since").isNull() != col("_until").isNull(), True
            ),
            "direction": signum(coalesce(after - before, days)),
            "move": when(
                old.rlike(_CODE_PATTERN) & new.rlike(_CODE_PATTERN),
                concat_ws(" ", old, new),
            ),
            "from": when(old.rlike(_CODE_PATTERN) & (col("_kind") == "other"), old),
            "to": when(new.rlike(_CODE_PATTERN) & (col("_kind") == "other"), new),
        }
    )
    crossed_features = transform(
        "traits", lambda feature: concat_ws("|", "column_name", feature)
    )
    return (
        report_df.withColumns(temp_cols)
        .withColumn("traits", base_features)
        .withColumn("traits", concat("traits", crossed_features))
        .drop(*temp_cols)
    )


def _signed_magnitude(delta: Column, base: float) -> Column:
    """Bucket ``delta`` by sign and order of magnitude, returning null if it is zero."""
    magnitude = floor(log(base, F.abs(delta)))
    return concat(when(delta > 0, "up ").otherwise("down "), magnitude.cast("string"))
