"""Logistic regression on hashed categorical features (``traits``), such as ``kind:filled``."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, concat, lit

from tieout.sources.scratch import stage
from tieout.sources.store import Step, VersionedStore
from tieout.sources.tables import small_table

_log = logging.getLogger(__name__)

_MODEL = "model"
_FEATURE_BUCKETS = 1 << 15
_EXAMPLES_PER_TASK = 200_000
# Rounding hides differences in floating-point summation order, keeping scores reproducible.
_SCORE_DECIMALS = 6


def build_features(feature_cols: Mapping[str, Column]) -> Column:
    """Build an array with a ``name:value`` token for each non-null feature."""
    tokens = [
        concat(lit(f"{name}:"), value.cast("string"))
        for name, value in feature_cols.items()
    ]
    return array_compact(array(*tokens))


def report_metrics(metrics_df: DataFrame, step: Step) -> None:
    """Write a single row of holdout metrics alongside the model and log it."""
    _log.info(
        "quality on held-out cases: %s",
        step.write("quality", metrics_df).first().asDict(),
    )


@dataclass(frozen=True)
class TraitModel:
    """Binary classifier that estimates the probability of ``label`` from the ``traits`` array."""

    pipeline: PipelineModel

    @classmethod
    def train(cls, train_df: DataFrame, l2_penalty: float, step: Step) -> "TraitModel":
        """Fit the model, dividing ``l2_penalty`` by the example count, and save it in ``step``.

        Duplicate examples are collapsed into weighted rows, so the optimizer iterates only over
        distinct ones. With fewer than two distinct labels, the model returns a constant score.
        """
        counts_df = stage(train_df.groupBy("traits", "label").count(), "examples")
        num_distinct, num_labels, num_examples = counts_df.selectExpr(
            "count(*)", "count(DISTINCT label)", "coalesce(sum(count), 0)"
        ).first()
        if num_labels < 2:
            counts_df = counts_df.withColumn("traits", F.slice("traits", 1, 0))
        # Add one featureless example per class so the fit is well defined for any input.
        pseudo_examples_df = small_table(
            train_df.sparkSession,
            [([], False, 1), ([], True, 1)],
            "traits array<string>, label boolean, count bigint",
        )
        weighted_df = (
            counts_df.union(pseudo_examples_df)
            .withColumn("label", col("label").cast("double"))
            .repartition(num_distinct // _EXAMPLES_PER_TASK + 1, "traits")
            .sortWithinPartitions("traits", "label", "count")
        )
        stages = [
            HashingTF(
                inputCol="traits", outputCol="features", numFeatures=_FEATURE_BUCKETS
            ),
            LogisticRegression(
                weightCol="count",
                regParam=l2_penalty / (num_examples + 2),
                standardization=False,
                tol=1e-4,
            ),
        ]
        Pipeline(stages=stages).fit(weighted_df).save(model_path := step.folder(_MODEL))
        # Reload: a freshly fitted model references its session, which may not serialize to executors.
        return cls(PipelineModel.load(model_path))

    @classmethod
    def load(cls, spark: SparkSession, result_path: str) -> "TraitModel":
        """Load the model from the latest completed training run at ``result_path``."""
        return cls(
            PipelineModel.load(VersionedStore(spark, result_path).folders(_MODEL)[-1])
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with ``traits`` replaced by ``score``, a probability from 0 to 1."""
        probability = F.round(vector_to_array(col("probability"))[1], _SCORE_DECIMALS)
        scored_df = self.pipeline.transform(df).withColumn("score", probability)
        return scored_df.drop(
            "traits", "features", "rawPrediction", "probability", "prediction"
        )
