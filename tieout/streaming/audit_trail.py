"""A cell-level audit trail built from a row-level change log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tieout.functions.columns import columns, all_not_null
from tieout.operators.change_log import CHANGE_ORDER, nullify_deleted_values
from tieout.operators.diff import list_differences
from tieout.operators.joins import lookup
from tieout.operators.ordering import with_previous
from tieout.operators.pairing import NEW_ROW, OLD_ROW, pack_values
from tieout.sources.scratch import stage
from tieout.sources.store import Step
from tieout.streaming.job import MicroBatch, StreamJob


class AuditTrail(StreamJob):
    """Records cell-level differences between consecutive changes to the same key.

    A late-arriving change is inserted in change order. The next change then has a new predecessor,
    so its audit rows are recomputed and a correction invalidates the old ones. Changes are stored
    in a table rather than in per-key state so that a hot key can be spread across many tasks.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]
    ):
        logs = {"changes": list(keys), "trail": (), "corrections": ()}
        super().__init__(spark, path, keys, values, logs)

    def result(self) -> DataFrame:
        corrections = self.store.read("corrections")
        is_stale = expr("change_id = corrected_id AND _version < corrected_in")
        return (
            self.store.read("trail")
            .join(corrections, is_stale, "left_anti")
            .drop("_version")
        )

    def _receive(self, rows: DataFrame, step: Step) -> DataFrame:
        changes = nullify_deleted_values(
            rows.filter(all_not_null(self.keys)), self.values
        )
        required_cols = columns([*CHANGE_ORDER, *self.keys, *self.values])
        return self._unseen(changes.select(*required_cols), col("change_id"), step)

    def _apply(self, batch: MicroBatch, step: Step) -> None:
        versioned_rows = batch.rows.withColumn("_version", lit(step.version))
        fields = [*CHANGE_ORDER, "_version", *self.values]
        changes = step.write(
            "changes", pack_values(versioned_rows, self.keys, fields, NEW_ROW)
        )
        if has_history := self._has("changes"):
            changes = changes.union(
                stage(self._neighbours(changes, batch), "neighbours")
            )

        is_in_batch = col(NEW_ROW)["_version"] == step.version
        is_previous_in_batch = col(OLD_ROW)["_version"] == step.version
        pairs = (
            with_previous(changes, self.keys, NEW_ROW, OLD_ROW)
            .filter(is_in_batch | is_previous_in_batch)
            .withColumn("change_id", col(NEW_ROW)["change_id"])
            .withColumn("previous_change_id", col(OLD_ROW)["change_id"])
            .withColumn("_version", lit(step.version))
        )
        if has_history:
            pairs = stage(pairs, "pairs")
        corrected = pairs.filter(~is_in_batch if has_history else lit(False))
        id_cols = ["_version", "change_id", "previous_change_id", *self.keys]
        step.write_all(
            trail=list_differences(pairs, id_cols, self.values),
            corrections=corrected.selectExpr(
                "change_id corrected_id", "_version corrected_in"
            ),
        )

    def _neighbours(self, incoming: DataFrame, batch: MicroBatch) -> DataFrame:
        """Return the predecessor and all successors stored for each key's earliest new change."""
        key_cols = columns(self.keys)
        earliest = incoming.groupBy(*key_cols).agg(F.min(NEW_ROW).alias("_earliest"))
        stored = batch.narrow(self.store, "changes")
        stored = lookup(stored, earliest, self.keys, "inner")
        is_later = col(NEW_ROW) > col("_earliest")
        predecessors = stored.filter(~is_later).groupBy(*key_cols).agg(F.max(NEW_ROW))
        return stored.filter(is_later).select(*key_cols, NEW_ROW).union(predecessors)
