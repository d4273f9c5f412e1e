"""A table snapshot kept up to date by applying its change log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tieout.functions.columns import columns, all_not_null
from tieout.operators.change_log import CHANGE_ORDER, is_delete
from tieout.operators.pairing import latest_rows, union_all
from tieout.session import estimate_size_bytes, can_broadcast
from tieout.sources.store import Step
from tieout.streaming.job import MicroBatch, StreamJob

_UPDATED_FRACTION = 0.1


class SnapshotUpsertJob(StreamJob):
    """Maintains one row per non-null key, with the values of that key's latest change.

    Each batch writes only its latest change per key, so its cost is independent of table size.
    Updates are compacted into the base table once they reach 10% of its size, at most once every
    ``compact_after`` batches. Deletes are kept as tombstones so that an older, late-arriving change
    cannot restore a deleted key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        values: Sequence[str],
        compact_after: int = 20,
    ):
        super().__init__(
            spark, path, keys, values, {"updates": (), "quarantined_changes": ()}
        )
        self.compact_after = compact_after

    def load(self, snapshot: DataFrame, recency_cols: Sequence[str] = ()) -> None:
        """Initialise the store with the snapshot's latest row per key, unless it has commits."""
        if self.store.last_version() is not None:
            return
        null_metadata = {
            "changed_at": lit(None).cast("timestamp"),
            "change_id": lit(None).cast("bigint"),
            "op": lit(None).cast("string"),
        }
        rows = latest_rows(snapshot, self.keys, self.values, recency_cols)
        rejected = snapshot.filter(~all_not_null(self.keys))
        with self.store.commit(0) as step:
            step.write_all(
                base=rows.withColumns(null_metadata), quarantined_rows=rejected
            )

    def result(self) -> DataFrame:
        active_rows = self._merged().filter(~is_delete(col("op")))
        last_change_id = col("change_id").alias("last_change_id")
        return active_rows.select(*columns([*self.keys, *self.values]), last_change_id)

    def quarantined_rows(self) -> DataFrame:
        """Return the snapshot rows quarantined for having a null key column."""
        return self.store.read("quarantined_rows")

    def quarantined_changes(self) -> DataFrame:
        """Return the changes quarantined for having a null key column."""
        return self.store.read("quarantined_changes")

    def _apply(self, batch: MicroBatch, step: Step) -> None:
        rejected = batch.rows.filter(~all_not_null(self.keys))
        if self._is_due(batch, step):
            step.write_all(base=self._merged(batch.rows), quarantined_changes=rejected)
            step.clear("updates")
        else:
            step.write_all(
                updates=self._last_changes(batch.rows), quarantined_changes=rejected
            )

    def _is_due(self, batch: MicroBatch, step: Step) -> bool:
        """Return whether to compact. The size ratio keeps amortised cost per update constant."""
        if step.version - (self.store.last_version("base") or 0) < self.compact_after:
            return False
        base_bytes, update_bytes = (
            estimate_size_bytes(self.store.read(table)) if self._has(table) else 0
            for table in ("base", "updates")
        )
        return (
            update_bytes + estimate_size_bytes(batch.rows)
            >= _UPDATED_FRACTION * base_bytes
        )

    def _merged(self, *incoming: DataFrame) -> DataFrame:
        """Merge stored and incoming updates with the base table, keeping tombstones."""
        updates = list(incoming)
        if self._has("updates"):
            updates.append(self.store.read("updates"))
        if not self._has("base"):
            return self._last_changes(*updates)
        base = self.store.read("base")
        if not updates:
            return base
        updated_keys = union_all(updates).select(*columns(self.keys)).distinct()
        if can_broadcast(base) or not can_broadcast(updated_keys):
            return self._last_changes(base, *updates)
        # Split on the broadcastable keys to avoid shuffling the unchanged rows of a large base.
        matched, unchanged = (
            base.join(updated_keys, self.keys, how) for how in ("semi", "anti")
        )
        return unchanged.unionByName(self._last_changes(matched, *updates))

    def _last_changes(self, *dfs: DataFrame) -> DataFrame:
        return latest_rows(
            union_all(dfs), self.keys, [*CHANGE_ORDER, "op", *self.values]
        )
