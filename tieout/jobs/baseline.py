"""A persisted baseline table, updated by merging full snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tieout.functions.columns import any_of, columns, all_not_null
from tieout.operators.pairing import (
    NEW_ROW,
    OLD_ROW,
    cells_of,
    latest_rows,
    pack_values,
    unpack_struct,
    version_order,
)
from tieout.operators.rows import unkeyed_diff
from tieout.session import get_shuffle_partitions
from tieout.sources.buckets import BucketedFolder
from tieout.sources.store import Step, VersionedStore
from tieout.validation import check_columns


class Baseline:
    """A table at ``path`` with one row per non-null key and a change log of every merge.

    Rows are bucketed by key, so a merge is a single join that shuffles only the snapshot. The new
    rows, change set and quarantined rows are committed atomically as one version, so an interrupted
    merge has no effect and is safe to retry. Older copies of the rows expire after
    ``keep_versions`` merges; see :class:`tieout.sources.store.VersionedStore`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        values: Sequence[str],
        recency: Sequence[str] = (),
        keep_versions: int = 2,
    ):
        self.store = VersionedStore(
            spark, path, {"changes": (), "quarantine": ()}, keep_versions
        )
        self._keys = list(keys)
        self._values = values
        self._recency = recency

    def rows(self) -> DataFrame:
        """Return the current baseline rows."""
        return self._outcomes().filter("action != 'delete'").drop("action")

    def applied_changes(self) -> DataFrame:
        """Return inserts, updates and deletes since the initial load, with their ``version``."""
        return self.store.read("changes")

    def quarantine(self) -> DataFrame:
        """Return the rows quarantined for a null key column, with their merge's ``version``."""
        return self.store.read("quarantine")

    def load(self, snapshot: DataFrame) -> None:
        """Initialize the baseline from the snapshot's latest row per key, unless already loaded."""
        if self.store.last_version() is None:
            rejected = self._rejected(snapshot)
            with self.store.commit() as txn:
                rows = self._write(
                    txn, self._latest(snapshot).withColumn("action", lit("keep"))
                )
                self._record(txn, rows.limit(0), rejected)

    def merge(self, snapshot: DataFrame) -> DataFrame:
        """Update the loaded baseline to match the snapshot's latest row per key.

        Returns each key's post-merge values and its ``action``: insert, update, delete or keep.
        No version is committed if both the baseline and the quarantined rows are unchanged.
        """
        rejected = self._rejected(snapshot)
        current = self.rows()
        incoming = pack_values(
            self._latest(snapshot), self._keys, self._values, NEW_ROW
        )
        # Both sides have one row per key, so this join cannot be skewed.
        pairs = pack_values(current, self._keys, self._values, OLD_ROW).join(
            incoming, self._keys, "full"
        )
        action = (
            when(col(OLD_ROW).isNull(), "insert")
            .when(col(NEW_ROW).isNull(), "delete")
            .when(
                any_of(cell.differs for cell in cells_of(pairs, self._values)), "update"
            )
            .otherwise("keep")
        )
        merged = pairs.select(
            *columns(self._keys), *unpack_struct(NEW_ROW, self._values), action
        )
        with self.store.commit() as txn:
            outcomes = self._write(txn, merged.toDF(*current.columns, "action"))
            changes = outcomes.filter("action != 'keep'")
            if changes.isEmpty() and self._is_quarantined(rejected):
                txn.abandon()
                return current.withColumn("action", lit("keep"))
            self._record(txn, changes, rejected)
        return outcomes

    def _latest(self, snapshot: DataFrame) -> DataFrame:
        return latest_rows(snapshot, self._keys, self._values, self._recency)

    def _rejected(self, snapshot: DataFrame) -> DataFrame:
        fields = version_order(self._recency, self._values)
        check_columns(self._keys, fields, snapshot.columns)
        return snapshot.filter(~all_not_null(self._keys)).select(
            *columns([*self._keys, *fields])
        )

    def _outcomes(self) -> DataFrame:
        (folder,), metadata = self.store.folders("rows"), self.store.notes()
        bucket_spec = metadata["schema"], self._keys, metadata["buckets"]
        return BucketedFolder(self.store.spark, folder, *bucket_spec).read()

    def _write(self, txn: Step, outcomes: DataFrame) -> DataFrame:
        """Write rows in buckets matching the join's partitioning, so each task writes one file."""
        num_buckets = max(
            txn.notes.get("buckets", 1), get_shuffle_partitions(self.store.spark)
        )
        txn.notes.update(
            buckets=num_buckets, schema=outcomes.schema.toNullable().toDDL()
        )
        bucket_spec = txn.notes["schema"], self._keys, num_buckets
        table = BucketedFolder(
            self.store.spark, txn.folder("rows", outcomes.schema), *bucket_spec
        )
        table.append(outcomes)
        return table.read()

    def _record(self, txn: Step, changes: DataFrame, rejected: DataFrame) -> None:
        txn.write_all(
            changes=changes.withColumn("version", lit(txn.version)),
            quarantine=rejected.withColumn("version", lit(txn.version)),
        )

    def _is_quarantined(self, rejected: DataFrame) -> bool:
        last_rejected = self.quarantine().filter(
            col("version") == self.store.last_version()
        )
        return unkeyed_diff(last_rejected, rejected, rejected.columns).isEmpty()
