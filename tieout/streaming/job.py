"""Base classes for streaming jobs that commit micro-batches exactly once to a versioned store."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, pmod
from pyspark.sql.streaming import StreamingQuery

from tieout.functions.columns import column
from tieout.operators.pairing import union_all
from tieout.session import estimate_size_bytes
from tieout.sources.filesystem import join_path, is_folder
from tieout.sources.scratch import short_lived_scratch, stage
from tieout.sources.store import Step, VersionedStore, key_hash

# Approximate limit on the number of 8-byte key hashes per broadcast.
MAX_BROADCAST_KEYS = 2_000_000
# Below this many stored bytes per batch row, a table is about batch-sized, so filtering is skipped.
NARROW_ABOVE_BYTES_PER_ROW = 200
_SEEN, _IDENTITY = "seen", "_identity"


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch, backed by a scratch table."""

    rows: DataFrame

    @cached_property
    def size(self) -> int:
        """The number of rows."""
        return self.rows.count()

    def narrow(self, store: VersionedStore, table: str) -> DataFrame:
        """Prefilter a keyed log by the batch's keys. The result may include non-matching rows.

        Only buckets containing the batch's keys are read, and they are filtered without a shuffle.
        Downstream shuffles therefore scale with the size of the batch rather than the log.
        """
        keys = store.logs[table]
        schema = store.schema(table)
        cast_keys = [
            column(name).try_cast(schema[name].dataType).alias(name) for name in keys
        ]
        hashes = self.rows.select(*cast_keys).select(key_hash(keys).alias("_wanted"))
        # Use a power of two so that the chunks of a large batch read disjoint buckets.
        num_chunks = 1 << (self.size // MAX_BROADCAST_KEYS).bit_length()
        chunks = []
        for chunk_id in range(num_chunks):
            chunk_hashes = hashes.filter(pmod("_wanted", num_chunks) == chunk_id)
            stored = store.read(table, chunk_hashes)
            if (
                num_chunks == 1
                and estimate_size_bytes(stored)
                <= NARROW_ABOVE_BYTES_PER_ROW * self.size
            ):
                return stored
            hash_matches = key_hash(keys) == col("_wanted")
            matched = stored.join(
                broadcast(chunk_hashes.distinct()), hash_matches, "left_semi"
            )
            chunks.append(stage(matched, "narrowed"))
        return union_all(chunks)


class StreamJob(ABC):
    """Applies a stream to the tables at ``path``. ``logs`` specifies the tables it appends to.

    Each micro-batch commits one store version. On restart, Spark replays the unfinished batch,
    which is skipped if its version was already committed, so no row is lost or duplicated.
    Deduplication uses a log of seen IDs instead of Spark state, so it has no lateness limit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        values: Sequence[str],
        logs: Mapping[str, Sequence[str]],
    ):
        self.store = VersionedStore(spark, path, {**logs, _SEEN: [_IDENTITY]})
        self.keys, self.values = list(keys), list(values)
        self._checkpoint = join_path(path, "_checkpoint")

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""

    @abstractmethod
    def _apply(self, batch: MicroBatch, step: Step) -> None:
        """Process one micro-batch and write its output to the store."""

    def _receive(self, rows: DataFrame, step: Step) -> DataFrame:
        """Stage a micro-batch in a scratch table for :meth:`_apply`, reading the source once."""
        return stage(rows, "batch")

    def _unseen(self, rows: DataFrame, dedup_key: Column, step: Step) -> DataFrame:
        """Deduplicate on ``dedup_key`` within and across batches, for use in :meth:`_receive`."""
        new_rows = stage(
            rows.withColumn(_IDENTITY, dedup_key).dropDuplicates([_IDENTITY]), "batch"
        )
        if self._has(_SEEN):
            seen_ids = MicroBatch(new_rows).narrow(self.store, _SEEN)
            new_rows = stage(new_rows.join(seen_ids, _IDENTITY, "left_anti"), "batch")
        step.write(_SEEN, new_rows.select(_IDENTITY))
        return new_rows.drop(_IDENTITY)

    def _has(self, table: str) -> bool:
        return self.store.last_version(table) is not None

    def has_started(self) -> bool:
        """Return whether a checkpoint exists for :meth:`start` to resume from."""
        return is_folder(self.store.spark, self._checkpoint)

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        if self.store.last_version() and not self.has_started():
            # Batch IDs would restart at zero, so new batches would be skipped as already committed.
            raise RuntimeError(
                f"{self.store.path} holds batches, but their checkpoint is gone"
            )
        writer = stream.writeStream.foreachBatch(self._on_batch)
        writer = writer.option("checkpointLocation", self._checkpoint)
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the :meth:`result`."""
        self.start(stream, availableNow=True).awaitTermination()
        if not self.store.last_version():
            self._commit(self.store.spark.createDataFrame([], stream.schema), 0)
        return self.result()

    def _on_batch(self, rows: DataFrame, batch_id: int) -> None:
        if batch_id >= (self.store.last_version() or 0):
            self._commit(rows, batch_id + 1)

    def _commit(self, rows: DataFrame, version: int) -> None:
        with short_lived_scratch(rows.sparkSession), self.store.commit(version) as step:
            self._apply(MicroBatch(self._receive(rows, step)), step)
