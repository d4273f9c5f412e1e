"""SparkSession helpers: default configuration, size estimates and concurrent actions."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With a class loader per session, all generated code is recompiled for every stream.
    "spark.sql.artifact.isolation.enabled": "false",
}
_CONCURRENT_ACTIONS = 4
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = 1 << 20

# Per session: the small_arrow_batches reference count and the original config value to restore.
_small_batches: dict[SparkSession, tuple[int, str | None]] = {}
_small_batches_lock = Lock()

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the spark-submit value is used.

    The library works with any other session too.
    """
    builder = SparkSession.builder.appName("tieout").config(
        map={**_DEFAULTS, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate (total file size for a scan) without running a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_file_scan(df: DataFrame) -> bool:
    """Return whether ``df`` comes from a single file scan.

    If so, :func:`estimate_size_bytes` is reasonably accurate.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return leaves.size() == 1 and len(df._jdf.inputFiles()) > 0


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batches sent to Python to about 1 MiB.

    A batch ends with the row that reaches the limit. The last thread to exit restores the session's
    setting. Cloning the session would avoid the need to restore it, but would start new Python
    workers instead of reusing the idle ones.
    """
    with _small_batches_lock:
        ref_count, original_value = _small_batches.get(
            spark, (0, spark.conf.get(_BATCH_BYTES_SETTING, None))
        )
        spark.conf.set(_BATCH_BYTES_SETTING, _SMALL_BATCH_BYTES)
        _small_batches[spark] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _small_batches_lock:
            ref_count, original_value = _small_batches.pop(spark)
            if ref_count > 1:
                _small_batches[spark] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(_BATCH_BYTES_SETTING)
            else:
                spark.conf.set(_BATCH_BYTES_SETTING, original_value)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool, so stragglers do not leave executors idle."""
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:
        # Wrap per item so that each thread gets its own copy of the job group and other tags.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
