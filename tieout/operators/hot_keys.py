"""Detect skewed keys by sampling the key columns.

A key is *hot* if its input rows or join output would overload a single task, so it is salted across
several buckets (*slices*). A hot key is *many-to-many* (see :meth:`HotKeys.crowded`) if it has many
rows on both sides, so that its join output far exceeds its input. The sample only affects the
execution strategy, never the results.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tieout.functions.columns import all_of, columns
from tieout.session import get_shuffle_partitions

_log = logging.getLogger(__name__)

SLICE_ROWS_SETTING = "spark.tieout.sliceRows"
_DEFAULT_SLICE_ROWS = 5_000
_SAMPLED_ROWS_PER_SLICE = 25
# Caps the number of keys collected and broadcast. Only the keys with the highest load are kept;
# the rest are joined without salting.
_MAX_HOT_KEYS = 10_000
_MAX_SLICES_PER_PARTITION = 8
_ORDINARY_KEYS_SEEN = 200
# Ratio of a many-to-many key's join output to the total rows of both tables; 0 for other keys.
_CROWDING = "_crowding"


@dataclass(frozen=True)
class HotKeys:
    """Skew statistics estimated from a sample of the keys.

    Attributes:
        census: up to ``_MAX_HOT_KEYS`` keys, each with its number of salt buckets per side.
        schema: the Spark schema of ``census``.
        most_varied: the index of the key column with the highest cardinality.
        multiplies: whether the join has high fan-out, and so needs more tasks than its input size
            suggests.
        is_current: whether the tables to be joined are known to contain the sampled rows.
    """

    census: pa.Table | None = None
    schema: StructType | None = None
    most_varied: int = 0
    multiplies: bool = False
    is_current: bool = False

    def __bool__(self) -> bool:
        return self.census is not None and self.census.num_rows > 0

    def crowded(self, null_safe: bool = False) -> "HotKeys":
        """Return the many-to-many keys, if joining them would cost more than scanning for them.

        Keys containing a null never match and are excluded, unless ``null_safe`` is set.
        """
        if not self:
            return self
        joinable = self.census if null_safe else self.census.drop_null()
        if joinable[_CROWDING].to_numpy().sum() <= 1:
            return NO_HOT_KEYS
        return replace(
            self, census=joinable.filter(pc.field(_CROWDING) > 0), multiplies=True
        )

    def current(self) -> "HotKeys":
        """Return a copy marked as current. The caller must have just sampled the tables to join."""
        return replace(self, is_current=True)

    def confirmed(
        self, left: DataFrame, right: DataFrame, keys: Sequence[str]
    ) -> "HotKeys":
        """Drop the hot keys that are missing from a side where salting requires them.

        A sample that is not :meth:`current` may be from other tables, so this scans the key columns.
        """
        if self.is_current or not self:
            return self
        unioned = left.select(*columns(keys), lit(True).alias("_is_left"))
        unioned = unioned.union(right.select(*columns(keys), lit(False)))
        seen = self.attach(unioned, keys, "inner").groupBy(*self.schema.names)
        seen = seen.agg(
            F.max("_is_left").alias("_on_left"), F.min("_is_left").alias("_only_left")
        )
        is_valid = expr(
            f"(_on_left OR _left_slices = 1 AND {_CROWDING} = 0)"
            f" AND (NOT _only_left OR _right_slices = 1 AND {_CROWDING} = 0)"
        )
        return replace(
            self, census=seen.filter(is_valid).select(self.schema.names).toArrow()
        ).current()

    def attach(self, rows: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        """Join ``rows`` to the hot keys with a null-safe broadcast join, avoiding a shuffle."""
        hot_keys_df = rows.sparkSession.createDataFrame(self.census, self.schema)
        join_condition = all_of(
            field.eqNullSafe(col(f"_hot_{index}"))
            for index, field in enumerate(columns(keys))
        )
        return rows.join(broadcast(hot_keys_df), join_condition, how)

    def split(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with a hot key and those without."""
        return self.attach(rows, keys, "left_semi"), self.attach(
            rows, keys, "left_anti"
        )


NO_HOT_KEYS = HotKeys()


def find_hot_keys(
    left: DataFrame, right: DataFrame | None, keys: Sequence[str]
) -> HotKeys:
    """Sample the key columns for keys that need salting. Runs one small job.

    Pass None for a right side that is known to have few rows per key.
    """
    return find_hot_keys_in_samples(
        sample_rows(left), None if right is None else sample_rows(right), keys
    )


def sample_rows(rows: DataFrame) -> DataFrame:
    """Sample the fraction of rows that :func:`find_hot_keys_in_samples` expects."""
    return rows.sample(_get_sampling_params(rows.sparkSession)[0], seed=0)


def find_hot_keys_in_samples(
    left: DataFrame, right: DataFrame | None, keys: Sequence[str]
) -> HotKeys:
    """Like :func:`find_hot_keys`, but for inputs sampled before an expensive key derivation."""
    fraction, per_bucket = _get_sampling_params(left.sparkSession)
    names = [f"_hot_{index}" for index in range(len(keys))]
    samples = left.select(*columns(keys), lit(True)).toDF(*names, "is_left")
    if right is not None:
        samples = samples.union(right.select(*columns(keys), lit(False)))
    top_keys = _count_top_keys(samples, names, per_bucket)
    counts = top_keys.toArrow()
    if not counts.num_rows:
        return NO_HOT_KEYS

    stats = counts[1:]
    n_total = counts["lefts"][0].as_py() + counts["rights"][0].as_py()
    n_left, n_right = (
        stats[side].to_numpy().astype(float) for side in ("lefts", "rights")
    )
    # Join output, scaled like the sampled counts. A single sampled row may be its side's only row.
    n_pairs = np.where(np.minimum(n_left, n_right) > 1, n_left * n_right / fraction, 0)
    max_buckets = _MAX_SLICES_PER_PARTITION * get_shuffle_partitions(left.sparkSession)
    is_hot = (stats["load"].to_numpy() > per_bucket) & (
        n_left + n_right + n_pairs > n_total / max_buckets
    )
    # Many-to-many keys need smaller buckets, as the output is the product of both bucket sizes.
    bucket_size = np.where(n_pairs > 0, per_bucket**0.5, per_bucket)

    hot_keys = stats.select(names)
    schema = StructType(top_keys.schema.fields[: len(names)])
    for name, rows in (("_left_slices", n_left), ("_right_slices", n_right)):
        hot_keys = hot_keys.append_column(
            name, [np.ceil(rows / bucket_size).clip(1, max_buckets).astype(np.int32)]
        )
        schema.add(name, "integer")
    hot_keys = hot_keys.append_column(_CROWDING, [n_pairs / n_total]).filter(is_hot)
    if hot_keys.num_rows:
        _log.info("found %d hot values of %s", hot_keys.num_rows, list(keys))
    cardinality = [
        len(set(hashes)) for hashes in zip(*stats["hashes"].to_pylist())
    ] or [0]
    return HotKeys(
        hot_keys, schema.add(_CROWDING, "double"), cardinality.index(max(cardinality))
    )


def _get_sampling_params(spark: SparkSession) -> tuple[float, int]:
    """Return the sampling fraction and the number of sampled rows per salt bucket."""
    bucket_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS)))
    per_bucket = min(_SAMPLED_ROWS_PER_SLICE, bucket_rows)
    return per_bucket / bucket_rows, per_bucket


def _count_top_keys(
    samples: DataFrame, names: Sequence[str], per_bucket: int
) -> DataFrame:
    """Return left and right row counts for the whole sample, followed by its top keys by load."""
    is_total = col("is_total")
    is_left = col("is_left")
    one = lit(1.0)
    # Include a few non-skewed keys to estimate which key column has the highest cardinality.
    is_example = monotonically_increasing_id() < _ORDINARY_KEYS_SEEN
    return (
        samples.withColumn("is_total", explode(lit([False, True])))
        .groupBy(*[when(~is_total, col(name)).alias(name) for name in names], is_total)
        .agg(count_if(is_left).alias("lefts"), count_if(~is_left).alias("rights"))
        .withColumn("load", greatest("lefts", one) * greatest("rights", one))
        .filter(is_total | (col("load") > per_bucket) | is_example)
        .orderBy(is_total.desc(), desc("load"))
        .limit(1 + _MAX_HOT_KEYS)
        .withColumn("hashes", array(*map(xxhash64, names)))
    )
