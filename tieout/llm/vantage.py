"""Find all pairs of 64-bit fingerprints within a Hamming distance using vantage-point trees.

Each tree node partitions its fingerprints by distance from a vantage point. By the triangle
inequality, two fingerprints at most ``d`` apart can fall on opposite sides of the radius only if
both are within ``d`` of it. Spark builds the upper levels, producing shards that overlap by that
margin, so every matching pair shares a shard. Each task then builds the subtree for its shard.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from tieout.llm.components import EDGE_SCHEMA, contract_edges
from tieout.session import get_shuffle_partitions
from tieout.sources.scratch import make_rolling_stage

_SHARD_SIZES = 1 << 16, 1 << 22
_LEAF_SIZE = 96
# A split that leaves more than this fraction on one side only duplicates rows.
_MAX_SPLIT_FRACTION = 0.95


def near_pairs(
    fingerprints: DataFrame, max_distance: int, shard_size: int | None = None
) -> DataFrame:
    """Return all (larger, smaller) pairs of distinct fingerprints within ``max_distance``."""

    def find_pairs(shard: pa.Table) -> pa.Table:
        pairs = np.hstack(
            list(_find_shard_pairs(shard["fingerprint"].to_numpy(), max_distance))
        )
        return pa.table({"larger": pairs.max(axis=0), "smaller": pairs.min(axis=0)})

    shards = overlapping_shards(fingerprints, max_distance, shard_size).groupBy("shard")
    return shards.applyInArrow(find_pairs, "larger long, smaller long").distinct()


def spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int | None = None
) -> DataFrame:
    """Return edges that form the same connected components as :func:`near_pairs`.

    Each shard emits fewer edges than it has rows.
    """

    def find_edges(shard: pa.Table) -> pa.Table:
        leaf_pairs = _find_shard_pairs(shard["fingerprint"].to_numpy(), max_distance)
        edges = np.hstack(
            [contract_edges(*pairs) if pairs.size else pairs for pairs in leaf_pairs]
        )
        return pa.table(list(contract_edges(*edges)), names=["node", "parent"])

    shards = overlapping_shards(fingerprints, max_distance, shard_size).groupBy("shard")
    return shards.applyInArrow(find_edges, EDGE_SCHEMA)


def overlapping_shards(
    fingerprints: DataFrame, max_distance: int, shard_size: int | None
) -> DataFrame:
    """Assign fingerprints to shards so that any two within ``max_distance`` share a shard.

    Returns ``shard`` and ``fingerprint``. Shards larger than ``shard_size`` are split, level by
    level, at the radius that best balances the two sides. A shard's ID is a hash that also serves
    as its vantage point. Each level duplicates about 10% of the rows per bit of ``max_distance``,
    so this method suits distances of up to three or four, and shards default to the largest size
    that the session's shuffle partition count and task memory allow.
    """
    spark = fingerprints.sparkSession
    stage_shards = make_rolling_stage(spark, "shards")
    stage_radii = make_rolling_stage(spark, "radii")
    vantage_dist = bit_count(col("fingerprint").bitwiseXOR(col("shard")))
    next_shards = array(
        when(col("radius").isNull(), col("shard")),
        when(
            vantage_dist <= col("radius") + max_distance,
            xxhash64("shard", lit("inner")),
        ),
        when(vantage_dist > col("radius"), xxhash64("shard", lit("outer"))),
    )
    root = xxhash64(lit("root")).alias("shard")
    sharded = stage_shards(fingerprints.select(root, "fingerprint").dropna())
    rows_per_partition = sharded.count() // get_shuffle_partitions(spark)
    shard_size = shard_size or int(np.clip(rows_per_partition, *_SHARD_SIZES))
    while True:
        distance_counts = sharded.groupBy("shard", vantage_dist.alias("radius")).count()
        radii = stage_radii(_balancing_radii(distance_counts, max_distance, shard_size))
        if radii.isEmpty():
            return sharded
        joined = sharded.join(radii, "shard", "left")
        sharded = stage_shards(
            joined.select(explode(next_shards).alias("shard"), "fingerprint").dropna()
        )


def _balancing_radii(
    distance_counts: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Choose each oversized shard's split radius from its distance histogram (at most 65 bins)."""
    by_radius = Window.partitionBy("shard").orderBy("radius")
    inner_count = F.sum("count").over(
        by_radius.rangeBetween(Window.unboundedPreceding, max_distance)
    )
    outer_count = F.sum("count").over(
        by_radius.rangeBetween(1, Window.unboundedFollowing)
    )
    size = F.sum("count").over(Window.partitionBy("shard"))
    return (
        distance_counts.withColumns(
            {"larger": greatest(inner_count, outer_count), "size": size}
        )
        .filter(
            (col("size") > shard_size)
            & (col("larger") <= _MAX_SPLIT_FRACTION * col("size"))
        )
        .groupBy("shard")
        .agg(F.min(struct("larger", "radius"))["radius"].alias("radius"))
    )


def _find_shard_pairs(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield each of a shard's pairs within ``max_distance`` once, as a two-row array per leaf.

    ``candidates`` are fingerprints from other branches that the triangle inequality cannot prune.
    """
    points = np.unique(fingerprints).view(np.uint64)
    stack = [(points, points[:0])]
    while stack:
        members, candidates = stack.pop()
        if len(members) <= _LEAF_SIZE:
            queries = np.concatenate([members, candidates])
            i, j = np.nonzero(
                np.bitwise_count(members[:, None] ^ queries) <= max_distance
            )
            yield np.stack([members[i], queries[j]])[:, i < j].astype(np.int64)
            continue
        vantage = members[len(members) // 2]
        member_dist = np.bitwise_count(members ^ vantage)
        candidate_dist = np.bitwise_count(candidates ^ vantage)
        radius = min(int(np.median(member_dist)), int(member_dist.max()) - 1)
        overlap = members[
            (member_dist > radius) & (member_dist <= radius + max_distance)
        ]
        inner_candidates = np.concatenate(
            [candidates[candidate_dist <= radius + max_distance], overlap]
        )
        stack.append((members[member_dist <= radius], inner_candidates))
        stack.append(
            (
                members[member_dist > radius],
                candidates[candidate_dist + max_distance > radius],
            )
        )
