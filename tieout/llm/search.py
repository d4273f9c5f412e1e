"""Exact top-k vector search, with a KD-tree for each shard of the corpus."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tieout.functions.columns import column
from tieout.llm.kd_tree import METRICS, NO_ID, KdTree, TopKResults, lowest
from tieout.session import get_shuffle_partitions
from tieout.sources.scratch import make_rolling_stage, stage

_WAVE_GROWTH = 4


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    *,
    metric: str = "inner_product",
    skip_own: bool = True,
    shard_rows: int = 16384,
    block_rows: int = 2048,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return up to ``k`` nearest neighbors per query as ``query_id, rank, vec_id, score``.

    The score is the inner product, or the negated squared distance for ``metric="euclidean"``.
    Integer vectors produce exact long scores, or raise an error if those could overflow; other
    vectors produce doubles. Ties go to the smaller id. ``skip_own`` excludes rows with the
    query's id.

    Each query searches one shard in the first round, then four times the number already searched
    in each later round, using its current kth-best score to prune the trees. A task holds one
    shard of about ``shard_rows`` vectors and one block of about ``block_rows`` queries,
    regardless of how many vectors are duplicates.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Duplicate rows count as separate candidates and separate queries.
    Other columns are ignored. The result is empty if there are no queries or no candidates.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"k must be positive and the metric one of {METRICS}")
    element_types = [
        df.schema[vector_column].dataType.elementType for df in (queries, corpus)
    ]
    dtype = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    queries, corpus = (
        _prepare_vectors(df, id_column, vector_column, dtype)
        for df in (queries, corpus)
    )
    num_queries = queries.count()
    num_shards = max(1, -(-corpus.count() // shard_rows))
    corpus = corpus.withColumn("shard", pmod(xxhash64("row"), num_shards))
    search = partial(
        _search_shard, k=k, metric=metric, skip_own=skip_own, leaf_rows=leaf_rows
    )
    schema = f"row long, query_id long, vec_id long, score {dtype}"
    rank_window = Window.partitionBy("row").orderBy(desc("score"), "vec_id")
    num_partitions = get_shuffle_partitions(queries.sparkSession)

    stage_neighbors = make_rolling_stage(queries.sparkSession, "best")
    neighbors = None
    num_searched = 0
    threshold_columns = {
        "score": lit(None).cast(dtype),
        "vec_id": lit(None).cast("long"),
    }
    queries_with_thresholds = queries.withColumns(threshold_columns)
    while num_searched < num_shards:
        num_probes = min(max(1, num_searched * _WAVE_GROWTH), num_shards - num_searched)
        num_blocks = max(1, -(-num_queries * num_probes // (num_shards * block_rows)))
        shard_offset = explode(
            sequence(lit(num_searched), lit(num_searched + num_probes - 1))
        )
        probes = queries_with_thresholds.withColumn("turn", shard_offset).withColumns(
            {
                "shard": (pmod(xxhash64("row"), num_shards) + col("turn")) % num_shards,
                "block": pmod(F.hash("row"), num_blocks),
            }
        )
        shard_replicas = corpus.withColumn(
            "block", explode(sequence(lit(0), lit(num_blocks - 1)))
        )
        # The search is CPU-heavy relative to the data size, so Spark must not coalesce partitions.
        probes, shard_replicas = (
            df.repartition(num_partitions, "shard", "block").groupBy("shard", "block")
            for df in (probes, shard_replicas)
        )
        candidates = probes.cogroup(shard_replicas).applyInArrow(
            lambda block, shard: search(block, shard), schema
        )
        candidates = (
            candidates.unionByName(neighbors.drop("rank"))
            if num_searched
            else candidates
        )
        ranked = candidates.withColumn("rank", row_number().over(rank_window))
        neighbors = stage_neighbors(ranked.filter(col("rank") <= k))
        num_searched = num_searched + num_probes
        thresholds = neighbors.filter(col("rank") == k).select(
            "row", *threshold_columns
        )
        queries_with_thresholds = queries.join(thresholds, "row", "left")
    return neighbors.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(
    df: DataFrame, id_column: str, vector_column: str, dtype: str
) -> DataFrame:
    """Drop invalid rows, assign a unique row id to the rest and materialize the result."""
    vectors = df.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).cast(f"array<{dtype}>").alias("vector"),
    )
    is_finite = forall(
        "vector", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    valid_vectors = vectors.filter(col("id").isNotNull() & is_finite)
    return stage(
        valid_vectors.withColumn("row", monotonically_increasing_id()), "vectors"
    )


def _search_shard(
    asking: pa.Table,
    shard: pa.Table,
    k: int,
    metric: str,
    skip_own: bool,
    leaf_rows: int,
) -> pa.Table:
    """Search one shard for rows that beat the current kth-best match of each query in ``asking``."""
    output_columns = ["row", "query_id", "vec_id", "score"]
    if not len(asking) or not len(shard):
        return asking.select(["row", "id", "vec_id", "score"]).rename_columns(
            output_columns
        )[:0]
    queries, vectors = _to_matrices(asking["vector"], shard["vector"])
    has_threshold = pc.is_valid(asking["score"]).to_numpy()
    thresholds = np.where(
        has_threshold, asking["score"].fill_null(0).to_numpy(), lowest(queries.dtype)
    )
    results = TopKResults(k, thresholds, asking["vec_id"].fill_null(NO_ID).to_numpy())
    tree = KdTree(shard["id"].to_numpy(), vectors, metric, leaf_rows)
    tree.search(queries, asking["id"].to_numpy() if skip_own else None, results)
    query_idx, _ = np.nonzero(results.found)
    scores = pa.array(results.scores[results.found]).cast(asking["score"].type)
    arrays = [
        asking["row"].take(query_idx),
        asking["id"].take(query_idx),
        results.ids[results.found],
    ]
    return pa.table([*arrays, scores], names=output_columns)


def _to_matrices(*vector_arrays: pa.ChunkedArray) -> list[np.ndarray]:
    """Build zero-padded matrices of equal width: float64, or int64 if integer scores would round."""
    lengths = [pc.list_value_length(array).to_numpy() for array in vector_arrays]
    values = [pc.list_flatten(array).to_numpy() for array in vector_arrays]
    width, dtype = (
        max(1, *(int(row_lengths.max()) for row_lengths in lengths)),
        np.float64,
    )
    matrices = [
        np.zeros((len(row_lengths), width), values[0].dtype) for row_lengths in lengths
    ]
    for matrix, row_lengths, flat_values in zip(matrices, lengths, values):
        matrix[np.arange(width) < row_lengths[:, None]] = flat_values
    if np.issubdtype(values[0].dtype, np.integer):
        score_bound = (
            sum(np.linalg.norm(matrix, axis=1).max() for matrix in matrices) ** 2
        )
        if score_bound >= 2**63:
            raise OverflowError(
                "the scores of these integer vectors may not fit in 64 bits"
            )
        dtype = np.float64 if score_bound < 2**52 else np.int64
    return [matrix.astype(dtype) for matrix in matrices]
