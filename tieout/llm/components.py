"""Distributed connected components, for graphs that need not fit on one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from tieout.llm.rows import attach
from tieout.sources.scratch import make_rolling_stage

EDGE_SCHEMA = "node long, parent long"
_HUB_DEGREE_THRESHOLD = 100


def contract_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints[: len(src)], endpoints[len(src) :]
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    non_root = root != np.arange(len(nodes))
    return nodes[non_root], nodes[root[non_root]]


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    Each edge must point from a ``node`` to a smaller ``parent``. Each iteration redirects every
    edge to its parent's smallest parent, then contracts the edges within each partition, until only
    star graphs remain (based on Kiveris et al., "Connected Components in MapReduce and Beyond").
    Path lengths at least halve in each iteration, and the edge count never increases.
    """
    spark = edges.sparkSession
    stage_edges = make_rolling_stage(spark, "links")
    stage_nodes = make_rolling_stage(spark, "nodes")
    edges = stage_edges(edges)
    while True:
        nodes = stage_nodes(_find_unconverged_and_hub_nodes(edges))
        if nodes.filter("unsettled").isEmpty():
            return edges.select("node", col("parent").alias("root")).distinct()
        redirected = attach(edges, nodes, "parent", "children").select(
            "node", coalesce("least", "parent").alias("parent")
        )
        edges = stage_edges(
            redirected.repartition("node").mapInArrow(_contract_partition, EDGE_SCHEMA)
        )


def _find_unconverged_and_hub_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with multiple parents, both a parent and children, or many children."""
    as_child = struct(col("node").alias("parent"), col("parent").alias("above"))
    as_parent = struct("parent", lit(None).cast("long").alias("above"))
    n_children = count_if(col("above").isNull())
    unconverged = (count("above") > 0) & (
        (n_children > 0) | (F.min("above") < F.max("above"))
    )
    return (
        edges.select(inline(array(as_child, as_parent)))
        .groupBy("parent")
        .agg(
            F.min("above").alias("least"),
            n_children.alias("children"),
            unconverged.alias("unsettled"),
        )
        .filter(col("unsettled") | (col("children") >= _HUB_DEGREE_THRESHOLD))
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(buffered).columns
        ]
        yield pa.record_batch(
            list(contract_edges(*endpoints)), names=["node", "parent"]
        )
