"""Main-text extraction from HTML pages, using a decision tree to classify flattened text blocks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrow_udf,
    col,
    inline,
    lit,
    when,
    xxhash64,
)

from tieout.functions.columns import column
from tieout.llm import batches
from tieout.llm.html_blocks import FEATURES, extract_page_blocks
from tieout.llm.rows import clean_text_column

_PAGE_BYTES = 1 << 20


class Split(NamedTuple):
    """A threshold split on one feature. Each child is another split or a keep/drop prediction."""

    feature: str
    limit: float
    up_to: "Split | bool"
    above: "Split | bool"


def text_blocks(page: Column) -> Column:
    """Parse a non-null page into an array of blocks, each a struct of ``text`` and ``features``."""
    arrow_type = pa.list_(
        pa.struct({"text": pa.string(), "features": pa.list_(pa.float64())})
    )

    def parse_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_blocks(html) for html in pages.to_pylist()], arrow_type
        )

    @arrow_udf("array<struct<text: string, features: array<double>>>")
    def extract_blocks(pages: pa.Array) -> pa.Array:
        return batches.map_slices(parse_pages, pages, _PAGE_BYTES)

    return extract_blocks(page)


def fit_block_tree(
    labelled_df: DataFrame,
    html_column: str = "html",
    main_column: str = "main_blocks",
    *,
    max_blocks: int = 50_000,
    max_depth: int = 8,
    leaf_blocks: int = 20,
) -> Split | bool:
    """Fit a decision tree on pages labelled with the texts of their main-content blocks.

    Pages with a null list are treated as unlabelled. Training uses at most ``max_blocks`` blocks,
    sampled by hash. With no training blocks, the tree keeps everything. See
    :func:`.html_examples.generate_labelled_pages` for a starter training set.
    """
    examples = (
        labelled_df.select(
            clean_text_column(html_column).alias("page"),
            column(main_column).alias("main"),
        )
        .dropna()
        .select("main", inline(text_blocks(col("page"))))
        .select(
            xxhash64("text", "features").alias("lot"),
            "features",
            array_contains("main", col("text")).eqNullSafe(True).alias("keep"),
        )
        .orderBy("lot", "keep")
        .limit(max_blocks)
        .toArrow()
    )
    features = examples["features"].combine_chunks().flatten().to_numpy()
    labels = examples["keep"].to_numpy()
    return _grow_tree(
        features.reshape(-1, len(FEATURES)), labels, max_depth, leaf_blocks
    )


def extract_text(
    pages: DataFrame, tree: Split | bool, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the blocks that the tree keeps, in order and joined by spaces.

    Pages are never truncated. Null, empty and boilerplate-only pages yield an empty string.
    All rows are preserved, and an existing ``text`` column is replaced.
    """
    blocks = text_blocks(clean_text_column(html_column))
    main_blocks = F.filter(blocks, lambda block: _verdict(tree, block["features"]))
    return pages.withColumn("text", array_join(main_blocks["text"], " "))


def _verdict(tree: Split | bool, features: Column) -> Column:
    if isinstance(tree, bool):
        return lit(tree)
    is_left = features[FEATURES.index(tree.feature)] <= tree.limit
    return when(is_left, _verdict(tree.up_to, features)).otherwise(
        _verdict(tree.above, features)
    )


def _grow_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, leaf_blocks: int
) -> Split | bool:
    """Split recursively to minimise Gini impurity until nodes are pure, too small or at max depth."""
    num_rows = len(labels)
    num_positive = int(labels.sum())
    if max_depth == 0 or num_positive in (0, num_rows):
        return 2 * num_positive >= num_rows
    order = np.argsort(features, axis=0, kind="stable")
    values = np.take_along_axis(features, order, axis=0)
    left_rows = np.arange(1, num_rows)[:, None]
    left_positive = np.cumsum(labels[order], axis=0)[:-1]
    purity = left_positive**2 / left_rows + (num_positive - left_positive) ** 2 / (
        num_rows - left_rows
    )
    is_valid = (values[1:] > values[:-1]) & (
        np.minimum(left_rows, num_rows - left_rows) >= leaf_blocks
    )
    if not is_valid.any():
        return 2 * num_positive >= num_rows
    split_idx, feature_idx = np.unravel_index(
        np.where(is_valid, purity, -1).argmax(), purity.shape
    )
    threshold = float(values[split_idx : split_idx + 2, feature_idx].mean())
    is_left = features[:, feature_idx] <= threshold
    left, right = (
        _grow_tree(features[mask], labels[mask], max_depth - 1, leaf_blocks)
        for mask in (is_left, ~is_left)
    )
    return (
        left if left == right else Split(FEATURES[feature_idx], threshold, left, right)
    )
