"""Exact deduplication against a persistent index of the digests of all texts seen so far."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    sha2,
    translate,
    unhex,
    when,
)

from tieout.functions.columns import column
from tieout.llm.rows import attach, deduplicate_by_group, row_key
from tieout.session import get_shuffle_partitions
from tieout.sources import filesystem
from tieout.sources.buckets import BucketedFolder
from tieout.sources.scratch import stage


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 of a text with A-Z lowercased, treating null as empty."""
    non_null = coalesce(text.cast("string"), lit(""))
    return unhex(
        sha2(translate(non_null, string.ascii_uppercase, string.ascii_lowercase), 256)
    )


class DigestIndex:
    """A Parquet table of ``digest`` and ``keep_id`` at ``path``, bucketed and sorted by digest.

    Each batch is reduced to its distinct digests and sort-merge anti-joined with the index, and the
    new digests are appended. Only the batch is shuffled, never the index. Adding a batch is
    idempotent: a retry, even after a partial failure, appends only the missing digests and returns
    the same result.

    ``buckets`` defaults to the session's shuffle partitions and applies only when the index is
    created. Ids must be integers. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark, self.path = spark, str(path)
        metadata_path = filesystem.join_path(self.path, "_buckets")
        if not filesystem.is_file(spark, metadata_path):
            filesystem.write_text(
                spark, metadata_path, str(buckets or get_shuffle_partitions(spark))
            )
        self.buckets = int(filesystem.read_text(spark, metadata_path))
        schema = "digest binary, keep_id bigint"
        self._files = BucketedFolder(spark, self.path, schema, ["digest"], self.buckets)

    def add(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Index a batch and map each row to the document retained for its text.

        Returns ``doc_id``, ``row_key``, ``digest``, ``keep_id``, ``group_size`` (the number of rows
        in the batch with this text) and ``kept``. An already indexed text keeps its existing
        document; for a new text, the largest id is retained.

        Null and empty texts are equal. Duplicate rows are each counted and returned. A null id is
        retained only if its text has no other id. Other columns are ignored, and empty input gives
        empty output.
        """
        digests = stage(
            docs.select(
                column(id_column).cast("long").alias("doc_id"),
                row_key(id_column, text_column).alias("row_key"),
                text_digest(column(text_column)).alias("digest"),
            ),
            "digests",
        )
        groups = stage(
            digests.groupBy("digest").agg(
                F.max("doc_id").alias("largest_id"), count("*").alias("group_size")
            ),
            "groups",
        )
        self._files.append(self.unseen(groups).select("digest", "largest_id"))
        indexed = groups.join(self._files.read().hint("merge"), "digest")
        is_unique = (col("group_size") == 1) & col("keep_id").eqNullSafe(
            col("largest_id")
        )
        duplicates = stage(indexed.filter(~is_unique), "copied")
        keep_id = when(col("group_size").isNull(), col("doc_id")).otherwise(
            col("keep_id")
        )
        return attach(digests, duplicates, "digest", "group_size").select(
            "doc_id",
            "row_key",
            "digest",
            keep_id.alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        )

    def drop_duplicates(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Index a batch with :meth:`add` and return the retained rows, without duplicates."""
        retained = self.add(docs, id_column, text_column).filter("kept")
        return deduplicate_by_group(docs, retained, "digest", id_column, text_column)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return rows whose ``digest`` is not in the index, partitioned to match its buckets."""
        repartitioned = digests.repartition(self.buckets, "digest")
        return repartitioned.join(
            self._files.read().hint("merge"), "digest", "left_anti"
        )

    def compacted(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Compact the files left by many appends into a copy at ``path``, one file per bucket."""
        target = DigestIndex(self.spark, path, buckets or self.buckets)
        target._files.append(target.unseen(self._files.read()))
        return target
