"""Parquet directories bucketed by key, so that joins on that key avoid shuffling them.

Spark stores bucketing metadata in the catalog, not in the files. Each directory is therefore
registered as an external table just long enough to plan the query. Dropping an external table does
not delete its files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tieout.functions.columns import quoted
from tieout.sources import filesystem


@dataclass(frozen=True)
class BucketedFolder:
    """A Parquet dataset at ``path``, clustered and sorted by ``keys`` into ``buckets`` buckets."""

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    buckets: int

    def read(self) -> DataFrame:
        """Return a DataFrame over the files currently in the directory."""
        with self._in_catalog() as table_name:
            return self.spark.table(table_name)

    def append(self, df: DataFrame) -> None:
        """Append ``df``, writing one file per bucket if its partitioning matches the bucketing."""
        with self._in_catalog() as table_name:
            df.write.insertInto(table_name)

    @contextmanager
    def _in_catalog(self) -> Iterator[str]:
        table_name = f"tieout_{uuid.uuid4().hex}"
        bucket_columns = ", ".join(map(quoted, self.keys))
        location = filesystem.qualify_path(self.spark, self.path)
        location = location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table_name} ({self.schema}) USING parquet CLUSTERED BY ({bucket_columns}) "
            f"SORTED BY ({bucket_columns}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
