"""Batch and streaming Parquet I/O, and small DataFrames built from Python values."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tieout.sources import filesystem

# File name prefixes found in Spark output folders.
_SPARK_OUTPUT_PREFIXES = ("part-", ".part-", "_", "._", ".spark-staging")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.parquet(filesystem.join_path(folder, f"{name}.parquet"))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a file stream.

    By default a micro-batch includes all pending files, so a backlog needs only one pass over the
    data that the stream is compared with.
    """
    path = filesystem.join_path(folder, f"{name}.parquet")
    if filesystem.is_file(spark, path):
        # The file stream source accepts a folder or a glob pattern, but not a plain file path.
        path = filesystem.join_path(folder, f"{{{name}.parquet}}")
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def make_overwrite_writer(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrameWriter:
    """Return a writer that overwrites complete or partial Spark output at ``path``.

    Raises ValueError if the path contains anything else, so a mistyped path cannot destroy data.
    """
    spark, writer, allowed_prefixes = (
        rows.sparkSession,
        rows.write,
        _SPARK_OUTPUT_PREFIXES,
    )
    if partition_by:
        writer = writer.partitionBy(partition_by).option(
            "partitionOverwriteMode", "static"
        )
        allowed_prefixes += (f"{partition_by}=",)
    existing_names = filesystem.list_names(spark, path)
    if filesystem.is_file(spark, path) or not all(
        name.startswith(allowed_prefixes) for name in existing_names
    ):
        raise ValueError(f"{path} holds something other than earlier output")
    return writer.mode("overwrite")


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` as a Parquet table, overwriting previous output, and return a scan of it."""
    make_overwrite_writer(rows, path, partition_by).parquet(str(path))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(path))


def small_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of literal rows embedded in the plan, so executors need no Python."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
