"""Read input files as raw lines with line numbers."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from tieout.sources.scratch import stage


def read_lines(spark: SparkSession, folders_by_side: Mapping[str, str]) -> DataFrame:
    """Read each folder into ``side``, ``file_name``, ``line_number`` (1-based) and ``line_text``.

    Large files are split into blocks and read in parallel. The line number is the position within
    the block plus the line count of all preceding blocks.
    """

    def read_side(side: str, folder: str) -> DataFrame:
        escaped_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
        return spark.read.text(str(folder)).select(
            lit(side).alias("side"),
            url_decode(escaped_name).alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )

    lines_df = stage(
        reduce(
            DataFrame.union, [read_side(*entry) for entry in folders_by_side.items()]
        ),
        "lines",
    )
    block_keys = ["side", "file_name", "block"]
    file_window = Window.partitionBy("side", "file_name").orderBy("block")
    cumulative_count = F.sum(count("*")).over(file_window)
    offsets_df = lines_df.groupBy(*block_keys).agg(
        (cumulative_count - F.max("serial")).alias("shift")
    )
    line_number = (col("serial") + col("shift")).alias("line_number")
    return lines_df.join(offsets_df, block_keys).select(
        "side", "file_name", line_number, "line_text"
    )
