"""Parse and compare raw file lines (``side``, ``file_name``, ``line_number``, ``line_text``)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_if,
    get,
    greatest,
    lit,
    md5,
    row_number,
    shiftright,
    size,
    transform,
    unhex,
    when,
)

from tieout.functions.columns import all_of, column, columns
from tieout.functions.digests import multiset_digest
from tieout.functions.records import split_fields, unquote, strip_byte_order_mark
from tieout.operators.joins import lookup
from tieout.sources.scratch import stage

FILE_KEY = ["side", "file_name"]
OK = "ok"

# Line numbers are unique within a file, so a page has at most 2 ** _PAGE_BITS lines.
_PAGE_BITS = 12


def parse_lines(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse each line into an ``outcome`` and, if that is ok, the fields listed in ``names``.

    Fields are located using each file's header, which must contain every name exactly once. Valid
    header lines are dropped. The other outcomes, in order of precedence, are bad_header, blank,
    repeated_header, bad_quoting and wrong_width.
    """
    text = col("line_text")
    raw_fields = col("_fields")
    positions = col("_places")
    outcome = (
        when(positions.isNull(), "bad_header")
        .when(text == "", "blank")
        .when(text == col("_header"), "repeated_header")
        .when(raw_fields.isNull(), "bad_quoting")
        .when(size(raw_fields) != col("_width"), "wrong_width")
        .otherwise(OK)
    )
    is_ok = col("outcome") == OK
    fields = {
        name: when(is_ok, get(raw_fields, positions[i])) for i, name in enumerate(names)
    }
    # Staging gives Spark size statistics for the headers, so it can broadcast them if small enough.
    headers = stage(_parse_headers(lines, names), "headers")
    return (
        lookup(lines, headers, FILE_KEY)
        .filter((col("line_number") != 1) | positions.isNull())
        .withColumn("_fields", split_fields(text))
        .withColumn("outcome", outcome)
        .withColumns(fields)
        .withColumns({name: unquote(column(name)) for name in names})
        .select(*FILE_KEY, "line_number", "line_text", "outcome", *columns(names))
    )


def _parse_headers(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each header with the positions of ``names`` in ``_places`` (null if it is invalid)."""
    header_fields = col("_titles")
    is_valid = all_of(
        size(F.filter(header_fields, _equals(name))) == 1 for name in names
    )
    positions = array(
        *[(array_position(header_fields, name) - 1).cast("int") for name in names]
    )
    return (
        lines.filter("line_number = 1")
        .select(*FILE_KEY, strip_byte_order_mark(col("line_text")).alias("_header"))
        .withColumn("_titles", transform(split_fields(col("_header")), unquote))
        .withColumns(
            {"_width": size(header_fields), "_places": when(is_valid, positions)}
        )
        .drop("_titles")
    )


def _equals(name: str):
    return lambda field: field == name


def compare_file_sets(lines: DataFrame) -> DataFrame:
    """Classify each file as new, missed, identical, reordered or changed, with line counts.

    A new file's ``renamed_from`` is the first missed file with the same lines in the same order.
    """
    is_old = col("side") == "old"
    lines = lines.filter(col("side").isin("old", "new"))
    line_delta = col("new_lines") - col("old_lines")
    counts = (
        lines.groupBy("file_name", "line_text")
        .agg(count_if(is_old).alias("old_lines"), count_if(~is_old).alias("new_lines"))
        .groupBy("file_name")
        .agg(
            F.sum("old_lines").alias("old_lines"),
            F.sum("new_lines").alias("new_lines"),
            F.sum(greatest(line_delta, lit(0))).alias("lines_added"),
            F.sum(greatest(-line_delta, lit(0))).alias("lines_removed"),
        )
    )
    digests = _content_digests(lines).groupBy("file_name").pivot("side", ["old", "new"])
    verdict = (
        when(col("old_lines") == 0, "new")
        .when(col("new_lines") == 0, "missed")
        .when(col("old") == col("new"), "identical")
        .when(col("lines_added") + col("lines_removed") == 0, "reordered")
        .otherwise("changed")
    )
    files = counts.join(digests.agg(F.max("digest")), "file_name").withColumn(
        "verdict", verdict
    )
    files = stage(files, "files")
    rename_sources = (
        files.filter("verdict = 'missed'")
        .groupBy(lit("new").alias("verdict"), col("old").alias("new"))
        .agg(F.min("file_name").alias("renamed_from"))
    )
    with_renames = lookup(files, rename_sources, ["verdict", "new"])
    return with_renames.select(
        "file_name", "verdict", *counts.columns[1:], "renamed_from"
    )


def _content_digests(lines: DataFrame) -> DataFrame:
    """Compute an order-sensitive digest of each file's lines, ignoring gaps in the line numbers.

    Lines are ranked within pages, so a large file is distributed across many tasks.
    """
    page_key = [*FILE_KEY, "page"]
    paged = lines.select(
        *FILE_KEY,
        shiftright("line_number", _PAGE_BITS).alias("page"),
        "line_number",
        unhex(md5("line_text")).alias("line"),
    )
    running_window = Window.partitionBy(*FILE_KEY).orderBy("page")
    page_offsets = (
        paged.groupBy(*page_key)
        .count()
        .select(
            *page_key,
            (F.sum("count").over(running_window) - col("count")).alias("start"),
        )
    )
    rank = col("start") + row_number().over(
        Window.partitionBy(*page_key).orderBy("line_number")
    )
    return (
        paged.join(page_offsets, page_key)
        .withColumn("rank", rank)
        .groupBy(*FILE_KEY)
        .agg(multiset_digest([col("rank"), col("line")]).alias("digest"))
    )
