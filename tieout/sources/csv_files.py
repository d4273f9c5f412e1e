"""Lossless reading and writing of CSV files with headers."""

import csv
import io
import logging
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    substring_index,
)
from pyspark.sql.types import StringType, StructField, StructType

from tieout.functions.columns import columns
from tieout.functions.csv_dialect import (
    ERROR_MESSAGES,
    MalformedCsvError,
    parse_header,
    find_record_boundaries,
)
from tieout.operators.pairing import union_all
from tieout.sources import filesystem, stretches
from tieout.sources.csv_blocks import FILE, load_raw_lines, parse_lines
from tieout.sources.scratch import make_scratch_folder
from tieout.sources.tables import make_overwrite_writer
from tieout.validation import InvalidComparison, check_names

_log = logging.getLogger(__name__)

# Escape quotes by doubling them, treat backslashes as literals and preserve whitespace.
_WRITING = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# charToEscapeQuoteEscaping defaults to NUL, which would drop NUL characters from quoted fields.
_READING_BACK = {
    **_WRITING,
    "multiLine": True,
    "lineSep": "\n",
    "charToEscapeQuoteEscaping": '"',
}
_HEADER_LINES = 1000
_DAMAGE_SHOWN = 5
_SERIALS_PER_TASK = 1 << 33
# Fields may contain line breaks, so part files are not splittable when read back.
_ROWS_PER_PIECE = 1_000_000
_PIECES_PER_TASK = 1 << 31


class DamagedCsv(InvalidComparison):
    """Raised when a CSV file cannot be parsed unambiguously. ``problem`` is a short error code."""


def read_csv(
    spark: SparkSession, path: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Parse a CSV file, folder or glob pattern once into a scratch table of string columns.

    Columns are resolved against each file's header; ``names`` defaults to the first file's columns.
    See :mod:`tieout.functions.csv_dialect` for the dialect. Raises :class:`DamagedCsv` if a file is
    empty, has invalid encoding or quoting, has a record with too many fields, or lacks a column.
    """
    lines = load_raw_lines(spark.read, str(path))
    names = names or _read_first_header(lines, path)
    check_names(names)
    parsed = parse_lines(lines, names)
    if parsed.has_damage:
        malformed_files = (
            parsed.files.dropna(subset="problem").orderBy("path").head(_DAMAGE_SHOWN)
        )
        messages = [
            f"{file.path}: {ERROR_MESSAGES[file.problem]}: {file.detail!r}"
            for file in malformed_files
        ]
        raise DamagedCsv(malformed_files[0].problem, "; ".join(messages))
    if parsed.count < max(1, len(lines._jdf.inputFiles())):
        raise DamagedCsv("no_header", f"{path} has no file, or one without any bytes")
    return parsed.records.drop(FILE)


def stream_csv(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw lines from existing and newly arriving CSV files in ``folder``.

    Parse each micro-batch with :func:`.csv_blocks.parse_lines`, as in a batch job.
    """
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return load_raw_lines(spark.readStream.options(**options), str(folder))


def write_csv_folder(
    rows: DataFrame, path: str, rows_per_file: int | None = None
) -> DataFrame:
    """Overwrite ``path`` with a folder of CSV files with headers and return a scan of it."""
    options = {} if rows_per_file is None else {"maxRecordsPerFile": rows_per_file}
    make_overwrite_writer(rows, path).options(header=True, **_WRITING, **options).csv(
        str(path)
    )
    return _read_written_csv(rows, path)


def write_csv_file(
    rows: DataFrame, path: str, row_number_col: str | None = None
) -> DataFrame:
    """Overwrite ``path`` with a single CSV file with a header and return a scan of its records.

    Part files are written in parallel and merged in the order of ``rows``. The merge uses native
    concat if the file system supports it, one task per byte range if it is mounted, and otherwise
    a single task that only copies lines. No records pass through the driver. If ``row_number_col``
    is set, the scan includes row numbers in a column of that name.
    """
    spark = rows.sparkSession
    if filesystem.is_folder(spark, path):
        raise ValueError(f"{path} is a folder, but the report is a single file")
    scan_path = path
    with filesystem.temporary_folder(
        spark, filesystem.parent(spark, path), "_draft"
    ) as staging_dir:
        merged_path = filesystem.can_concat(
            spark, staging_dir
        ) and _merge_with_native_concat(rows, staging_dir)
        if not merged_path:
            scan_path = filesystem.join_path(
                make_scratch_folder(spark, "csv"), "pieces"
            )
            write_csv_folder(rows, scan_path, rows_per_file=_ROWS_PER_PIECE)
            merged_path = _merge_in_parallel(
                rows, scan_path, staging_dir
            ) or _merge_in_single_task(rows, scan_path, staging_dir)
        filesystem.move(spark, merged_path, path)
    return _read_written_csv(rows, scan_path, row_number_col)


def _merge_with_native_concat(rows: DataFrame, staging_dir: str) -> str | None:
    spark = rows.sparkSession
    parts_dir = filesystem.join_path(staging_dir, "pieces")
    header = io.StringIO()
    rows.write.options(header=False, maxRecordsPerFile=0, **_WRITING).csv(parts_dir)
    csv.writer(header, lineterminator="\n").writerow(rows.columns)
    filesystem.write_text(
        spark,
        merged_path := filesystem.join_path(parts_dir, "header"),
        header.getvalue(),
    )
    return (
        merged_path
        if filesystem.concat(spark, merged_path, _list_part_files(spark, parts_dir))
        else None
    )


def _merge_in_parallel(rows: DataFrame, parts_dir: str, staging_dir: str) -> str | None:
    """Return the merged file's path, or None if one task suffices or parallel writes won't work."""
    spark = rows.sparkSession
    local_parts_dir, local_staging_dir = (
        filesystem.get_mounted_path(spark, folder)
        for folder in (parts_dir, staging_dir)
    )
    if not (local_parts_dir and local_staging_dir):
        return None
    paths = [
        os.path.join(local_parts_dir, os.path.basename(part))
        for part in _list_part_files(spark, parts_dir)
    ]
    is_compressed = not paths[0].endswith(".csv")
    if is_compressed or sum(map(os.path.getsize, paths)) <= stretches.STRETCH_BYTES:
        return None
    with open(paths[0], "rb") as first_file:
        header_bytes = sum(
            len(first_file.readline()) for _ in range(_count_header_lines(rows))
        )
    parts_with_offsets = [(paths[0], 0), *((path, header_bytes) for path in paths[1:])]
    if stretches.concat_files(
        spark, parts_with_offsets, os.path.join(local_staging_dir, "filled")
    ):
        return filesystem.join_path(staging_dir, "filled")
    _log.warning(
        "tasks could not share a file in %s, so one task writes it", staging_dir
    )
    return None


def _merge_in_single_task(rows: DataFrame, parts_dir: str, staging_dir: str) -> str:
    spark = _clone_session_without_splits(rows.sparkSession)
    output_dir = filesystem.join_path(staging_dir, "whole")
    is_data_line = (
        monotonically_increasing_id() % _SERIALS_PER_TASK >= _count_header_lines(rows)
    )
    # Scan each part file separately to preserve order; a folder scan would sort them by size.
    first_df, *other_dfs = (
        spark.read.text(part, lineSep="\n")
        for part in _list_part_files(spark, parts_dir)
    )
    # Part files have headers because the reader would otherwise strip a BOM from the first field.
    lines = union_all(
        [first_df, *(part_df.filter(is_data_line) for part_df in other_dfs)]
    )
    lines.coalesce(1).write.options(maxRecordsPerFile=0).text(output_dir)
    (merged_path,) = _list_part_files(spark, output_dir)
    return merged_path


def _count_header_lines(rows: DataFrame) -> int:
    return 1 + "".join(rows.columns).count("\n")


def _clone_session_without_splits(spark: SparkSession) -> SparkSession:
    """Clone the session with file splitting disabled to preserve line order."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set("spark.sql.files.maxPartitionBytes", str(1 << 60))
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session


def _list_part_files(spark: SparkSession, folder: str) -> list[str]:
    parts = [
        name
        for name in filesystem.list_names(spark, folder)
        if name.startswith("part-")
    ]
    # File names from the same task differ only in a counter, which may exceed its zero padding.
    parts.sort(key=lambda name: (int(name.split("-")[1]), len(name), name))
    return [filesystem.join_path(folder, name) for name in parts]


def _part_file_index() -> Column:
    """Build a sort key that orders part files by task number, then by per-task file counter."""
    file_stem = substring_index("_metadata.file_name", ".", 1)
    task_id = substring_index(substring_index(file_stem, "-", 2), "-", -1).try_cast(
        "int"
    )
    file_counter = substring_index(file_stem, "-c", -1).try_cast("int")
    return coalesce(task_id * _PIECES_PER_TASK + file_counter, lit(0))


def _read_written_csv(
    rows: DataFrame, path: str, row_number_col: str | None = None
) -> DataFrame:
    """Read ``rows`` back as strings, preserving empty strings in non-nullable columns."""
    schema = StructType([StructField(name, StringType()) for name in rows.columns])
    written_df = rows.sparkSession.read.options(**_READING_BACK).csv(
        str(path), schema, header=True
    )
    output_cols = [
        (column if field.nullable else coalesce(column, lit(""))).alias(field.name)
        for field, column in zip(rows.schema, columns(rows.columns), strict=True)
    ]
    if not row_number_col:
        return written_df.select(*output_cols)
    row_id = monotonically_increasing_id().alias("_serial")
    written_df = written_df.select(
        *output_cols, _part_file_index().alias("_piece"), row_id
    )
    # Each part file is read by a single task, so its row IDs are consecutive. The window and the
    # broadcast only process one row per part file.
    cumulative_count = F.sum(count("*")).over(Window.orderBy("_piece"))
    offsets_df = written_df.groupBy("_piece").agg(
        (cumulative_count - F.max("_serial")).alias("_shift")
    )
    joined_df = written_df.join(broadcast(offsets_df), "_piece", "left")
    return joined_df.select(
        expr("_serial + _shift").alias(row_number_col), *columns(rows.columns)
    )


def _read_first_header(lines: DataFrame, path: str) -> list[str]:
    sample = b"".join(line for (line,) in lines.select("line").head(_HEADER_LINES))
    try:
        return list(
            filter(
                None,
                parse_header(sample[: find_record_boundaries(sample, False)["first"]]),
            )
        )
    except MalformedCsvError as error:
        raise DamagedCsv(
            error.args[0], f"{path}: {ERROR_MESSAGES[error.args[0]]}"
        ) from None
