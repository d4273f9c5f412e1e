"""Parallel parsing of CSV files of any size, including those with multiline fields.

Spark reads the files as lines, which each task concatenates into *blocks*. A single-block file is
parsed immediately. In a larger file, a block may start inside or outside a quoted field, so its
record boundaries are computed for both cases. A pass over one metadata row per block then resolves
the quote state, records that span blocks are reassembled, and each segment is parsed with its
file's header. Both paths use the parser in :mod:`tieout.functions.csv_dialect`, so parsed values do
not depend on file size.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import chain, groupby
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lag,
    lit,
    sort_array,
    struct,
    substr,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from tieout.functions.csv_dialect import (
    MalformedCsvError,
    parse,
    find_record_boundaries,
)
from tieout.session import small_arrow_batches
from tieout.sources.scratch import stage

# Pickle this module's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE = "_file"
BLOCK_BYTES = 8 << 20
# Parsing needs many times the input size in memory, so files that must be split anyway use
# blocks that are smaller by this factor.
_FINER = 4
# A record longer than this many bytes is treated as an unclosed quote.
_LONGEST_RECORD = 512 << 20
_BLOCK = [FILE, "split", "serial"]
_CUTS = pa.struct({"first": pa.int32(), "last": pa.int32(), "ends_inside": pa.bool_()})


@dataclass(frozen=True)
class ParsedFiles:
    """The result of parsing a set of CSV files. Zero-byte files are omitted.

    Attributes:
        records: the requested columns plus ``_file``. May include records from malformed files.
        notices: metadata rows holding a file's path or a parse error.
        count: the number of files.
        has_damage: whether any file is malformed.
    """

    records: DataFrame
    notices: DataFrame
    count: int
    has_damage: bool

    @property
    def files(self) -> DataFrame:
        """One row per file: ``_file``, ``path`` and, if malformed, ``problem`` and ``detail``."""
        parse_error = F.min(
            when(col("problem").isNotNull(), struct("problem", "detail"))
        )
        files_df = self.notices.groupBy(FILE).agg(
            F.max("path").alias("path"), parse_error.alias("damage")
        )
        return files_df.select(FILE, "path", "damage.*")


def load_raw_lines(
    reader: DataFrameReader | DataStreamReader, path, file_filter: Column | None = None
) -> DataFrame:
    """Read raw lines with their file metadata from ``path``, applying ``file_filter`` if given."""
    lines = reader.text(path, lineSep="\n")
    metadata = col("_metadata")
    if file_filter is not None:
        lines = lines.where(file_filter)
    return lines.select(
        metadata["file_path"].alias("path"),
        metadata["file_block_start"].alias("split"),
        (metadata["file_block_length"] == metadata["file_size"]).alias("whole"),
        concat("value", lit("\n")).cast("binary").alias("line"),
    )


def uri_to_path(uri: str) -> str:
    """Convert a file URI to Hadoop's path string format."""
    return unquote(uri).replace(":///", ":/", 1)


def parse_lines(lines: DataFrame, names: Sequence[str]) -> ParsedFiles:
    """Parse the output of :func:`load_raw_lines` into a scratch table, scanning the input once.

    Each file is parsed with its own header, and a malformed file does not affect the others.
    """
    fields = [f"field_{index}" for index in range(len(names))]
    schema = pa.schema(
        {
            FILE: pa.int64(),
            **dict.fromkeys(["path", "problem", "detail", *fields], pa.string()),
        }
        | {
            "split": pa.int64(),
            "serial": pa.int32(),
            "size": pa.int32(),
            "data": pa.binary(),
        }
        | {"outside": _CUTS, "inside": _CUTS}
    )

    def parse_and_stage(df: DataFrame, parse_fn) -> tuple[DataFrame, dict]:
        observation = Observation()
        counts = [F.count(name).alias(name) for name in ("path", "problem", "data")]
        result_df = df.mapInArrow(
            lambda batches: parse_fn(batches, names, schema), from_arrow_schema(schema)
        )
        with small_arrow_batches(df.sparkSession):
            return (
                stage(result_df.observe(observation, *counts), "records"),
                observation.get,
            )

    parsed_df, metrics = parse_and_stage(
        lines, partial(_parse_line_batches, block_bytes=BLOCK_BYTES)
    )
    has_errors = metrics["problem"] > 0
    if metrics["data"]:
        parsed_segments_df, segment_metrics = parse_and_stage(
            _build_segments(parsed_df.where("size IS NOT NULL")), _read_segments
        )
        parsed_df = parsed_df.union(parsed_segments_df)
        has_errors = has_errors or segment_metrics["problem"] > 0
    records_df = parsed_df.where("coalesce(path, problem) IS NULL AND size IS NULL")
    records_df = records_df.selectExpr(*fields, FILE).toDF(*names, FILE)
    file_metadata_df = parsed_df.where("path IS NOT NULL OR problem IS NOT NULL")
    return ParsedFiles(records_df, file_metadata_df, metrics["path"], has_errors)


def _build_segments(blocks_df: DataFrame) -> DataFrame:
    """Split multi-block files into segments: a ``header`` and the ``text`` of complete records."""
    boundaries_df = stage(_resolve_block_boundaries(blocks_df), "blocks")
    data = col("data")
    first = col("first")
    last = col("last")
    blocks_df = blocks_df.select(*_BLOCK, "data").join(boundaries_df, _BLOCK)
    head = struct("seam", coalesce(substring(data, 1, first), data).alias("part"))
    tail = struct((col("seam") + 1).alias("seam"), substr(data, last + 1).alias("part"))
    fragments = sort_array(collect_list(struct("split", "serial", "part")))["part"]
    reassembled_df = stage(
        blocks_df.select(*_BLOCK, "runaway", inline(array(head, tail)))
        .where("part IS NOT NULL AND NOT runaway")
        .groupBy(FILE, "seam")
        .agg(
            array_join(fragments.cast("array<string>"), "").cast("binary").alias("text")
        ),
        "seams",
    )
    headers_df = reassembled_df.where("seam = 0").select(
        FILE, col("text").alias("header")
    )
    # Join headers to the narrow table first to avoid shuffling all of a file's blocks to one task.
    bodies_df = blocks_df.join(
        boundaries_df.select(_BLOCK).join(headers_df, FILE), _BLOCK
    )
    bodies_df = bodies_df.where(last > first).withColumn(
        "text", substr(data, first + 1, last - first)
    )
    boundary_records_df = reassembled_df.withColumn(
        "text", when(col("seam") > 0, col("text")).otherwise(lit(b""))
    )
    unclosed_quote_files_df = boundaries_df.where("runaway").select(FILE).distinct()
    return (
        bodies_df.select(FILE, "header", "text")
        .unionByName(boundary_records_df.join(headers_df, FILE).drop("seam"))
        .unionByName(unclosed_quote_files_df, allowMissingColumns=True)
    )


def _resolve_block_boundaries(blocks_df: DataFrame) -> DataFrame:
    """Resolve each block's ``first`` and ``last`` record boundary from its initial quote state.

    ``seam`` identifies the reassembled record that the block's leading bytes belong to.
    """
    file_window = Window.partitionBy(FILE).orderBy("split", "serial")
    quote_toggle = col("outside.ends_inside").cast("int")
    # If a block ends in the same quote state however it starts, earlier blocks no longer matter.
    resets_state = col("outside.ends_inside") == col("inside.ends_inside")
    toggles_before_reset = F.max(
        when(resets_state, col("flips") - quote_toggle).otherwise(0)
    ).over(file_window)
    starts_in_quotes = lag("ends_inside", 1, False).over(file_window)
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    unterminated_bytes = F.sum(when(col("first").isNull(), col("size")).otherwise(0))
    return (
        blocks_df.withColumn("flips", F.sum(quote_toggle).over(file_window))
        .withColumn("ends_inside", (col("flips") - toggles_before_reset) % 2 == 1)
        .withColumn(
            "cuts", when(starts_in_quotes, col("inside")).otherwise(col("outside"))
        )
        .select(*_BLOCK, "size", "cuts.first", "cuts.last")
        .withColumn("seam", F.count("first").over(preceding_window))
        .withColumn("uncut", unterminated_bytes.over(Window.partitionBy(FILE, "seam")))
        .withColumn(
            "runaway", F.max("uncut").over(Window.partitionBy(FILE)) > _LONGEST_RECORD
        )
        .drop("size", "uncut")
    )


def _parse_line_batches(
    batches: Iterator[pa.RecordBatch],
    names: Sequence[str],
    schema: pa.Schema,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    chunk_bytes = max(1, block_bytes // _FINER)
    for (path, split, is_whole_file), chunks in groupby(
        _iter_line_chunks(batches, chunk_bytes), lambda chunk: chunk[:3]
    ):
        file_id = int.from_bytes(
            blake2b(path.encode(), digest_size=8).digest(), signed=True
        )
        if split == 0:
            yield _rows(schema, file_id, path=[uri_to_path(path)])
        blocks = _coalesce_chunks((text for *_, text in chunks), chunk_bytes)
        buffered_blocks = []
        while is_whole_file and (block := next(blocks, None)):
            buffered_blocks.append(block)
            is_whole_file = (
                len(buffered_blocks) == 1
                or sum(map(len, buffered_blocks)) <= block_bytes
            )
        if is_whole_file:
            yield _parse_record_batch(schema, file_id, b"".join(buffered_blocks), names)
        else:
            for serial, block in enumerate(chain(buffered_blocks, blocks)):
                yield _block(schema, file_id, split, serial, block)


def _coalesce_chunks(chunks: Iterator[bytes], size: int) -> Iterator[bytes]:
    """Concatenate consecutive chunks while their combined length fits in ``size`` bytes."""
    block = b""
    for chunk in chunks:
        if block and len(block) + len(chunk) > size:
            yield block
            block = b""
        block += chunk
    yield block


def _iter_line_chunks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple]:
    """Yield ``(path, split, is_whole_file, bytes)`` for each chunk of consecutive lines."""
    for batch in batches:
        paths, splits, whole_file_flags, lines = batch.columns
        _, offsets, data = lines.cast(pa.large_binary()).buffers()
        offsets = np.frombuffer(offsets, np.int64)[: len(lines) + 1]
        file_changed = pc.not_equal(paths[1:], paths[:-1]).to_numpy(
            zero_copy_only=False
        )
        block_changed = (np.diff(splits) != 0) | (
            np.diff(offsets[:-1] // block_bytes) != 0
        )
        boundaries = [
            0,
            *(np.flatnonzero(file_changed | block_changed) + 1).tolist(),
            len(lines),
        ]
        for start, stop in zip(boundaries, boundaries[1:]):
            metadata = (
                column[start].as_py() for column in (paths, splits, whole_file_flags)
            )
            yield *metadata, data[offsets[start] : offsets[stop]].to_pybytes()


def _read_segments(
    batches: Iterator[pa.RecordBatch], names: Sequence[str], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(*batch.columns):
            file_id, header, text = (value.as_py() for value in row)
            if header is None:
                yield _rows(
                    schema,
                    file_id,
                    problem=["bad_quoting"],
                    detail=["a quote stays open"],
                )
            else:
                yield _parse_record_batch(schema, file_id, header + text, names)


def _parse_record_batch(
    schema: pa.Schema, file_id: int, text: bytes, names: Sequence[str]
) -> pa.RecordBatch:
    try:
        fields = {
            f"field_{index}": field for index, field in enumerate(parse(text, names))
        }
    except MalformedCsvError as error:
        fields = {"problem": [error.args[0]], "detail": [error.args[1]]}
    return _rows(schema, file_id, **fields)


def _block(
    schema: pa.Schema, file_id: int, split: int, serial: int, data: bytes
) -> pa.RecordBatch:
    boundaries = {
        "outside": [find_record_boundaries(data, False)],
        "inside": [find_record_boundaries(data, True)],
    }
    metadata = {"split": [split], "serial": [serial], "size": [len(data)]}
    return _rows(schema, file_id, data=[data], **metadata, **boundaries)


def _rows(schema: pa.Schema, file_id: int, **column_values) -> pa.RecordBatch:
    """Build a record batch for one file from ``column_values``, with nulls in all other columns."""
    num_rows = len(next(iter(column_values.values())))
    column_values[FILE] = np.full(num_rows, file_id)
    columns = [
        column_values.get(field.name, pa.nulls(num_rows, field.type))
        for field in schema
    ]
    return pa.record_batch(columns, schema=schema)
