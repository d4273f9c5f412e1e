"""Concatenate files in parallel on a mounted file system, with one output byte range per task.

Output offsets are known up front from the input file sizes, so tasks can run in any order and
retries are idempotent. Byte ranges are aligned so that no two share a disk page.
"""

import os
import sys
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STRETCH_BYTES = 64 << 20
_CHUNK_BYTES = 1 << 20


def concat_files(
    spark: SparkSession, pieces: Sequence[tuple[str, int]], target: str
) -> bool:
    """Concatenate ``pieces``, given as (path, start offset) pairs, into the new file ``target``.

    Return False if the mount rejects or drops random-access writes, as object stores do.
    """
    boundaries = [
        0,
        *accumulate(os.path.getsize(path) - offset for path, offset in pieces),
    ]
    total_bytes = boundaries[-1]
    range_bytes = STRETCH_BYTES
    range_starts_df = spark.range(
        0, total_bytes, range_bytes, max(1, -(-total_bytes // range_bytes))
    )

    def run_on_all_ranges(
        operation: Callable[[str, int, Iterator[bytes]], bool],
    ) -> bool:
        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in batch["id"].to_pylist():
                    chunks = _read_byte_range(
                        pieces, boundaries, start, min(start + range_bytes, total_bytes)
                    )
                    yield pa.record_batch({"done": [operation(target, start, chunks)]})

        return (
            range_starts_df.mapInArrow(process_partition, "done boolean")
            .filter("NOT done")
            .count()
            == 0
        )

    try:
        with open(target, "xb") as target_file:
            target_file.truncate(total_bytes)
    except OSError:
        return False
    return run_on_all_ranges(_fill) and run_on_all_ranges(_matches_content)


def _read_byte_range(
    pieces: Sequence[tuple[str, int]], boundaries: Sequence[int], start: int, stop: int
) -> Iterator[bytes]:
    """Yield chunks for output range ``[start, stop)``; ``boundaries`` are the parts' offsets."""
    while start < stop:
        index = bisect_right(boundaries, start) - 1
        (path, offset), end = pieces[index], min(stop, boundaries[index + 1])
        with open(path, "rb") as part_file:
            part_file.seek(offset + start - boundaries[index])
            while start < end:
                if not (chunk := part_file.read(min(_CHUNK_BYTES, end - start))):
                    raise EOFError(f"{path} has become shorter")
                start += len(chunk)
                yield chunk


def _fill(target: str, start: int, chunks: Iterator[bytes]) -> bool:
    try:
        with open(target, "r+b") as target_file:
            target_file.seek(start)
            target_file.writelines(chunks)
    except OSError:
        return False
    return True


def _matches_content(target: str, start: int, chunks: Iterator[bytes]) -> bool:
    with open(target, "rb") as target_file:
        target_file.seek(start)
        return all(target_file.read(len(chunk)) == chunk for chunk in chunks)
