"""Tests that Python workers process CSV data in bounded chunks regardless of file size."""

import pytest

from tests.support import settings
from tieout.session import map_concurrently
from tieout.sources import csv_blocks
from tieout.sources.csv_files import read_csv

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
NUM_RECORDS = 120_000


@pytest.fixture
def long_file(spark, tmp_path):
    """Yield the path of a 12 MB CSV file that Spark reads in a single task."""
    (tmp_path / "long.csv").write_text(
        "a,b\n" + "".join(f"{n:097},x\n" for n in range(NUM_RECORDS))
    )
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        yield str(tmp_path / "long.csv")


@pytest.mark.parametrize("own_setting", [{}, {BATCH_BYTES_SETTING: "200m"}])
def test_arrow_batch_size_is_bounded(spark, long_file, monkeypatch, own_setting):
    original_read_segments = csv_blocks._read_segments

    def read_segments_with_size_limit(batches, *args):
        for batch in batches:
            if batch.nbytes > 3 << 20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from original_read_segments([batch], *args)

    monkeypatch.setattr(csv_blocks, "BLOCK_BYTES", 1 << 19)
    monkeypatch.setattr(csv_blocks, "_read_segments", read_segments_with_size_limit)
    with settings(spark, own_setting):
        sides = map_concurrently(
            spark, lambda path: read_csv(spark, path, ["a"]), [long_file] * 2
        )
        assert spark.conf.get(BATCH_BYTES_SETTING, None) == own_setting.get(
            BATCH_BYTES_SETTING
        )
    assert [df.distinct().count() for df in sides] == [NUM_RECORDS] * 2


def test_large_file_is_parsed_in_chunks(spark, long_file, monkeypatch):
    original_parse = csv_blocks.parse

    def parse_with_size_limit(text, names):
        if len(text) > 3 << 20:
            raise MemoryError(f"a text of {len(text)} bytes")
        return original_parse(text, names)

    monkeypatch.setattr(csv_blocks, "parse", parse_with_size_limit)
    assert read_csv(spark, long_file, ["a"]).distinct().count() == NUM_RECORDS
