"""Tests for writing and reading WARC files. Pages and corrupt archives are synthetic."""

import gzip
import random
from hashlib import sha1

import pytest

from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal, settings, table
from tieout.llm import plans, plans_sql
from tieout.llm.warc import read_archives, resolve_revisits, write_archives
from tieout.llm.warc_chains import CorruptArchiveError

SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "9000",
    "spark.sql.files.openCostInBytes": "8",
}


def record(target_uri: str, payload: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: {len(payload)}\r\n"
    return (
        f"{header}WARC-Target-URI: {target_uri}\r\n\r\n".encode()
        + payload
        + b"\r\n\r\n"
    )


def read_records_sequentially(data: bytes) -> list[tuple[dict, bytes]]:
    records = []
    while data:
        header, _, data = data.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        assert version == "WARC/1.1" and data[size : size + 4] == b"\r\n\r\n"
        records.append((fields, data[:size].partition(b"\r\n\r\n")[2]))
        data = data[size + 4 :]
    return records


def test_archived_pages_match_sql(spark, sample_folder):
    actual_df = plans.archived_pages(spark, str(sample_folder))
    assert_matches_sql(actual_df, sample_folder, plans_sql.ARCHIVED_PAGES)


def test_ignores_magic_bytes_in_payloads_across_file_splits(spark, tmp_path):
    rng = random.Random(0)
    duplicate_record = record("twin", b"also stands alone")
    adversarial_payloads = [
        b"",
        b"WARC/1.0",
        b"\nWARC/\nWARC/1.1\r\n\r\n",
        duplicate_record * 3,
        record("outer", record("inner", b"x") * 300),
        # This embedded record's content length points exactly to the next real record.
        b"\n" + record("joins the chain", b"tail")[:-4],
        b"\nWARC/1.0\r\nContent-Length: 99999999\r\n\r\n",
    ]
    payloads = [
        rng.choice([rng.randbytes(400), payload])
        for payload in adversarial_payloads * 4
    ] + adversarial_payloads
    rows = [(str(i), payload) for i, payload in enumerate(payloads)]
    rows.insert(9, ("twin", b"also stands alone"))
    (tmp_path / "a.warc").write_bytes(b"".join(record(*row) for row in rows))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(gzip.compress(record(*row)) for row in rows[:-1])
    )
    with settings(spark, SMALL_PARTITION_CONF):
        actual_df = read_archives(spark, str(tmp_path))
    assert_rows_equal(actual_df.select("url", "payload"), rows + rows[:-1])


def test_edge_case_pages_round_trip_with_payload_deduplication(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    huge = "<p>long\r\n\r\nWARC/1.1\r\n</p>" * 4000
    rows = [
        (1, "a", large),
        (5, "b", large),
        (5, "b", large),
        (3, None, large),
        (None, "c", large),
    ]
    rows += [
        (6, "d\r\nContent-Length: 0", small),
        (7, "e", small),
        (8, "f", None),
        (9, "g", huge),
    ]
    pages_df = add_conflicting_columns(
        table(spark, rows, "page_id long, url string, html string")
    )
    for _ in range(2):
        write_archives(pages_df, str(tmp_path))

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        revisit_fields = ("revisit", 5) if page_id in (1, 3) else ("response", None)
        expected.append(
            (page_id, len(payload), sha1(payload).hexdigest(), *revisit_fields)
        )
    records_df = read_archives(spark, str(tmp_path))
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_page",
    ]
    assert_rows_equal(resolve_revisits(records_df).select(columns), expected)
    stored_records = [
        entry
        for path in tmp_path.glob("part-*")
        for entry in read_records_sequentially(path.read_bytes())
    ]
    stored_rows = [
        (fields["WARC-Target-URI"], payload) for fields, payload in stored_records
    ]
    assert_rows_equal(records_df.select("url", "payload"), stored_rows)
    assert {("about:blank", b""), ("d%0D%0AContent-Length: 0", small.encode())} <= set(
        stored_rows
    )


@pytest.mark.parametrize(
    "damage", [record("cut", b"x" * 50)[:-9], b"WARC/?\n" + record("c", b"")]
)
def test_corrupt_archive_raises_if_strict_else_returns_valid_prefix(
    spark, tmp_path, damage
):
    valid_record = record("a", b"first")
    (tmp_path / "damaged.warc").write_bytes(valid_record + damage)
    with pytest.raises(
        CorruptArchiveError, match=f"damaged.warc at byte {len(valid_record)}"
    ):
        read_archives(spark, str(tmp_path))
    assert_rows_equal(
        read_archives(spark, str(tmp_path), strict=False).select("url"), [("a",)]
    )


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archives(
        table(spark, [], "page_id long, url string, html string"), str(tmp_path)
    )
    assert resolve_revisits(read_archives(spark, str(tmp_path))).collect() == []
