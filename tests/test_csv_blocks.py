"""Tests that CSV parsing gives the same fields or error regardless of file size and line endings.

All file contents are synthetic, including the deliberately malformed ones.
"""

import csv
import gzip
import random

import pytest

from tests.plain_csv import parse_csv_reference
from tests.support import assert_rows_equal, collect_rows, settings
from tieout.functions.csv_dialect import MalformedCsvError, parse
from tieout.sources import csv_blocks
from tieout.sources.csv_blocks import FILE, load_raw_lines, parse_lines
from tieout.sources.csv_files import DamagedCsv, read_csv

HEADER = ["id", "a.b", 'say "c"']
# Some fields look like whole records, and one is longer than a block.
FIELDS = [
    "",
    " x ",
    "é📎",
    "a,b",
    '"',
    "a\\",
    "\n",
    "\r\n",
    'x"\n"y',
    "\n\n1,2,3\n",
    "long\n" * 200,
]
MALFORMED_FILES = {
    "undecodable": [b"a,b\n1,caf\xe9\n", "a,b\n1,📎".encode()[:-1]],
    "too_wide": [b"a,b\n2,a,b\n", b'a,b\n2,"x\ny",\n'],
    "bad_quoting": [
        b'a,b\n1,"open\n' + b"2,x\n" * 400,
        b'a,b\n1,"x"y\n',
        b'a,b\n1,""x\n',
    ],
    "unknown_column": [b"a,B\n1,2\n"],
    "repeated_column": [b"a,b,a\n"],
    "no_header": [b"\r\n" * 40],
}


@pytest.fixture(params=["whole_files", "tiny_blocks"])
def any_size(request, spark, monkeypatch):
    """Run a test with single-block files, then with tiny blocks to simulate large files."""
    size_conf = {}
    if request.param == "tiny_blocks":
        monkeypatch.setattr(csv_blocks, "BLOCK_BYTES", 12)
        size_conf["spark.sql.files.maxPartitionBytes"] = "1500"
        size_conf["spark.sql.files.openCostInBytes"] = "1"
    with settings(
        spark, size_conf | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        yield


def generate_random_csv(rng: random.Random, num_records: int) -> bytes:
    fields = ["", "x", '5" nail', 'y""', '""', '"a,\n"', '"\r\n""\n,"', '"\n\n\n"'] * 12
    fields += ['"', '"x"y', "1,2", '"""']
    lines = [
        ",".join(rng.choices(fields, k=rng.randint(1, 2))) for _ in range(num_records)
    ]
    header = rng.choice(["a,b", "b,a", '\n\r\n"a",b', 'b,"other\nname",a'])
    return "".join(
        line + rng.choice(["\n", "\r\n", "\r"]) for line in [header, *lines]
    ).encode()


def test_parser_matches_reference_implementation():
    rng = random.Random(0)
    fuzz_inputs = [
        b"a,b\n" + bytes(rng.choices(b'"",\n\rx', k=size % 12)) for size in range(4000)
    ]
    for content in fuzz_inputs + [generate_random_csv(rng, 9) for _ in range(500)]:
        try:
            actual = list(
                zip(*[col.to_pylist() for col in parse(content + b"\n", ["a", "b"])])
            )
        except MalformedCsvError:
            actual = None
        assert actual == parse_csv_reference(content, ["a", "b"]), content


@pytest.mark.usefixtures("any_size")
def test_files_in_directory_are_parsed_or_rejected_independently(spark, tmp_path):
    rng = random.Random(1)
    contents = [generate_random_csv(rng, rng.randrange(30)) for _ in range(80)]
    problems = {
        content: problem
        for problem, cases in MALFORMED_FILES.items()
        for content in cases
    }
    files = {f"{i}.csv": content for i, content in enumerate([*contents, *problems])}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    parsed = parse_lines(load_raw_lines(spark.read, str(tmp_path)), ["a", "b"])

    records = collect_rows(parsed.records)
    file_rows = collect_rows(parsed.files.select(FILE, "path", "problem"))
    assert len(file_rows) == parsed.count == len(files)
    for file_id, path, problem in file_rows:
        content = files[path.rpartition("/")[2]]
        expected = parse_csv_reference(content, ["a", "b"])
        assert (problem is None) == (expected is not None)
        assert problem == problems.get(content, problem)
        if not problem:
            assert_rows_equal(
                [record[:2] for record in records if record[2] == file_id], expected
            )


@pytest.mark.usefixtures("any_size")
def test_multiline_records_are_reassembled_across_blocks(spark, tmp_path):
    rng, written = random.Random(0), []
    weights = [1 if len(field) > 100 else 8 for field in FIELDS]
    file_specs = [
        (300, "\n", "utf-8", 1),
        (200, "\r\n", "utf-8-sig", -1),
        (0, "\r\n", "utf-8", 1),
    ]
    for num_records, line_ending, encoding, column_step in file_specs:
        records = [
            (str(i), *rng.choices(FIELDS, weights, k=2)) for i in range(num_records)
        ]
        with (tmp_path / f"{num_records}.csv").open(
            "w", newline="", encoding=encoding
        ) as stream:
            rows = [row[::column_step] for row in [HEADER, *records, []]]
            csv.writer(stream, lineterminator=line_ending).writerows(rows)
        written += records
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress((tmp_path / "300.csv").read_bytes())
    )

    df = read_csv(spark, str(tmp_path), HEADER[::-1])
    assert df.columns == HEADER[::-1]
    expected = [tuple(field or None for field in record[::-1]) for record in written]
    assert_rows_equal(df, expected + expected[:300])


def test_short_records_are_null_padded_and_repeated_header_is_data(spark, tmp_path):
    (tmp_path / "ragged.csv").write_bytes(b'a,b\n1\n2,x\r\na,b\n3,""')
    assert_rows_equal(
        read_csv(spark, str(tmp_path)),
        [("1", None), ("2", "x"), ("a", "b"), ("3", None)],
    )


@pytest.mark.parametrize(
    "content, problem",
    [(b"", "no_header"), (b"a,b\n\xe9", "undecodable"), (b"a,b\n,,", "too_wide")],
)
def test_malformed_file_raises_error(spark, tmp_path, content, problem):
    (tmp_path / "sound.csv").write_bytes(b"a,b\n1,2\n")
    (tmp_path / "damaged.csv").write_bytes(content)
    with pytest.raises(DamagedCsv) as exc_info:
        read_csv(spark, str(tmp_path), ["a", "b"])
    assert exc_info.value.problem == problem


def test_unterminated_quote_fails_at_record_size_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_blocks, "BLOCK_BYTES", 50)
    monkeypatch.setattr(csv_blocks, "_LONGEST_RECORD", 500)
    (tmp_path / "open.csv").write_bytes(MALFORMED_FILES["bad_quoting"][0])
    with pytest.raises(DamagedCsv, match="a quote stays open"):
        read_csv(spark, str(tmp_path), ["a", "b"])
