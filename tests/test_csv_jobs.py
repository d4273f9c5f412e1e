"""Tests for the jobs that read and write CSV files."""

import csv
import random
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

import tieout
from tests.support import assert_rows_equal, collect_rows, settings, table
from tieout.jobs import ingest
from tieout.jobs.configured import run_comparisons
from tieout.jobs.file_pairs import compare_file_pairs
from tieout.plans.dataset import exports
from tieout.sources.csv_files import read_csv, write_csv_file
from tieout.sources.lines import read_lines
from tieout.sources.tables import read_table

# A worked example: two small exports and their expected ordered report.
KEYS, VALUES = ["c1", "c2", "c3"], ["c4", "c5"]
OLD = "c1,c2,c3,c4,c5\n1,A,X,10,20\n2,B,Y,15,25\n3,C,Z,20,30\n"
NEW_CSV = "c5,c4,extra,c3,c2,c1\n22,10,e,X,A,1\n25,17,e,Y,B,2\n40,30,e,W,D,4\n"
ORDERED_REPORT = """type,key,column_name,old_value,new_value
New,"4, D, W",c4,,30
New,"4, D, W",c5,,40
Missed,"3, C, Z",c4,20,
Missed,"3, C, Z",c5,30,
Changed,"1, A, X",c5,20,22
Changed,"2, B, Y",c4,15,17
"""
REPORT_LINE_COUNTS = {"cell": 6, "row_null": 6, "typed_cell": 6, "key_presence": 6}
REPORT_LINE_COUNTS |= {
    "all_cells": 8,
    "changed_rows": 8,
    "three_branch": 10,
    "inferred_cell": 6,
}


@pytest.fixture
def inputs(tmp_path) -> tuple[str, str]:
    (tmp_path / "old.csv").write_text(OLD)
    (tmp_path / "new.csv").write_text(NEW_CSV)
    return str(tmp_path / "old.csv"), str(tmp_path / "new.csv")


def read_records(path: Path) -> list[tuple]:
    """Read records from a CSV file or a directory of part files, skipping headers."""
    records = []
    for part_file in sorted(path.glob("part-*")) if path.is_dir() else [path]:
        with part_file.open(newline="", encoding="utf-8") as stream:
            records += map(tuple, list(csv.reader(stream))[1:])
    return records


def to_csv_records(report) -> list[tuple]:
    return [
        tuple(field or "" for field in row)
        for row in collect_rows(report.drop("position"))
    ]


def test_ordered_report_matches_expected_csv(spark, inputs, tmp_path, any_slicing):
    tieout.compare_csv(
        spark, *inputs, KEYS, VALUES, str(tmp_path / "report.csv"), "row_null"
    )
    assert (tmp_path / "report.csv").read_text() == ORDERED_REPORT
    assert {path.name for path in tmp_path.iterdir()} == {
        "old.csv",
        "new.csv",
        "report.csv",
    }


@pytest.mark.parametrize("style", tieout.STYLES)
def test_rerun_overwrites_report(spark, inputs, tmp_path, capsys, style):
    output = tmp_path / "out" / "report"
    options = tieout.STYLES[style]
    tieout.compare_csv(spark, *reversed(inputs), KEYS, VALUES, str(output), style)
    if not options.single_file:
        # Simulate partial output from an interrupted run.
        (output / "_temporary").mkdir()
        (output / "part-99999.csv").write_text("type,key\nhalf a li")
    report = tieout.compare_csv(spark, *inputs, KEYS, VALUES, str(output), style)
    assert output.is_file() == options.single_file
    assert len(read_records(output)) == REPORT_LINE_COUNTS[style]
    assert_rows_equal(read_records(output), to_csv_records(report))
    assert ("4, D, W" in capsys.readouterr().out) == options.preview


@pytest.mark.parametrize("style", ["cell", "row_null"])
def test_empty_report_includes_header(spark, inputs, tmp_path, style):
    old, _ = inputs
    tieout.compare_csv(
        spark, old, old, KEYS, VALUES, str(tmp_path / "report.csv"), style
    )
    assert (
        tmp_path / "report.csv"
    ).read_text() == "type,key,column_name,old_value,new_value\n"


def test_rejects_output_path_that_would_overwrite_other_data(spark, inputs, tmp_path):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "keep.txt").write_text("keep")
    for output, style in product(
        [inputs[0], tmp_path, tmp_path / "notes"], ["cell", "all_cells"]
    ):
        with pytest.raises(ValueError):
            tieout.compare_csv(spark, *inputs, KEYS, VALUES, str(output), style)
    assert (tmp_path / "notes" / "keep.txt").read_text() == "keep"
    assert Path(inputs[0]).read_text() == OLD


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        " a ",
        "a\rb",
        "a\r\nb",
        "\n",
        '"',
        'a"b',
        "a\\",
        '\\",',
        "#x",
        "é📎",
        "NA",
        None,
    ]
    rows = list(product(texts, repeat=2))
    source_df = table(spark, rows, "a string, b string").toDF('say "a", b', "c.d")
    assert_rows_equal(write_csv_file(source_df, str(tmp_path / "texts.csv")), rows)
    loaded_df = read_csv(spark, str(tmp_path / "texts.csv"))
    assert (loaded_df.columns, collect_rows(loaded_df)) == (source_df.columns, rows)
    assert read_records(tmp_path / "texts.csv") == to_csv_records(source_df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_control_characters_are_read_unchanged(spark, tmp_path, line_end):
    # Generate random fields from characters that CSV parsers treat specially.
    rng, alphabet = random.Random(0), 'a",\\\n\r \t\0#\ufeff\uffff\x1a\x85'
    records = [
        tuple("".join(rng.choices(alphabet, k=3)) for _ in "xyz") for _ in range(5000)
    ]
    with (tmp_path / "odd.csv").open("w", newline="", encoding="utf-8") as stream:
        writer = csv.writer(stream, lineterminator=line_end, quoting=csv.QUOTE_ALL)
        writer.writerows(["xyz", *records])
    assert_rows_equal(read_csv(spark, str(tmp_path / "odd.csv")), records)


def test_non_numeric_value_on_either_side_keeps_column_as_string(
    spark, tmp_path, any_slicing
):
    header = "doc.id,net sum,code\n"
    (tmp_path / "old.csv").write_text(header + "01,1.50,7\n" * 4 + "2,0,8\n")
    (tmp_path / "new.csv").write_text(header + "1,1.5,07\n1.0,2,7\n2,-0,8x\n")
    old, new, output = (
        str(tmp_path / name) for name in ("old.csv", "new.csv", "report")
    )
    columns = ["doc.id"], ["net sum", "code"]
    report = tieout.compare_csv(spark, old, new, *columns, output, "typed_cell").drop(
        "type"
    )
    duplicate_key_diffs = [("1", "code", "7", "07"), ("1", "net sum", "1.5", "2")] * 4
    assert_rows_equal(report, [*duplicate_key_diffs, ("2", "code", "8", "8x")])


def test_record_terminator_does_not_affect_comparison(spark, tmp_path):
    (tmp_path / "old.csv").write_bytes(b'id,v\n1,"a\r\nb"\n2,"a\nb"\n3,c\n')
    (tmp_path / "new.csv").write_bytes(b'id,"v"\r\n1,"a\r\nb"\r\n2,"a\r\nb"\r\n3,c\r\n')
    old, new, output = (
        str(tmp_path / name) for name in ("old.csv", "new.csv", "report.csv")
    )
    report = tieout.compare_csv(spark, old, new, ["id"], ["v"], output)
    assert_rows_equal(report, [("Changed", "2", "v", "a\nb", "a\r\nb")])


def test_each_valid_spec_writes_one_complete_report(spark, awkward_folder, tmp_path):
    specs_df = read_table(spark, str(awkward_folder), "compare_specs")
    for _ in range(2):
        summary_df = run_comparisons(
            specs_df, *exports(spark, str(awkward_folder)), str(tmp_path)
        )
    valid_rows = summary_df.filter("problem IS NULL").collect()
    expected = {f"spec_id={row.spec_id}": sum(row[2:]) for row in valid_rows}
    assert {
        path.name: len(read_records(path)) for path in tmp_path.iterdir()
    } == expected


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {"a+b 100%.csv": [f"line {i}" * (i % 3) for i in range(400)], "b": ["x"]}
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines) + "\r\n", newline="")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines_df = read_lines(spark, {"old": str(tmp_path)})
    expected = [
        ("old", name, *line) for name in files for line in enumerate(files[name], 1)
    ]
    assert_rows_equal(lines_df, expected)


def test_delivered_files_are_loaded_quarantined_and_compared(spark, tmp_path):
    # Synthetic files with deliberately malformed lines.
    files = {"old/a.csv": 'id,v\n1,x\n\n2\n3,"y\nid,v\n', "old/b.csv": "id\n9\n"}
    files["new/a.csv"] = "v,id\nz,1\n"
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(content)
    lines_df = read_lines(
        spark, {side: str(tmp_path / side) for side in ("old", "new")}
    )
    output = tmp_path / "out"

    for _ in range(2):
        ingest.compare_deliveries(lines_df, ["id"], ["v"], str(output))
    records_df, quarantine_df = (
        spark.read.parquet(str(output / "lines" / f"table={name}"))
        for name in ("records", "quarantine")
    )

    assert read_records(output / "report") == [("Changed", "1", "v", "x", "z")]
    assert_rows_equal(
        records_df.select("side", "file_name", "line_number", "id", "v"),
        [("old", "a.csv", 2, "1", "x"), ("new", "a.csv", 2, "1", "z")],
    )
    assert_rows_equal(
        quarantine_df.select("file_name", "line_number", "line_text", "outcome"),
        [
            ("a.csv", 4, "2", "wrong_width"),
            ("a.csv", 5, '3,"y', "bad_quoting"),
            ("a.csv", 6, "id,v", "repeated_header"),
            ("b.csv", 1, "id", "bad_header"),
            ("b.csv", 2, "9", "bad_header"),
        ],
    )


def test_typed_load_quarantines_unparseable_rows(spark, tmp_path):
    raw_df = table(
        spark, [("01", "7.0"), ("2", "NA"), ("3", "")], "id string, n string"
    )
    for _ in range(2):
        ingest.load_typed({"old": raw_df}, "id int, n int", str(tmp_path))
    typed_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / "side=old" / f"table={name}"))
        for name in ("typed", "quarantine")
    )
    assert_rows_equal(typed_df.select("id", "n"), [(1, 7), (3, None)])
    assert_rows_equal(quarantine_df.select("raw.*", "bad_columns"), [("2", "NA", "n")])
    with pytest.raises(tieout.InvalidComparison):
        ingest.load_typed(
            {"old": raw_df, "new": raw_df.drop("n")}, "id int, n int", str(tmp_path)
        )


def test_stale_report_is_removed_when_spec_becomes_invalid(spark, tmp_path):
    sides = [table(spark, [("1", value)], "id string, v string") for value in "ab"]
    schema = "spec_id bigint, key_columns array<string>, value_columns array<string>"
    for keys in (["id"], ["gone"]):
        run_comparisons(table(spark, [(1, keys, ["v"])], schema), *sides, str(tmp_path))
        assert (tmp_path / "spec_id=1").exists() == (keys == ["id"])


def test_single_file_output_preserves_order_across_partitions(spark, tmp_path):
    df = spark.range(0, 3000, 1, 13).selectExpr(
        "'\ufeff' || id AS `two\nlines`", "'a\nb' AS v"
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        numbered_df = write_csv_file(
            df, str(tmp_path / "new" / "report.csv"), "position"
        )
    assert read_records(tmp_path / "new" / "report.csv") == collect_rows(df)
    assert_rows_equal(
        numbered_df,
        [(position, *row) for position, row in enumerate(collect_rows(df), 1)],
    )


def test_file_pairs_are_compared_unless_malformed_or_missing(spark, tmp_path):
    # Synthetic files, some deliberately malformed.
    files = {
        "a b+%.csv": b"id,v\n1,x\n,y\n",
        "b.csv": b'v,id\r\n"x\r\n",1',
        "empty.csv": b"",
    }
    files |= {"wide.csv": b"id,v\n1,x,y\n", "unlisted.csv": b'"'}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    a, b, empty, wide, _ = (str(tmp_path / name) for name in files)
    pairs = [
        (1, a, b),
        (2, a, a),
        (3, wide, empty),
        (4, None, b),
        (5, a, f"{tmp_path}/no/f.csv"),
    ]
    pairs = table(spark, pairs, "pair_id bigint, old_path string, new_path string")
    report = compare_file_pairs(pairs, ["id"], ["v"], str(tmp_path / "out"))
    expected_diffs = [
        (1, "Changed", "1", "v", "x", "x\r\n"),
        (1, "Missed", "", "v", "y", None),
    ]
    expected_diffs += [
        (2, "Missed", "", "v", "y", None),
        (2, "New", "", "v", None, "y"),
    ]
    assert_rows_equal(
        report,
        expected_diffs + [(pair_id, "Refused", *[None] * 4) for pair_id in (3, 4, 5)],
    )
    rejections = read_records(tmp_path / "out" / "refusals")
    reasons = sorted(
        f"{pair_id} {side} {reason}" for pair_id, side, _, reason, _ in rejections
    )
    assert reasons == [
        "3 new no_header",
        "3 old too_wide",
        "4 old absent",
        "5 new absent",
    ]
    assert compare_file_pairs(
        pairs.limit(0), ["id"], ["v"], str(tmp_path / "out")
    ).isEmpty()


@pytest.mark.parametrize("strangers", [0, 1, 3])
def test_pairs_are_not_collected_and_unlisted_files_are_skipped(
    spark, inputs, tmp_path, strangers
):
    for i in range(strangers):
        # A deliberately corrupt archive, so any attempt to read it fails.
        (tmp_path / f"other {i}+%.csv.gz").write_bytes(b"not an archive")
    path_columns = {"old_path": lit(inputs[0]), "new_path": lit(inputs[1])}
    pairs = spark.range(50).toDF("pair_id").withColumns(path_columns)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            type(pairs), "toLocalIterator", lambda _: pytest.fail("pairs were fetched")
        )
        report = compare_file_pairs(pairs, KEYS, VALUES, str(tmp_path / "out"))
    assert_rows_equal(
        report.groupBy("pair_id").count(), [(pair_id, 6) for pair_id in range(50)]
    )
