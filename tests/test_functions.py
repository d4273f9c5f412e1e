"""Tests for scalar helper functions against pure-Python reference results."""

import csv
import re
import unicodedata
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform
from pyspark.sql.types import DataType

from tests.brute_force import greedy_matches, longest_common_subsequence
from tests.support import collect_rows, table
from tieout.functions import fields, records, text
from tieout.functions.nearest import match_closest


def apply_column_function(spark, function, inputs) -> list:
    df = table(spark, [[value] for value in inputs], "input string")
    return [result for (result,) in collect_rows(df.select(function(col("input"))))]


def test_plain_number_strips_redundant_zeros(spark):
    cases = {
        "007": "7",
        "7.0": "7",
        "100": "100",
        "10.500": "10.5",
        "-00.50": "-0.5",
        "0": "0",
    }
    cases |= {
        "-0.000": "0",
        "0.000000001": "0.000000001",
        "9" * 19: "9" * 19,
        None: None,
    }
    assert apply_column_function(spark, fields.plain_number, cases) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "kind, readable, unreadable",
    [
        (
            "int",
            {"007": 7, "7.0": 7, "-2147483648": -(2**31)},
            ["7.5", "2147483648", " 7", "7\n"],
        ),
        (
            "decimal(4,2)",
            {"10.5000": Decimal("10.5")},
            ["10.505", "100", "1e1", "NA", "+1", ""],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "0000-01-01", "2025-1-1"],
        ),
        ("string", {" NA ": " NA "}, [""]),
    ],
)
def test_fields_are_parsed_without_rounding_or_trimming(
    spark, kind, readable, unreadable
):
    def parse(field):
        return fields.parse_field(field, DataType.fromDDL(kind))

    expected = [*readable.values(), *[None] * len(unreadable)]
    assert apply_column_function(spark, parse, [*readable, *unreadable]) == expected


def test_split_fields_matches_csv_reader_or_returns_null_if_malformed(spark):
    lines = [
        "".join(line) for size in range(1, 7) for line in product('a,"', repeat=size)
    ]
    lines.append('"' + 'long ""line"", ' * 20_000 + '"' + ",x" * 20_000)
    valid_line_pattern = re.compile(r'(,("([^"]|"")*"|[^",]*))+')
    csv.field_size_limit(10**6)

    def split_reference(line: str) -> list | None:
        if not valid_line_pattern.fullmatch(f",{line}"):
            return None
        return [field or None for field in next(csv.reader([line]))]

    def split(line):
        return transform(records.split_fields(line), records.unquote)

    assert apply_column_function(spark, split, lines) == list(
        map(split_reference, lines)
    )


def test_normalizes_unicode_whitespace_and_case(spark):
    texts = [" Café \t\r\n AU  lait ", "Å", "ДОМ", "a b", "한", " \n", "", None]

    def normalize_reference(value: str | None) -> str | None:
        collapsed = re.sub(
            r"[ \t\r\n]+", " ", unicodedata.normalize("NFC", value or "")
        )
        return collapsed.strip(" ").lower() or None

    assert apply_column_function(spark, text.normalized, texts) == list(
        map(normalize_reference, texts)
    )


@given(
    st.lists(st.sampled_from("abc")),
    st.lists(st.sampled_from("abcd")),
    st.integers(1, 40),
)
def test_common_subsequence_is_exact_across_blocks(first, second, block):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(text, "_WORDS_PER_BLOCK", block)
        actual = text.common_subsequence_length(first, second)
    assert actual == longest_common_subsequence(first, second)


@given(st.lists(st.integers(0, 12)), st.lists(st.integers(0, 12)))
def test_match_closest_equals_brute_force_greedy_matching(old, new):
    expected = greedy_matches(dict(enumerate(old)), dict(enumerate(new)))
    assert sorted(match_closest(old, new)) == sorted(
        (old_idx, new_idx) for _, old_idx, new_idx in expected
    )
