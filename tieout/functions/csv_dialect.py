"""Parse LF-terminated byte blocks using the library's CSV dialect.

Files are UTF-8. A CR or LF outside quotes ends a record, and empty lines are skipped. A field that
starts with a quote must be fully quoted, with inner quotes doubled; other quotes and all
backslashes are literal. Empty and missing fields are null; all other values are preserved exactly.
"""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ERROR_MESSAGES = {
    "undecodable": "not UTF-8",
    "bad_quoting": "wrongly quoted",
    "too_wide": "a record is wider than the header",
    "no_header": "no header",
    "unknown_column": "not a column of every side",
    "repeated_column": "a column is named twice",
}
_QUOTE, _COMMA, _CR, _LF = b'",\r\n'


class MalformedCsvError(Exception):
    """Raised for invalid CSV input, with an ``ERROR_MESSAGES`` key and the offending text as arguments."""


class ScanResult(NamedTuple):
    """Where fields end, where text follows a closing quote, and whether a quote stays open."""

    separators: np.ndarray
    misquoted: np.ndarray
    ends_inside: bool


def scan_delimiters(data: np.ndarray, starts_in_quotes: bool = False) -> ScanResult:
    """Find unquoted commas and line endings with a vectorized scan.

    An even-length run of quotes never changes the quote state. An odd-length run after a delimiter
    toggles it. Any other odd-length run closes a field or is literal, leaving the state unquoted.
    """
    is_delimiter = (data == _COMMA) | (data == _CR) | (data == _LF)
    quote_offsets = np.flatnonzero(data == _QUOTE)
    run_starts = quote_offsets[np.diff(quote_offsets, prepend=-2) > 1]
    run_ends = quote_offsets[np.diff(quote_offsets, append=len(data) + 1) > 1]
    is_odd_run = (run_ends - run_starts) % 2 == 0
    after_delimiter = is_delimiter[run_starts - 1]
    toggle_counts = np.cumsum(is_odd_run & after_delimiter) + starts_in_quotes
    toggle_counts -= np.maximum.accumulate(
        np.where(is_odd_run & ~after_delimiter, toggle_counts, 0)
    )
    in_quotes = np.concatenate([[starts_in_quotes], toggle_counts % 2 == 1])
    closes_field = ~in_quotes[1:] & (in_quotes[:-1] | after_delimiter)
    delimiter_offsets = np.flatnonzero(is_delimiter)
    unquoted_offsets = delimiter_offsets[
        ~in_quotes[np.searchsorted(run_starts, delimiter_offsets)]
    ]
    return ScanResult(
        unquoted_offsets,
        run_ends[closes_field & ~is_delimiter[run_ends + 1]],
        bool(in_quotes[-1]),
    )


def find_record_boundaries(block: bytes, starts_in_quotes: bool) -> dict:
    """Return a block's ``first`` and ``last`` record end offsets, if any, and its final quote state."""
    data = np.frombuffer(block, np.uint8)
    delimiter_offsets, _, ends_in_quotes = scan_delimiters(data, starts_in_quotes)
    content_start = len(block) - len(block.lstrip(b"\r\n"))
    boundaries = (
        delimiter_offsets[
            (data[delimiter_offsets] != _COMMA) & (delimiter_offsets > content_start)
        ]
        + 1
    )
    first, last = boundaries[[0, -1]].tolist() if len(boundaries) else (None, None)
    return {"first": first, "last": last, "ends_inside": ends_in_quotes}


def parse_header(text: bytes) -> list[str | None]:
    """Return the fields of the first record."""
    return _RecordIndex(text).header()


def parse(text: bytes, names: Sequence[str]) -> list[pa.Array]:
    """Parse columns ``names`` from a header and complete records, or raise :class:`MalformedCsvError`."""
    records = _RecordIndex(text)
    header = records.header()
    for name in names:
        if header.count(name) != 1:
            raise MalformedCsvError(
                "repeated_column" if name in header else "unknown_column", name
            )
    first_field_indices = records.firsts[1:]
    field_counts = records.widths[1:]
    if len(too_wide_indices := first_field_indices[field_counts > len(header)]):
        raise MalformedCsvError(
            "too_wide", _get_line_excerpt(text, records.starts[too_wide_indices[0]])
        )
    return [
        records.fields(first_field_indices + index, field_counts > index)
        for index in map(header.index, names)
    ]


class _RecordIndex:
    """Index of field byte offsets, with each record's first field index and field count."""

    def __init__(self, text: bytes):
        try:
            text.decode()
        except UnicodeDecodeError as error:
            raise MalformedCsvError(
                "undecodable", _get_line_excerpt(text, error.start)
            ) from None
        data = np.frombuffer(text, np.uint8)
        field_ends, misquoted, ends_in_quotes = scan_delimiters(data)
        if ends_in_quotes or len(misquoted):
            error_offset = (
                misquoted[0] if len(misquoted) else field_ends.max(initial=-1) + 1
            )
            raise MalformedCsvError(
                "bad_quoting", _get_line_excerpt(text, error_offset)
            )
        self.starts = np.concatenate([[0], field_ends + 1])[:-1]
        last_field_indices = np.flatnonzero(data[field_ends] != _COMMA)
        field_counts = np.diff(last_field_indices, prepend=-1)
        is_nonempty = (field_counts > 1) | (
            field_ends[last_field_indices] > self.starts[last_field_indices]
        )
        self.firsts = (last_field_indices - field_counts + 1)[is_nonempty]
        self.widths = field_counts[is_nonempty]

        self._quoted = data[self.starts] == _QUOTE
        value_bounds = np.column_stack(
            [self.starts + self._quoted, field_ends - self._quoted]
        )
        self._filled = value_bounds[:, 1] > value_bounds[:, 0]
        # Zero-copy view of the text in which field values alternate with the bytes between them.
        offsets = pa.py_buffer(np.append(value_bounds, len(text)).astype(np.int32))
        self._parts = pa.StringArray.from_buffers(
            value_bounds.size, offsets, pa.py_buffer(text)
        )

    def header(self) -> list[str | None]:
        if not len(self.firsts):
            raise MalformedCsvError("no_header", "")
        return self.fields(self.firsts[0] + np.arange(self.widths[0]), True).to_pylist()

    def fields(self, indices: np.ndarray, is_present: np.ndarray | bool) -> pa.Array:
        indices = np.where(is_present, indices, 0)
        values = self._parts.take(
            pa.array(2 * indices, mask=~(is_present & self._filled[indices]))
        )
        return pc.if_else(
            self._quoted[indices], pc.replace_substring(values, '""', '"'), values
        )


def _get_line_excerpt(text: bytes, offset: int) -> str:
    start = max(text.rfind(b"\n", 0, offset) + 1, offset - 60)
    return text[start : offset + 60].splitlines()[0].decode(errors="backslashreplace")
