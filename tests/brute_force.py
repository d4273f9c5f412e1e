"""Brute-force reference implementations for results that cannot be expressed in SQL."""

import re
from datetime import UTC, datetime
from decimal import Context, Decimal

from collections.abc import Mapping, Sequence
from itertools import product


def longest_common_subsequence(first: Sequence, second: Sequence) -> int:
    row = [0] * (len(second) + 1)
    for a in first:
        prev_row, row = row, [0]
        for index, b in enumerate(second):
            row.append(
                prev_row[index] + 1 if a == b else max(prev_row[index + 1], row[-1])
            )
    return row[-1]


def greedy_matches(old: Mapping, new: Mapping) -> list[tuple]:
    """Greedily match keys by closest amount; return ``(difference, old key, new key)`` tuples."""
    unmatched_old = set(old)
    unmatched_new = set(new)
    matches = []
    for diff, old_key, new_key in sorted(
        (abs(old[a] - new[b]), a, b) for a, b in product(old, new)
    ):
        if old_key in unmatched_old and new_key in unmatched_new:
            unmatched_old.remove(old_key)
            unmatched_new.remove(new_key)
            matches.append((diff, old_key, new_key))
    return matches


def _normalize_number(field: str) -> str | None:
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", field):
        return None
    value = (Decimal(field) or Decimal(0)).normalize(Context(prec=200))
    return (
        f"{value:f}"
        if value.adjusted() < 20 and value.as_tuple().exponent >= -18
        else None
    )


def _normalize_boolean(field: str) -> str | None:
    return field.lower() if field.lower() in ("true", "false") else None


def _normalize_timestamp(field: str) -> str | None:
    if not re.fullmatch(r"....-..-..([T ]..:..:..(\.\d{1,6})?(Z|[+-]..:..)?)?", field):
        return None
    try:
        timestamp = datetime.fromisoformat(field)
    except ValueError:
        return None
    timestamp = timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp
    return timestamp.replace(tzinfo=None).isoformat(" ", "microseconds")


# Each returns the canonical string for a field of its type, or None for any other field.
NORMALIZERS = (_normalize_number, _normalize_boolean, _normalize_timestamp)
