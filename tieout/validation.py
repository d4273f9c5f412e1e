"""Validation of a comparison's column lists before any data is read."""

from collections import Counter
from collections.abc import Collection, Sequence


class InvalidComparison(ValueError):
    """Raised when the key or value columns are invalid. ``problem`` is a short error code."""

    def __init__(self, problem: str, message: str):
        super().__init__(message)
        self.problem = problem


def check_columns(
    keys: Sequence[str] | None,
    values: Sequence[str] | None,
    *input_cols: Collection[str],
) -> None:
    """Validate that both column lists are non-empty and together pass :func:`check_names`."""
    if isinstance(keys, str) or isinstance(values, str):
        raise TypeError("key and value columns are lists of names, not single strings")
    if not keys:
        raise InvalidComparison("no_keys", "at least one key column is needed")
    if not values:
        raise InvalidComparison("no_values", "at least one value column is needed")
    check_names([*keys, *values], *input_cols)


def check_names(names: Sequence[str], *input_cols: Collection[str]) -> None:
    """Validate that column names are unique and present in every input (case-sensitive)."""
    missing = [name for name in names if any(name not in cols for cols in input_cols)]
    if missing:
        raise InvalidComparison(
            "unknown_column", f"not a column of every side: {missing}"
        )
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise InvalidComparison(
            "repeated_column", f"listed more than once: {duplicates}"
        )
