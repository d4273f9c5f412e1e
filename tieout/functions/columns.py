"""Building blocks for expressions over caller-named columns."""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, nullif, when

KEY_SEPARATOR = ", "


def quoted(name: str) -> str:
    """A column's name as SQL spells it."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """The column with exactly this name, even if it holds dots, spaces or back quotes."""
    return col(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    """The columns with exactly these names."""
    return [column(name) for name in names]


def _tree_reduce(
    combine: Callable[[Column, Column], Column], terms: Sequence[Column]
) -> Column:
    """Combine terms as a balanced tree, so that hundreds of them do not exhaust the JVM stack."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return combine(
        _tree_reduce(combine, terms[:middle]), _tree_reduce(combine, terms[middle:])
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """AND of the conditions; true if there are none."""
    return _tree_reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """OR of the conditions; false if there are none."""
    return _tree_reduce(operator.or_, list(conditions) or [lit(False)])


def sum_of(terms: Iterable[Column]) -> Column:
    """Sum of the terms within one row; 0 if there are none."""
    return _tree_reduce(operator.add, list(terms) or [lit(0)])


def total(amount: Column | str) -> Column:
    """Aggregate sum that is 0 rather than null when there is nothing to add."""
    return coalesce(F.sum(amount), lit(0))


def all_not_null(names: Iterable[str]) -> Column:
    """True where every named column has a value."""
    return all_of(field.isNotNull() for field in columns(names))


def key_text(keys: Iterable[str]) -> Column:
    """A key as reports print it: its non-null fields joined by a comma and a space."""
    return concat_ws(KEY_SEPARATOR, *[field.cast("string") for field in columns(keys)])


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """The comma-separated names whose condition holds, in the given order; null if none does."""
    names = concat_ws(",", *[when(holds, name) for name, holds in conditions.items()])
    return nullif(names, lit(""))
