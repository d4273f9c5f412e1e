"""Comparing records that hold structs, lists and maps, leaf by leaf."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    flatten,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    nullif,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NullType,
    StringType,
    StructType,
)

from tieout.functions.cells import Cell
from tieout.functions.columns import columns
from tieout.functions.values import coerce_for_comparison, contains_map
from tieout.operators.pairing import NEW_ROW, OLD_ROW, pair_rows

_FIELDS = ("path", "old_value", "new_value", "type")
_LEAVES_SCHEMA = f"array<struct<{', '.join(f'{name}: string' for name in _FIELDS)}>>"


class _Node(NamedTuple):
    """A value within one side's record. A side that lacks it has a null of the null type."""

    value: Column
    kind: DataType

    def field(self, name: str) -> "_Node":
        if name in getattr(self.kind, "names", ()):
            return _Node(self.value[name], self.kind[name].dataType)
        return _Node(lit(None), NullType())

    def like(self, other: "_Node") -> "_Node":
        is_lacking = isinstance(self.kind, NullType)
        return _Node(lit(None).cast(other.kind), other.kind) if is_lacking else self


def nested_diff(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    element_keys: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """The differing leaves of rows with equal ``keys``: ``path, old_value, new_value, type``.

    Leaves are found from the schemas, and whatever a side lacks has null leaves. Elements of a list
    pair by position, as in ``versions[0]``, unless ``element_keys`` names fields for the list's
    dotted name, as in ``lines[line_no=3]``; elements with the same such key pair in order, the
    second as ``[line_no=3][1]``. Entries of a map pair by key. Rows pair as in any other diff, in
    one join, and equal parts of a record are not descended into.
    """

    def records(side: DataFrame) -> DataFrame:
        content = struct(*columns(name for name in side.columns if name not in keys))
        return side.select(*columns(keys), content.alias("_record"))

    def differing_leaves(pairs: DataFrame) -> DataFrame:
        roots = (
            _Node(col(row), pairs.schema[row].dataType) for row in (OLD_ROW, NEW_ROW)
        )
        before, after = (root.field("_record") for root in roots)
        leaves = _NestedDiffBuilder(element_keys or {}).compare(
            before, after, lit(""), ""
        )
        return pairs.withColumn("_leaf", explode(leaves))

    lines = pair_rows(
        records(old), records(new), keys, ["_record"], sift=differing_leaves
    )
    return lines.select(*columns(keys), "_leaf.*")


class _NestedDiffBuilder(NamedTuple):
    """Builds the expression for an array of the differing leaves below two nodes."""

    element_keys: Mapping[str, Sequence[str]]

    def compare(self, old: _Node, new: _Node, path: Column, name: str) -> Column:
        old, new = old.like(new), new.like(old)
        ways = {StructType: self._structs, ArrayType: self._lists, MapType: self._maps}
        if type(old.kind) is not type(new.kind) or type(old.kind) not in ways:
            return _leaf(old, new, path)
        leaves = ways[type(old.kind)](old, new, path, name)
        if old.kind.simpleString() != new.kind.simpleString() or contains_map(old.kind):
            return leaves
        return when(old.value.eqNullSafe(new.value), _empty_leaf_array()).otherwise(
            leaves
        )

    def _structs(self, old: _Node, new: _Node, path: Column, name: str) -> Column:
        def below(field: str) -> Column:
            step = f".{field}" if name else field
            deeper = concat(path, lit(step))
            return self.compare(old.field(field), new.field(field), deeper, name + step)

        fields = dict.fromkeys([*old.kind.names, *new.kind.names])
        compared = [
            field for field in fields if field not in self.element_keys.get(name, ())
        ]
        return concat(_empty_leaf_array(), *map(below, compared))

    def _lists(self, old: _Node, new: _Node, path: Column, name: str) -> Column:
        fields = self.element_keys.get(name)

        def labelled(node: _Node) -> _Node:
            elements, kind = node.value, node.kind.elementType
            if fields and isinstance(kind, StructType):
                labels = _number_duplicate_labels(
                    transform(elements, _key_label(fields))
                )
            else:
                labels = transform(elements, lambda _, place: place.cast("string"))
            return _Node(map_from_arrays(labels, elements), MapType(StringType(), kind))

        return self._maps(labelled(old), labelled(new), path, name)

    def _maps(self, old: _Node, new: _Node, path: Column, name: str) -> Column:
        def by_text(node: _Node) -> Column:
            kind = MapType(StringType(), node.kind.valueType)
            return coalesce(node.value.cast(kind), create_map().cast(kind))

        def entry(label: Column, before: Column, after: Column) -> Column:
            sides = _Node(before, old.kind.valueType), _Node(after, new.kind.valueType)
            return self.compare(*sides, concat(path, lit("["), label, lit("]")), name)

        return flatten(map_values(map_zip_with(by_text(old), by_text(new), entry)))


def _key_label(fields: Sequence[str]) -> Callable[[Column], Column]:
    def part(element: Column, field: str) -> Column:
        stated = concat(lit(f"{field}="), element[field].cast("string"))
        return coalesce(stated, lit(f"{field} is null"))

    return lambda element: concat_ws(",", *[part(element, field) for field in fields])


def _number_duplicate_labels(labels: Column) -> Column:
    def numbered(bound: Column) -> Column:
        def number(label: Column, place: Column) -> Column:
            earlier = size(
                F.filter(F.slice(bound, 1, place), lambda other: other == label)
            )
            return concat_ws("][", label, nullif(earlier, lit(0)))

        are_unique = size(array_distinct(bound)) == size(bound)
        return when(are_unique, bound).otherwise(transform(bound, number))

    # As the argument of a function, the labels are worked out only once.
    return transform(array(labels), numbered)[0]


def _leaf(old: _Node, new: _Node, path: Column) -> Column:
    before = coerce_for_comparison(*old, new.kind)
    after = coerce_for_comparison(*new, old.kind)
    cell = Cell("", before, after, old.value.cast("string"), new.value.cast("string"))
    parts = zip(_FIELDS, (path, cell.old_shown, cell.new_shown, cell.kind), strict=True)
    leaf = struct(*[part.alias(name) for name, part in parts])
    return when(cell.differs, array(leaf)).otherwise(_empty_leaf_array())


def _empty_leaf_array() -> Column:
    return array().cast(_LEAVES_SCHEMA)
