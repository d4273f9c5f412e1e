"""Subset-sum matching to detect split and merged amounts within a document."""

import sys
from bisect import insort
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import accumulate, product

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNDECIDED = "undecided"
Match = tuple[str, int | None, tuple[int, ...] | None]


class _StepLimitExceeded(Exception):
    pass


def sum_matches(old_amounts: Column, new_amounts: Column, max_steps: int) -> Column:
    """Apply :func:`match_sums` to two array columns.

    Return an array of structs with ``kind``, ``whole`` and ``parts`` fields.
    """

    @arrow_udf("array<struct<kind: string, whole: int, parts: array<int>>>")
    def match_udf(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        matches = [
            list(match_sums(*pair, max_steps))
            for pair in zip(old_batch.tolist(), new_batch.tolist())
        ]
        fields = {
            "kind": pa.string(),
            "whole": pa.int32(),
            "parts": pa.list_(pa.int32()),
        }
        return pa.array(matches, pa.list_(pa.struct(fields)))

    return match_udf(old_amounts, new_amounts)


def match_sums(old: Sequence, new: Sequence, max_steps: int) -> Iterator[Match]:
    """Yield splits of old amounts and merges into new amounts by index, using each index at most once.

    Matches are prioritized by fewest parts, then splits before merges, then lowest target index,
    then lowest part indices. The problem is NP-hard, so a search that exceeds ``max_steps`` stops
    and yields a final ``UNDECIDED`` entry for the remaining amounts.
    """
    unmatched = (dict(enumerate(old)), dict(enumerate(new)))
    step_budget = iter(range(max_steps))
    try:
        for size, side in product(range(2, max(len(old), len(new)) + 1), (0, 1)):
            targets, parts = unmatched[side], unmatched[1 - side]
            search = None
            for target_index, amount in list(targets.items()):
                search = search or _build_subset_search(parts, step_budget)
                if part_indices := search(0, size, amount):
                    yield ("split", "merge")[side], target_index, part_indices
                    search = None
                    del targets[target_index]
                    for part_index in part_indices:
                        del parts[part_index]
    except _StepLimitExceeded:
        yield UNDECIDED, None, None


def _build_subset_search(parts: dict, step_budget: Iterator[int]):
    """Build a memoized search for the first subset of ``size`` parts from ``start`` that sums to ``target``."""
    indices = list(parts)
    amounts = list(parts.values())
    sorted_suffix, min_sums_by_start = [], [[0]]
    for amount in reversed(amounts):
        insort(sorted_suffix, amount)
        min_sums_by_start.insert(0, [0, *accumulate(sorted_suffix)])

    @cache
    def find_first_subset(start: int, size: int, target) -> tuple[int, ...] | None:
        min_sums = min_sums_by_start[start]
        if (
            size >= len(min_sums)
            or not min_sums[size] <= target <= min_sums[-1] - min_sums[-1 - size]
        ):
            return None
        if not size:
            return ()
        for position in range(start, len(amounts) - size + 1):
            if next(step_budget, None) is None:
                raise _StepLimitExceeded
            if (
                remaining_indices := find_first_subset(
                    position + 1, size - 1, target - amounts[position]
                )
            ) is not None:
                return indices[position], *remaining_indices
        return None

    return find_first_subset
