"""Greedy one-to-one nearest-neighbor matching of two bounded lists of amounts."""

import heapq
import sys
from collections import defaultdict, deque
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def closest_matches(old_amounts: Column, new_amounts: Column) -> Column:
    """Apply :func:`match_closest` to two array columns, returning an array of ``[old index, new index]``."""

    @arrow_udf("array<array<int>>")
    def match_udf(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        matches = map(match_closest, old_batch.to_pylist(), new_batch.to_pylist())
        return pa.array(matches, pa.list_(pa.list_(pa.int32())))

    return match_udf(old_amounts, new_amounts)


def match_closest(old: Sequence, new: Sequence) -> list[tuple[int, int]]:
    """Return one-to-one index pairs, chosen by absolute difference, then old index, then new index.

    Once equal amounts are matched, the best remaining pair is always adjacent in sorted order,
    so only adjacent amounts are considered.
    """
    unmatched = defaultdict(lambda: (deque(), deque()))
    for side, amounts in enumerate((old, new)):
        for index, amount in enumerate(amounts):
            unmatched[amount][side].append(index)
    matches = []
    for old_indices, new_indices in unmatched.values():
        while old_indices and new_indices:
            matches.append((old_indices.popleft(), new_indices.popleft()))

    sorted_amounts = [
        None,
        *sorted(amount for amount, queues in unmatched.items() if any(queues)),
        None,
    ]
    successor = dict(zip(sorted_amounts, sorted_amounts[1:]))
    predecessor = dict(zip(sorted_amounts[1:], sorted_amounts))
    candidates = []

    def push_candidates(low, high) -> None:
        if low is None or high is None:
            return
        for old_amount, new_amount in ((low, high), (high, low)):
            old_indices = unmatched[old_amount][0]
            new_indices = unmatched[new_amount][1]
            if old_indices and new_indices:
                heapq.heappush(candidates, (high - low, old_indices[0], new_indices[0]))

    for low, high in successor.items():
        push_candidates(low, high)
    while candidates:
        _, old_index, new_index = heapq.heappop(candidates)
        old_indices, new_indices = (
            unmatched[old[old_index]][0],
            unmatched[new[new_index]][1],
        )
        if not (
            old_indices
            and new_indices
            and old_indices[0] == old_index
            and new_indices[0] == new_index
        ):
            continue
        matches.append((old_indices.popleft(), new_indices.popleft()))
        for amount, remaining_indices in (
            (old[old_index], old_indices),
            (new[new_index], new_indices),
        ):
            low, high = predecessor[amount], successor[amount]
            if remaining_indices:
                push_candidates(low, amount)
                push_candidates(amount, high)
            else:
                successor[low], predecessor[high] = high, low
                push_candidates(low, high)
    return matches
