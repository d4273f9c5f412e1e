"""Exchange clustering of words into classes (Kneser and Ney, 1993; Martin et al., 1998).

Words are represented as *units*, numbered by descending frequency; unit 0 is the end token. Bigram
counts stay in Spark, partitioned by unit into *stripes*. In each pass, tasks aggregate them by the
neighbour's class. The leading units dominate the classes, so they are reassigned sequentially,
using aggregates whose size is independent of the corpus. All other units are then reassigned by
the same criterion within their stripes.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from tieout.llm import batches

_FEWEST_STRIPES = 64
_TOKENS_PER_STRIPE = 1 << 20
_STRIPE_SCHEMA = "stripe int, size long, packed binary"
_LEADING_UNITS = 8040
_MOVES_AT_ONCE = 128
_PAIRS_AT_ONCE = 1 << 21
_TOKENS_PER_MERGE = 1 << 31


def count_neighbours(
    texts: DataFrame,
    encode: Callable[[pa.Array], np.ndarray],
    n_units: int,
    n_tokens: int,
) -> DataFrame:
    """Count how often units precede and follow each other in the ``n_tokens`` tokens of ``texts``.

    Units are assigned to stripes round-robin, and counts are pre-aggregated before the shuffle, so
    frequent words do not skew any stripe. A large corpus is merged in two stages.
    """
    n_stripes = max(_FEWEST_STRIPES, n_tokens // _TOKENS_PER_STRIPE)

    def build_stripes(sequence: np.ndarray) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.unique(
            np.roll(sequence, 1) * n_units + sequence, return_counts=True
        )
        left, right = np.divmod(pairs, n_units)
        unit = np.concatenate([left, right])
        neighbour = np.concatenate([right, left + n_units])
        stripe = unit % n_stripes
        cells = unit * 2 * n_units + neighbour
        order = np.argsort(stripe * n_units + unit, kind="stable")
        for idx in np.split(order, batches.find_run_starts(stripe[order])[1:]):
            yield _serialize_stripe(
                int(stripe[idx[0]]), cells[idx], counts[idx % len(counts)]
            )

    def count_partition(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in stream:
            for text_slice in batches.slices(batch["text"]):
                buffered.append(encode(text_slice))
                if sum(map(len, buffered)) >= _PAIRS_AT_ONCE:
                    yield from build_stripes(np.concatenate(buffered))
                    buffered = []
        if sum(map(len, buffered)):
            yield from build_stripes(np.concatenate(buffered))

    def merge_counts(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, free_space = [], _PAIRS_AT_ONCE
        for stripe, cells, counts in _deserialize_stripes(stream):
            buffered.append((cells, counts))
            if (free_space := free_space - len(cells)) < 0:
                buffered = [_sum_counts_by_cell(buffered)]
                free_space = _PAIRS_AT_ONCE
        yield _serialize_stripe(stripe, *_sum_counts_by_cell(buffered))

    counts = texts.mapInArrow(count_partition, _STRIPE_SCHEMA)
    if (n_salts := -(-n_tokens // _TOKENS_PER_MERGE)) > 1:
        salted = counts.withColumn("share", pmod(xxhash64("packed"), n_salts))
        counts = salted.groupBy("stripe", "share").applyInArrow(
            merge_counts, _STRIPE_SCHEMA
        )
    return counts.groupBy("stripe").applyInArrow(merge_counts, _STRIPE_SCHEMA)


def cluster_units(
    neighbours: DataFrame, n_units: int, classes: int, passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit's class label and the exact class bigram counts for that assignment.

    Class 0 is reserved for the end token. Initially the most frequent units get one class each and
    the rest share the last class. Stops early once the corpus likelihood no longer improves.
    """
    labels = np.minimum(np.arange(n_units), classes - 1)
    best = None
    for remaining_passes in range(passes, -1, -1):
        contexts, table = _aggregate_class_contexts(neighbours, labels, classes)
        bigrams = table[:, :classes]
        if best is not None and log_likelihood(bigrams) <= log_likelihood(best[1]):
            break
        best = labels, bigrams
        if remaining_passes:
            leading_labels, table = run_exchange_pass(
                contexts, labels[: len(contexts)], table
            )
            labels = _exchange_in_stripes(
                neighbours, labels, table, len(leading_labels)
            )
            labels[: len(leading_labels)] = leading_labels
    return best


def log_likelihood(bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log likelihood."""
    return _entropy_terms(bigrams).sum() - 2 * _entropy_terms(bigrams.sum(axis=1)).sum()


def run_exchange_pass(
    contexts: np.ndarray, labels: np.ndarray, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reassign each unit sequentially to the class with the largest likelihood gain.

    ``table`` holds the summed context counts of each class. Returns the updated labels and table.
    """
    labels, table = labels.copy(), table.copy()
    terms = _entropy_terms(table)
    sizes = table.sum(axis=1) / 2

    def update_class(label: int, delta: np.ndarray) -> None:
        table[label] += delta
        terms[label], sizes[label] = (
            _entropy_terms(table[label]),
            table[label].sum() / 2,
        )

    for unit in np.flatnonzero(contexts[1:].any(axis=1)) + 1:
        context = contexts[unit]
        cols = np.flatnonzero(context)
        update_class(labels[unit], -context)
        gain = (_entropy_terms(table[:, cols] + context[cols]) - terms[:, cols]).sum(
            axis=1
        )
        gain -= 2 * (_entropy_terms(sizes + context.sum() / 2) - _entropy_terms(sizes))
        labels[unit] = 1 + gain[1:].argmax()
        update_class(labels[unit], context)
    return labels, table


def _exchange_in_stripes(
    neighbours: DataFrame, labels: np.ndarray, table: np.ndarray, first: int
) -> np.ndarray:
    """Return a copy of ``labels`` with each unit from ``first`` onwards in its best class."""

    def reassign_units(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for units, contexts in _iter_unit_contexts(stream, labels, len(table)):
            targets = labels[units]
            for start in range(
                np.searchsorted(units, first), len(units), _MOVES_AT_ONCE
            ):
                chunk = slice(start, start + _MOVES_AT_ONCE)
                targets[chunk] = _find_best_classes(
                    contexts[chunk], targets[chunk], table
                )
            yield pa.record_batch({"unit": units, "to": targets}).filter(
                targets != labels[units]
            )

    new_labels = labels.copy()
    if first < len(labels):
        units, targets = (
            neighbours.mapInArrow(reassign_units, "unit long, to long")
            .toArrow()
            .columns
        )
        new_labels[units.to_numpy()] = targets.to_numpy()
    return new_labels


def _find_best_classes(
    contexts: np.ndarray, labels: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """Return the class :func:`run_exchange_pass` would pick for each unit if no other moved."""

    def compute_gains(
        totals: np.ndarray, delta: np.ndarray, old_labels: np.ndarray
    ) -> np.ndarray:
        totals[np.arange(len(old_labels)), old_labels] -= delta
        return _entropy_terms(totals + delta[:, None]) - _entropy_terms(totals)

    rows, cols = np.nonzero(contexts)
    gain = compute_gains(table.T[cols], contexts[rows, cols], labels[rows])
    gain = np.add.reduceat(gain, batches.find_run_starts(rows))
    sizes = np.tile(table.sum(axis=1) / 2, (len(contexts), 1))
    gain -= 2 * compute_gains(sizes, contexts.sum(axis=1) / 2, labels)
    return 1 + gain[:, 1:].argmax(axis=1)


def _aggregate_class_contexts(
    neighbours: DataFrame, labels: np.ndarray, classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context counts of the leading units, and those of all units summed by class."""
    n_leading = min(len(labels), _LEADING_UNITS)
    shape = n_leading + classes, 2 * classes

    def sum_by_class(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for units, contexts in _iter_unit_contexts(stream, labels, classes):
            sums[units[units < n_leading]] = contexts[units < n_leading]
            np.add.at(sums, n_leading + labels[units], contexts)
        nonzero = np.flatnonzero(sums)
        yield pa.record_batch({"cell": nonzero, "times": sums.flat[nonzero]})

    summed = (
        neighbours.mapInArrow(sum_by_class, "cell long, times double")
        .groupBy("cell")
        .sum("times")
    )
    cells, counts = summed.toArrow().columns
    totals = np.zeros(shape)
    totals.flat[cells.to_numpy()] = counts.to_numpy()
    return totals[:n_leading], totals[n_leading:]


def _iter_unit_contexts(
    stream: Iterable[pa.RecordBatch], labels: np.ndarray, classes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each stripe's units and their context counts: by next class, then by previous class."""
    context_cols = np.concatenate([labels, labels + classes])
    for _, cells, counts in _deserialize_stripes(stream):
        unit, neighbour = np.divmod(cells, len(context_cols))
        starts = batches.find_run_starts(unit)
        indices = (
            batches.get_parent_indices(np.append(starts, len(unit))) * 2 * classes
            + context_cols[neighbour]
        )
        sums = np.bincount(indices, counts, len(starts) * 2 * classes)
        yield unit[starts], sums.reshape(-1, 2 * classes)


def _sum_counts_by_cell(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    cells, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(cells, kind="stable")
    starts = batches.find_run_starts(cells[order])
    return cells[order[starts]], np.add.reduceat(counts[order], starts)


def _entropy_terms(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _serialize_stripe(
    stripe: int, cells: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Delta-encode and compress a stripe. Values are mostly small, so byte shuffling helps."""
    values = np.concatenate([np.diff(cells, prepend=0), counts]).astype("<i8")
    packed = pa.compress(
        values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )
    stripe_id = pa.array([stripe], pa.int32())
    return pa.record_batch(
        {"stripe": stripe_id, "size": [values.nbytes], "packed": [packed]}
    )


def _deserialize_stripes(
    stream: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in stream:
        for stripe, size, packed in zip(
            batch["stripe"], batch["size"], batch["packed"]
        ):
            data = np.frombuffer(
                pa.decompress(packed.as_buffer(), size.as_py(), "zstd"), np.uint8
            )
            deltas, counts = (
                np.column_stack(data.reshape(8, -1)).view("<i8").reshape(2, -1)
            )
            yield stripe.as_py(), np.cumsum(deltas), counts
