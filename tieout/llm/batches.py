"""Utilities for splitting Arrow text batches into words and caching results per distinct word."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 1 << 22
_MEMO_BYTES = 1 << 25


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`flatten_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_local_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def slices(array: pa.Array, size: int = _SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``size`` bytes or elements, never splitting a text or list."""
    length_func = (
        pc.list_value_length if pa.types.is_list(array.type) else pc.binary_length
    )
    offsets = sizes_to_offsets(length_func(array).fill_null(0).to_numpy() + 1)[:-1]
    starts = find_run_starts(offsets // size).tolist() or [0]
    for start, stop in zip(starts, [*starts[1:], len(array)]):
        yield array[start:stop]


def map_slices(
    func: Callable[[pa.Array], pa.Array], array: pa.Array, size: int = _SLICE_BYTES
) -> pa.Array:
    """Apply ``func`` one slice at a time to bound working memory, and concatenate the results."""
    return pa.concat_arrays([func(chunk) for chunk in slices(array, size)])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and each text's word offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_non_empty),
        sizes_to_offsets(is_non_empty)[word_lists.offsets.to_numpy()],
    )


def split_long_words(
    words: pa.Array, offsets: np.ndarray, size: int
) -> tuple[pa.Array, np.ndarray]:
    """Split long words from :func:`split_words` into valid UTF-8 chunks of about ``size`` bytes."""
    data, byte_offsets = flatten_to_bytes(words)
    chunk_offsets = sizes_to_offsets(
        np.maximum(np.diff(byte_offsets) - 1, 0) // size + 1
    )
    if chunk_offsets[-1] == len(words):
        return words, offsets
    starts = byte_offsets[get_parent_indices(chunk_offsets)] + size * get_local_indices(
        chunk_offsets
    )
    while (is_continuation_byte := data[starts] >> 6 == 0b10).any():
        starts -= is_continuation_byte
    return (
        from_bytes(data, np.append(starts, len(data))).view(pa.large_string()),
        chunk_offsets[offsets],
    )


def split_before(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split before each byte flagged in ``split_mask`` and return the segments and per-text offsets."""
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    return from_bytes(data, segment_offsets), np.searchsorted(segment_offsets, offsets)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


class WordCache:
    """Memoizes a vectorized per-word function, up to a fixed memory limit."""

    def __init__(self, func: Callable[[pa.Array], pa.Array], slice_bytes: int):
        self._compute = func
        self._slice_bytes = slice_bytes
        self._words, self._results = [], []

    def __call__(self, words: pa.Array) -> pa.Array:
        num_cached = sum(map(len, self._words))
        encoded = pa.concat_arrays([*self._words, words]).dictionary_encode()
        new_results = map_slices(
            self._compute, encoded.dictionary[num_cached:], self._slice_bytes
        )
        results = pa.concat_arrays([*self._results, new_results])
        # Frequent words tend to appear early, so keep the earliest entries when the cache is full.
        capacity = (
            len(results)
            * _MEMO_BYTES
            // max(1, encoded.dictionary.nbytes + results.nbytes)
        )
        self._words, self._results = [encoded.dictionary[:capacity]], [
            results[:capacity]
        ]
        return results.take(encoded.indices[num_cached:])
