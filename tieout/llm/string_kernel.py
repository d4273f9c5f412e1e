"""The gap-weighted subsequence kernel between words (Lodhi et al., 2002)."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tieout.llm import batches

# Allowed offsets of a subsequence's second and third characters, relative to the first.
_SUBSEQUENCE_OFFSETS = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))
_GAP_WEIGHT = 0.7
# Code points are truncated to this many low bits, enough to keep each alphabet's letters distinct.
_CHAR_BITS = 13
_TRIPLE_BITS = 3 * _CHAR_BITS


class SubsequenceKernel:
    """String kernel that scores a word's similarity, from 0 to 1, to each of the ``landmarks``.

    Words are compared by their shared three-character subsequences, including word boundaries.
    A subsequence may skip up to two characters and is down-weighted for each one, so "idxiot"
    remains similar to "idiot". The normalized kernel is raised to the power ``degree``.
    """

    def __init__(self, landmarks: Sequence[str], degree: int = 3):
        self.landmarks = list(landmarks)
        self.degree = degree
        landmark_idx, triples, weights = _subsequence_features(
            pa.array(self.landmarks, pa.string())
        )
        order = np.argsort(triples, kind="stable")
        starts = batches.find_run_starts(triples[order])
        self._triples = pd.Index(triples[order][starts])
        self._bounds = np.append(starts, len(order))
        self._landmark = landmark_idx[order]
        self._weight = weights[order]

    def __call__(self, words: pa.Array) -> np.ndarray:
        """Return the similarity matrix, with one row per word and one column per landmark."""
        word_idx, triples, weights = _subsequence_features(words)
        triple_idx = self._triples.get_indexer(triples)
        matched = np.flatnonzero(triple_idx >= 0)
        starts = self._bounds[triple_idx[matched]]
        num_landmarks = len(self.landmarks)
        sizes = self._bounds[triple_idx[matched] + 1] - starts
        offsets = batches.sizes_to_offsets(sizes)
        posting_idx = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
        flat_idx = (
            np.repeat(word_idx[matched] * num_landmarks, sizes)
            + self._landmark[posting_idx]
        )
        products = np.repeat(weights[matched], sizes) * self._weight[posting_idx]
        cosines = np.bincount(flat_idx, products, len(words) * num_landmarks).astype(
            np.float32
        )
        similarities = cosines.copy()
        for _ in range(self.degree - 1):
            similarities *= cosines
        return similarities.reshape(len(words), num_landmarks)


def _subsequence_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse, L2-normalized feature vectors as (word index, subsequence, weight) arrays."""
    padded = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    text = batches.flatten_to_bytes(padded)[0].tobytes().decode()
    char_codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64) % (
        1 << _CHAR_BITS
    )
    parent_idx = batches.get_parent_indices(
        batches.sizes_to_offsets(pc.utf8_length(padded).to_numpy())
    )
    prefixes = (parent_idx << _CHAR_BITS | char_codes) << _CHAR_BITS
    chunks = []
    for second, third in _SUBSEQUENCE_OFFSETS:
        pos = np.flatnonzero(parent_idx[third:] == parent_idx[:-third])
        keys = (prefixes[pos] | char_codes[pos + second]) << _CHAR_BITS | char_codes[
            pos + third
        ]
        chunks.append(keys << 2 | third - 2)
    entries = np.sort(np.concatenate(chunks))
    starts = batches.find_run_starts(entries >> 2)
    weights = np.add.reduceat((_GAP_WEIGHT ** np.arange(3))[entries & 3], starts)
    unique_keys = entries[starts] >> 2
    word_idx = unique_keys >> _TRIPLE_BITS
    triples = unique_keys & (1 << _TRIPLE_BITS) - 1
    return (
        word_idx,
        triples,
        weights / np.sqrt(np.bincount(word_idx, weights * weights))[word_idx],
    )
