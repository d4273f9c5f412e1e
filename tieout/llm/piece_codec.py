"""SentencePiece encoding (via streaming Viterbi search) and decoding."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, concat, lit, make_valid_utf8, when

from tieout.llm import batches
from tieout.llm.vocabulary import PieceVocabulary

_SEARCH_BYTES = 1 << 17
# Runs longer than this are too rare to amortise the per-step overhead of vectorised search.
_LONG_RUN_BYTES = 1 << 11
_PATH_BITS = (1 << 64) - 1
_DECODE_IDS = 1 << 20
# Scores are fixed-point multiples of 1/_SCORE_SCALE, so sums and tie comparisons are exact.
_SCORE_SCALE = 1 << 20
_BYTE_PENALTY = 10
_ZIPF_OFFSET = 1000


def compute_piece_scores(vocabulary: PieceVocabulary) -> np.ndarray:
    """Return each piece's log probability as a fixed-point integer for scoring segmentations.

    Unigram scores are used directly. BPE scores are merge ranks, which are converted to
    probabilities with the Zipf-Mandelbrot law. Byte-fallback pieces score below all other pieces.
    """
    scores = vocabulary.scores
    if np.array_equal(scores, scores.round()):
        weights = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + _ZIPF_OFFSET)
        scores = np.log(weights / weights.sum())
    scores = np.where(vocabulary.is_byte, scores.min() - _BYTE_PENALTY, scores)
    return np.round(scores * _SCORE_SCALE).astype(np.int64)


def encode(text: Column, vocabulary: PieceVocabulary) -> Column:
    """Return the token ids of the best-scoring segmentation of the full, space-prefixed text.

    The text is not normalised, and out-of-vocabulary characters fall back to bytes, so
    :func:`decode` restores it exactly. Ties go to the longer final piece. Null input returns
    null, and empty text returns no ids. With a BPE vocabulary the ids are valid for the model,
    but may differ from those its merge rules would produce.
    """
    scores = compute_piece_scores(vocabulary)
    piece_bytes, piece_offsets = batches.flatten_to_bytes(vocabulary.spellings)
    non_initial_idx = np.flatnonzero(batches.get_local_indices(piece_offsets))
    is_boundary = np.ones((256, 256), bool)
    is_boundary[piece_bytes[non_initial_idx - 1], piece_bytes[non_initial_idx]] = False

    @arrow_udf("array<int>")
    def encode_batches(batch_iter: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_cache = batches.WordCache(
            lambda runs: _viterbi_encode_runs(runs, vocabulary, scores), _SEARCH_BYTES
        )

        def encode_slice(texts: pa.Array) -> pa.Array:
            # All paths converge between two bytes that are never adjacent in a piece, so the runs
            # between these boundaries are independent, and duplicate runs are searched only once.
            data, offsets = batches.flatten_to_bytes(texts)
            runs, run_offsets = batches.split_before(
                data, offsets, is_boundary[np.roll(data, 1), data]
            )
            return batches.concat_lists(token_cache(runs), run_offsets)

        for texts in batch_iter:
            yield batches.map_slices(encode_slice, texts)

    text = text.cast("string")
    prefixed = when(text != "", concat(lit(" "), text)).otherwise("")
    return when(text.isNotNull(), encode_batches(prefixed.cast("binary")))


def decode(ids: Column, vocabulary: PieceVocabulary) -> Column:
    """Decode ``ids`` to text and strip the leading space. Null input returns null.

    Control ids produce no output. Null, unknown and out-of-range ids, and invalid UTF-8 bytes,
    become U+FFFD.
    """
    piece_bytes = vocabulary.spellings
    unknown_id = vocabulary.unknown

    def decode_slice(id_lists: pa.ListArray) -> pa.Array:
        pieces = id_lists.flatten().fill_null(-1).to_numpy()
        pieces = np.where(
            (pieces >= 0) & (pieces < len(piece_bytes)), pieces, unknown_id
        )
        data, byte_offsets = batches.flatten_to_bytes(piece_bytes.take(pieces))
        token_offsets = batches.sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        decoded = batches.from_bytes(data, byte_offsets[token_offsets])
        stripped = pc.binary_replace_slice(decoded, 0, 1, "")
        return pc.if_else(pc.starts_with(decoded, " "), stripped, decoded).cast(
            pa.binary()
        )

    @arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return batches.map_slices(decode_slice, id_lists, _DECODE_IDS)

    return when(ids.isNotNull(), make_valid_utf8(decode_batch(ids).cast("string")))


def _viterbi_encode_runs(
    runs: pa.Array, vocabulary: PieceVocabulary, scores: np.ndarray
) -> pa.ListArray:
    """Encode each run as token ids, vectorising the bytewise search over all but very long runs."""
    data, offsets = batches.flatten_to_bytes(runs)
    ids = np.full(len(data), -1, np.int32)
    long_runs = np.flatnonzero(np.diff(offsets) > _LONG_RUN_BYTES)
    for start, stop in zip(offsets[long_runs], offsets[long_runs + 1]):
        pieces = np.fromiter(
            stream_token_ids(data[start:stop].tobytes(), vocabulary, scores), np.int32
        )
        ids[start : start + len(pieces)] = pieces
    order = np.argsort(-np.diff(offsets), kind="stable")[len(long_runs) :]
    starts = offsets[order]
    lengths = np.diff(offsets)[order]
    active_counts = np.searchsorted(
        -lengths, -np.arange(lengths.max(initial=0) + 1)
    ).tolist()
    viterbi = StreamingViterbi(vocabulary, scores, len(order))
    for step, (num_active, num_continuing) in enumerate(
        zip(active_counts, active_counts[1:])
    ):
        for streams, positions, pieces in viterbi.feed(
            data[starts[:num_active] + step], num_continuing
        ):
            ids[starts[streams] + positions] = pieces
    token_offsets = batches.sizes_to_offsets(ids >= 0)[offsets]
    return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids[ids >= 0])


def stream_token_ids(
    data: Iterable[int], vocabulary: PieceVocabulary, scores: np.ndarray
) -> Iterator[int]:
    """Run the :class:`StreamingViterbi` algorithm on one byte stream, yielding ids once final."""
    transitions = vocabulary.steps
    scores = scores.tolist()
    lengths = pc.binary_length(vocabulary.spellings).to_numpy().tolist()
    window, backpointers = [(0, 0, 1)], []

    def commit(end: int) -> list[int]:
        pieces, position = [], end
        while position:
            pieces.append(backpointers[position - 1])
            position -= lengths[pieces[-1]]
        del backpointers[:end]
        return pieces[::-1]

    for byte in data:
        survivors = []
        common_bits = _PATH_BITS
        best_score = -np.inf
        for node, score, path in window:
            node, piece, has_children = transitions.get(
                node << 8 | byte, (-1, -1, False)
            )
            path = path << 1 & _PATH_BITS
            if piece >= 0 and score + scores[piece] > best_score:
                best_score = score + scores[piece]
                best_piece = piece
                best_path = path | 1
            if has_children:
                survivors.append((node, score, path))
                common_bits &= path
        backpointers.append(best_piece)
        window = [*survivors, (0, best_score, best_path)]
        if common_bits := common_bits & best_path:
            lag = (common_bits & -common_bits).bit_length() - 1
            yield from commit(len(backpointers) - lag)
    yield from commit(len(backpointers))


class StreamingViterbi:
    """Vectorised Viterbi segmentation of multiple byte streams that advance in lockstep.

    Each stream's window holds its partial trie matches, at most one per byte of the longest piece.
    A match stores its trie node, plus the score and path of the best segmentation up to its start.
    A path is a bitmask of token boundaries, indexed backwards from the current position, so a
    bitwise AND gives the boundaries shared by all survivor paths. Ids up to the latest shared
    boundary are final; they are committed, and their backpointers are overwritten.
    """

    def __init__(
        self, vocabulary: PieceVocabulary, scores: np.ndarray, num_streams: int
    ):
        self._vocabulary = vocabulary
        self._scores = scores
        self._lengths = pc.binary_length(vocabulary.spellings).to_numpy()
        self._position = 0
        self._committed = np.zeros(num_streams, np.int64)
        self._backpointers = np.zeros((num_streams, 16), np.int32)
        self.window = self._opening(
            np.zeros(num_streams, np.int64), np.ones(num_streams, np.int64)
        )

    def feed(
        self, next_bytes: np.ndarray, num_continuing: int
    ) -> list[tuple[np.ndarray, ...]]:
        """Advance each active stream by one byte, ending all but the first ``num_continuing``.

        Returns the newly committed tokens as arrays of stream indices, byte offsets and ids.
        """
        self._position += 1
        num_active = len(next_bytes)
        vocabulary = self._vocabulary
        stream, node, score, path = self.window
        node = vocabulary.follow(node, next_bytes[stream])
        path = path << 1

        matches = np.flatnonzero((node >= 0) & (vocabulary.piece_at[node] >= 0))
        match_scores = score[matches] + self._scores[vocabulary.piece_at[node[matches]]]
        best_scores = np.full(num_active, np.iinfo(np.int64).min)
        np.maximum.at(best_scores, stream[matches], match_scores)
        tied = matches[match_scores == best_scores[stream[matches]]]
        best_matches = np.full(num_active, len(stream))
        np.minimum.at(best_matches, stream[tied], tied)
        self._remember(vocabulary.piece_at[node[best_matches]])

        survivor_idx = np.flatnonzero(
            (node >= 0) & vocabulary.goes_on[node] & (stream < num_continuing)
        )
        common_bits = path[best_matches] | 1
        new_matches = self._opening(
            best_scores[:num_continuing], common_bits[:num_continuing]
        )
        survivors = [field[survivor_idx] for field in (stream, node, score, path)]
        self.window = list(map(np.concatenate, zip(survivors, new_matches)))
        np.bitwise_and.at(common_bits, stream[survivor_idx], path[survivor_idx])
        converged = np.flatnonzero(common_bits)
        lag = np.bitwise_count(~common_bits[converged] & (common_bits[converged] - 1))
        return self._commit(converged, self._position - lag.astype(np.int64))

    @staticmethod
    def _opening(score: np.ndarray, path: np.ndarray) -> list[np.ndarray]:
        return [np.arange(len(score)), np.zeros(len(score), np.int64), score, path]

    def _remember(self, pieces: np.ndarray) -> None:
        """Store backpointers in a ring buffer that grows only while paths have not converged."""
        ring_buffer = self._backpointers[: len(pieces)]
        if self._position - self._committed[: len(pieces)].min() > ring_buffer.shape[1]:
            ring_buffer = np.tile(ring_buffer, 2)
        ring_buffer[:, self._position % ring_buffer.shape[1]] = pieces
        self._backpointers = ring_buffer

    def _commit(
        self, streams: np.ndarray, ends: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        last_committed = self._committed[streams]
        tokens = []
        self._committed[streams] = ends
        while len(pending := np.flatnonzero(ends > last_committed)):
            streams = streams[pending]
            ends = ends[pending]
            last_committed = last_committed[pending]
            pieces = self._backpointers[streams, ends % self._backpointers.shape[1]]
            ends = ends - self._lengths[pieces]
            tokens.append((streams, ends, pieces))
        return tokens
