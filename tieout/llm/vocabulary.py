"""A public SentencePiece vocabulary, indexed as a trie over UTF-8 bytes."""

import os
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

PIECE_MODEL = "piece_bpe_32k.model"
_SPACE_MARK = "▁"


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the ``TOKENIZER_DIR`` directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"pass the path of {name}, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Matches(NamedTuple):
    """Matched pieces: the offsets of their first and last bytes, and their IDs."""

    first: np.ndarray
    last: np.ndarray
    piece: np.ndarray


class PieceVocabulary:
    """A SentencePiece model's vocabulary. Requires byte fallback so that any text can be encoded.

    The model file is read on the driver, and tasks receive the data they need. ``spellings`` maps
    each ID to its bytes; the whitespace marker becomes a space, and control IDs are empty.
    """

    def __init__(self, path: str | None = None):
        model = SentencePieceProcessor(
            model_file=str(path or get_tokenizer_path(PIECE_MODEL))
        )
        ids = list(range(model.get_piece_size()))
        self.scores = np.array(model.get_score(ids))
        self.is_byte = np.array(model.is_byte(ids))
        if self.is_byte.sum() != 256:
            raise ValueError("the vocabulary has no byte fallback")
        is_special = np.logical_or(model.is_control(ids), model.is_unknown(ids))
        piece_bytes = [
            (
                b""
                if is_special[piece_id]
                else _piece_to_bytes(piece, self.is_byte[piece_id])
            )
            for piece_id, piece in enumerate(model.id_to_piece(ids))
        ]
        self._build_trie(piece_bytes)
        piece_bytes[model.unk_id()] = "\N{REPLACEMENT CHARACTER}".encode()
        self.unknown = model.unk_id()
        self.spellings = pa.array(piece_bytes, pa.large_binary())

    def __len__(self) -> int:
        return len(self.scores)

    def _build_trie(self, piece_bytes: list[bytes]) -> None:
        """Build the trie. Node 0 is the root; the edge at index ``n`` leads to node ``n``."""
        edges, terminals = {-1: 0}, {}
        # Insert byte pieces first so that a regular piece with the same bytes overrides them.
        for piece_id in np.argsort(~self.is_byte, kind="stable").tolist():
            node = 0
            for byte in piece_bytes[piece_id]:
                node = edges.setdefault(node << 8 | byte, len(edges))
            terminals[node] = piece_id
        self._edges = pd.Index(list(edges))
        self.piece_at = np.full(len(edges), -1, np.int32)
        self.piece_at[list(terminals)] = list(terminals.values())
        self.goes_on = np.isin(np.arange(len(edges)), self._edges.to_numpy() >> 8)

    def follow(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each trie node by one byte, returning -1 where there is no transition."""
        return self._edges.get_indexer(nodes << 8 | next_bytes)

    @cached_property
    def steps(self) -> dict[int, tuple[int, int, bool]]:
        """Transition table from ``node << 8 | byte`` to (next node, its piece ID, has children)."""
        nodes = zip(
            range(len(self._edges)), self.piece_at.tolist(), self.goes_on.tolist()
        )
        return dict(zip(self._edges.tolist(), nodes))

    def matches(self, data: np.ndarray, word_offsets: np.ndarray) -> Matches:
        """Find every occurrence of a piece within the words delimited by ``word_offsets``."""
        word_ends = np.repeat(word_offsets[1:], np.diff(word_offsets))
        first = last = np.arange(len(data))
        nodes, results = np.zeros(len(data), np.int64), []
        while len(first) or not results:
            nodes = self.follow(nodes, data[last])
            matched = np.flatnonzero((nodes >= 0) & (self.piece_at[nodes] >= 0))
            results.append(
                (first[matched], last[matched], self.piece_at[nodes[matched]])
            )
            active = np.flatnonzero(
                (nodes >= 0) & self.goes_on[nodes] & (last + 1 < word_ends[last])
            )
            first = first[active]
            last = last[active] + 1
            nodes = nodes[active]
        return Matches(*map(np.concatenate, zip(*results)))


def _piece_to_bytes(piece: str, is_byte: bool) -> bytes:
    return (
        bytes([int(piece[1:-1], 16)])
        if is_byte
        else piece.replace(_SPACE_MARK, " ").encode()
    )
