"""Segmentation lattices and forward-backward computations over a fixed subword vocabulary."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

# The length limit and scaling keep sums within float64 range for piece probabilities down to 1e-7.
MAX_WORD_BYTES = 64
_SCALE_PER_BYTE = 1e3


class Vocabulary:
    """A trie of subword pieces. Includes all 256 single bytes, so any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))})
        self.sizes = np.array([len(piece) for piece in self.pieces])
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    def matches(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield (range indices, length, piece ids) for prefix matches in ranges of ``data``."""
        range_ids, nodes, size = (
            np.arange(len(starts)),
            np.zeros(len(starts), np.int64),
            0,
        )
        while len(range_ids):
            nodes = self._steps.get_indexer(nodes * 256 + data.take(starts + size)) + 1
            size += 1
            piece_ids = self._piece_at.take(nodes)
            matched = np.flatnonzero(piece_ids >= 0)
            yield range_ids.take(matched), size, piece_ids.take(matched)
            active = np.flatnonzero((nodes > 0) & (starts + size < stops))
            range_ids, nodes, starts, stops = (
                x.take(active) for x in (range_ids, nodes, starts, stops)
            )


def read_vocabulary(path: str) -> Vocabulary:
    """Load a SentencePiece model's regular pieces, replacing the word marker with a space."""
    model = SentencePieceProcessor(model_file=path)
    special_checks = model.is_control, model.is_unknown, model.is_byte
    regular_ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    return Vocabulary(
        [model.id_to_piece(i).replace("▁", " ").encode() for i in regular_ids]
    )


class Lattice:
    """A segmentation lattice for a batch of words, each at most ``MAX_WORD_BYTES`` bytes long.

    A word of n bytes has n + 1 states, and each matching piece is an edge between two of them.
    """

    def __init__(
        self, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._vocabulary = vocabulary
        self._sizes = np.diff(offsets)
        self._first = offsets[:-1] - offsets[0] + np.arange(len(self._sizes))
        self._last = self._first + self._sizes
        self._edges = []
        for position in range(self._sizes.max()):
            word_ids = np.flatnonzero(self._sizes > position)
            states = self._first[word_ids] + position
            matches = vocabulary.matches(
                data, offsets[word_ids] + position, offsets[word_ids + 1]
            )
            self._edges += [
                (states.take(indices), size, piece_ids)
                for indices, size, piece_ids in matches
            ]

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood under each column of piece probabilities."""
        totals = self._forward(self._weights(probabilities))[self._last]
        return np.log(totals) - self._sizes[:, None] * np.log(_SCALE_PER_BYTE)

    def expected_counts(
        self, probabilities: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count under one model using forward-backward."""
        weights = self._weights(probabilities[:, None])
        forward = self._forward(weights)[:, 0]
        weights = weights[:, 0]
        backward = np.zeros_like(forward)
        counts = np.zeros_like(weights)
        backward[self._last] = frequencies / forward[self._last]
        for states, size, piece_ids in reversed(self._edges):
            outgoing = weights[piece_ids] * backward[states + size]
            backward[states] += outgoing
            np.add.at(counts, piece_ids, forward[states] * outgoing)
        return counts

    def _weights(self, probabilities: np.ndarray) -> np.ndarray:
        return probabilities * _SCALE_PER_BYTE ** self._vocabulary.sizes[:, None]

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        forward = np.zeros((self._last[-1] + 1, weights.shape[1]))
        forward[self._first] = 1
        for states, size, piece_ids in self._edges:
            incoming = forward.take(states, axis=0) * weights.take(piece_ids, axis=0)
            forward[states + size] = incoming + forward.take(states + size, axis=0)
        return forward
