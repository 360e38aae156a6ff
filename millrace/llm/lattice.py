"""Subword lattices that sum over all segmentations of a word using the forward-backward algorithm."""

import numpy as np
import pandas as pd

from millrace.llm.vocabulary import require_all_bytes


class PieceTrie:
    """A vocabulary trie for vectorised piece matching across many words. Non-root nodes are numbered from 1."""

    def __init__(self, pieces: list[bytes]):
        require_all_bytes(pieces)
        nodes, transitions = {b"": 0}, []
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    transitions.append(nodes[piece[: end - 1]] << 8 | piece[end - 1])
                    nodes[piece[:end]] = len(transitions)
        self.n_pieces = len(pieces)
        self._steps = pd.Index(transitions)
        self._piece_at = np.full(len(nodes), -1)
        self._piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def find(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first byte offset, last byte offset and piece id of every match contained in a single word."""
        has_next_byte = np.ones(len(data), bool)
        has_next_byte[offsets[1:] - 1] = False
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        matches = []
        while len(positions):
            nodes = self._steps.get_indexer(nodes << 8 | data[positions]) + 1
            positions = positions[nodes > 0]
            nodes = nodes[nodes > 0]
            piece_ids = self._piece_at[nodes]
            ends = positions[piece_ids >= 0]
            matches.append((ends - len(matches), ends, piece_ids[piece_ids >= 0]))
            is_active = has_next_byte[positions]
            positions = positions[is_active] + 1
            nodes = nodes[is_active]
        return tuple(map(np.concatenate, zip(*matches)))


class Lattice:
    """A segmentation lattice over non-empty words. ``log_probs`` has one row per piece and one column per language."""

    def __init__(self, trie: PieceTrie, data: np.ndarray, offsets: np.ndarray):
        self._offsets = offsets
        self._first, self._last, self._piece = trie.find(data, offsets)
        # All paths pass through boundaries that no piece spans, so the segments between them are summed independently.
        span_deltas = np.bincount(self._first, minlength=len(data)) - np.bincount(
            self._last, minlength=len(data)
        )
        self._stretch_ends = np.flatnonzero(span_deltas.cumsum() == 0)
        lengths = np.diff(self._stretch_ends, prepend=-1)
        self._end_of = np.repeat(self._stretch_ends, lengths)
        self._start_of = np.repeat(self._stretch_ends - lengths + 1, lengths)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log likelihood of each word in each language, marginalised over all segmentations."""
        segment_scores = self._forward(log_probs)[self._stretch_ends]
        return np.add.reduceat(
            segment_scores, np.searchsorted(self._stretch_ends, self._offsets[:-1])
        )

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, given one language's ``log_probs``."""
        column = log_probs[:, None]
        forward = self._forward(column)[:, 0]
        backward = self._sweep(
            self._first, self._after(), self._end_of[self._first] - self._first, column
        )[:, 0]
        edge_scores = (
            forward[self._before()] + log_probs[self._piece] + backward[self._after()]
        )
        weights = np.repeat(word_counts, np.diff(self._offsets))[self._first]
        return np.bincount(
            self._piece,
            weights * np.exp(edge_scores - forward[self._end_of[self._last]]),
            len(log_probs),
        )

    def _before(self) -> np.ndarray:
        return np.where(self._first == self._start_of[self._first], -1, self._first - 1)

    def _after(self) -> np.ndarray:
        return np.where(self._last == self._end_of[self._last], -1, self._last + 1)

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        return self._sweep(
            self._last,
            self._before(),
            self._last - self._start_of[self._last],
            log_probs,
        )

    def _sweep(
        self,
        target: np.ndarray,
        source: np.ndarray,
        depth: np.ndarray,
        log_probs: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp of the paths into each byte, vectorised by depth. Source -1 is the empty path."""
        order = np.argsort(depth * len(self._end_of) + target)
        target = target[order]
        source = source[order]
        piece_ids = self._piece[order]
        log_sums = np.zeros((len(self._end_of) + 1, log_probs.shape[1]))
        is_new_target = np.diff(target, prepend=-1) != 0
        start = 0
        for end in np.bincount(depth).cumsum().tolist():
            path_scores = log_sums.take(source[start:end], axis=0) + log_probs.take(
                piece_ids[start:end], axis=0
            )
            group_starts = is_new_target[start:end].nonzero()[0]
            log_sums[target[start:end][group_starts]] = np.logaddexp.reduceat(
                path_scores, group_starts
            )
            start = end
        return log_sums
