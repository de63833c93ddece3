"""A unigram model over subword pieces, marginalised over all segmentations (Kudo, 2018)."""

import copy
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import Self

import numpy as np

from newsloom.llm.batches import slice_by_size

# The lattice has one column per byte, so words are processed in batches of this many bytes.
_LATTICE_BYTES = 1 << 17

# Word separator in a lattice. It is outside the byte range, so no piece can span it.
_BOUNDARY = 256
_SYMBOLS = 257


class PieceModel:
    """A probability distribution over byte strings and an end-of-text token.

    A text is modelled as space-prefixed words followed by end-of-text, whose key is the empty
    string. ``weights`` need not be normalised. Missing single bytes default to the smallest weight
    so that any word can be segmented. End-of-text has the same default.
    """

    def __init__(self, weights: Mapping[bytes, float]):
        min_weight = min(weights.values(), default=1.0)
        weights = dict.fromkeys(
            [b"", *(bytes([code]) for code in range(256))], min_weight
        ) | {**weights}
        prefixes = {piece[:end] for piece in weights for end in range(len(piece) + 1)}
        # Assigning ids in this order keeps the trie edges sorted. End-of-text has id 0.
        node_ids = {
            p: n for n, p in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        self._edges = np.array(
            [node_ids[p[:-1]] * _SYMBOLS + p[-1] for p in node_ids if p]
        )
        node_weights = np.array([weights.get(prefix, 0.0) for prefix in node_ids])
        self.probabilities = node_weights / node_weights.sum()

    def blended_with(self, counts: np.ndarray, weight: float) -> Self:
        """Return a copy interpolated with the normalised ``counts`` at the given ``weight``."""
        model = copy.copy(self)
        if counts.sum() > 0:
            model.probabilities = (
                1 - weight
            ) * self.probabilities + weight * counts / counts.sum()
        return model

    def log_likelihoods(self, words: list[bytes]) -> np.ndarray:
        """Return the natural log of each word's marginal probability; empty means end-of-text."""
        return np.concatenate([lattice.totals for _, lattice in self._lattices(words)])

    def expected_counts(
        self, words: list[bytes], occurrences: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece over all segmentations of the words."""
        return sum(
            lattice.expected_counts(occurrences[batch])
            for batch, lattice in self._lattices(words)
        )

    def _lattices(self, words: list[bytes]) -> Iterator[tuple[slice, "_Lattice"]]:
        with np.errstate(divide="ignore"):
            log_weights = np.log(self.probabilities)
        sizes = np.array([len(word) + 2 for word in words], np.int64)
        for batch in slice_by_size(sizes, _LATTICE_BYTES):
            yield batch, _Lattice(words[batch], self._edges, log_weights)


class _Lattice:
    """Segmentation lattice for a batch of words, with forward-backward vectorised across words."""

    def __init__(self, words: list[bytes], edges: np.ndarray, log_weights: np.ndarray):
        self._lengths = np.array([len(word) + 1 for word in words], np.int64)
        self._ends = np.cumsum(self._lengths + 1) - 1
        padded_words = b"".join(b" %b " % word for word in words)
        symbols = np.frombuffer(padded_words, np.uint8).astype(np.int64)
        symbols[self._ends] = _BOUNDARY
        self._pieces = _pieces_by_length(symbols, edges)
        self._weights = np.r_[-np.inf, log_weights[1:]]
        self._spans = np.arange(1, len(self._pieces) + 1)[:, None]

        self._forward = np.zeros(len(symbols))
        for positions in self._sweep(self._ends - self._lengths, 1):
            starts = positions - self._spans
            arc_weights = self._weights[self._pieces[self._spans - 1, starts]]
            self._forward[positions] = _logsumexp(self._forward[starts] + arc_weights)
        self.totals = np.where(
            self._lengths > 1, self._forward[self._ends], log_weights[0]
        )

    def expected_counts(self, occurrences: np.ndarray) -> np.ndarray:
        backward = np.zeros(len(self._forward) + len(self._spans))
        for positions in self._sweep(self._ends, -1):
            arc_weights = self._weights[self._pieces[:, positions]]
            backward[positions] = _logsumexp(
                arc_weights + backward[positions + self._spans]
            )

        is_end = self._lengths == 1
        scaled_forward = self._forward - np.repeat(
            self._forward[self._ends], self._lengths + 1
        )
        frequencies = np.repeat(np.where(is_end, 0, occurrences), self._lengths + 1)
        rows, starts = np.nonzero(self._pieces)
        pieces = self._pieces[rows, starts]
        posteriors = np.exp(
            scaled_forward[starts] + self._weights[pieces] + backward[starts + rows + 1]
        )
        counts = np.bincount(
            pieces, posteriors * frequencies[starts], len(self._weights)
        )
        counts[0] = occurrences[is_end].sum()
        return counts

    def _sweep(self, origins: np.ndarray, direction: int) -> Iterator[np.ndarray]:
        """Yield the positions 1, 2, ... bytes from each word's origin, up to that word's length."""
        order = np.argsort(-self._lengths, kind="stable")
        active_counts = len(order) - np.cumsum(np.bincount(self._lengths))[:-1]
        for distance, count in enumerate(active_counts.tolist(), 1):
            yield origins[order[:count]] + direction * distance


def _pieces_by_length(symbols: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return a matrix where [n, i] is the trie node for the n + 1 symbols starting at i, or 0."""
    rows = []
    starts = np.arange(len(symbols))
    nodes = np.zeros(len(symbols), np.int64)
    while len(starts):
        edge_keys = nodes * _SYMBOLS + symbols[starts + len(rows)]
        edge_indices = np.searchsorted(edges, edge_keys).clip(max=len(edges) - 1)
        found = edges[edge_indices] == edge_keys
        starts = starts[found]
        nodes = edge_indices[found] + 1
        rows.append(np.zeros(len(symbols), np.int32))
        rows[-1][starts] = nodes
    return np.array(rows[:-1], np.int32, ndmin=2)


def _logsumexp(terms: np.ndarray) -> np.ndarray:
    max_term = terms.max(axis=0)
    return max_term + np.log(np.exp(terms - max_term).sum(axis=0))


def piece_weights(pieces: Mapping[str, float]) -> dict[bytes, float]:
    """Convert SentencePiece vocabulary scores to ``PieceModel`` weights.

    Unigram scores are log probabilities. BPE scores are integers that only rank the pieces, so
    they are converted to weights using Zipf's law.
    """
    scores_are_ranks = all(float(score).is_integer() for score in pieces.values())
    weights = Counter()
    for rank, piece in enumerate(sorted(pieces, key=pieces.get, reverse=True), 1):
        weight = 1 / rank if scores_are_ranks else math.exp(pieces[piece])
        weights[piece.replace("▁", " ").encode()] += weight
    return dict(+weights)
