"""Marginalization over all subword segmentations under a unigram model (Kudo, 2018)."""

import base64
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np

from closebook.llm.texts import Texts, change_mask, bounds_to_group_ids


def read_pieces(path: str) -> list[bytes]:
    """Read the pieces from a ``tiktoken`` rank file and append any missing single bytes."""
    vocab_pieces = (
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
    )
    byte_pieces = (bytes([byte]) for byte in range(256))
    return [piece for piece in dict.fromkeys([*vocab_pieces, *byte_pieces]) if piece]


class PieceTrie:
    """A trie that finds all piece occurrences. Transitions are encoded as ``state * 256 + byte``."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        transitions, state_to_piece = {}, {}
        for piece_id, piece in enumerate(pieces):
            state = 0
            for byte in piece:
                state = transitions.setdefault(state * 256 + byte, len(transitions) + 1)
            state_to_piece[state] = piece_id
        self._steps, self._targets = np.array(sorted(transitions.items())).T.copy()
        self._pieces = np.array(
            [state_to_piece.get(state, -1) for state in range(len(transitions) + 1)]
        )

    def occurrences(self, words: Texts) -> np.ndarray:
        """Return a (3, n) array of the start, length and piece id of each match within a word."""
        starts = np.arange(len(words.data))
        matches = [np.zeros((3, 0), np.int64)]
        length = 0
        remaining_bytes = words.bounds[1:][bounds_to_group_ids(words.bounds)] - starts
        states = np.zeros_like(starts)
        while len(starts):
            transition_keys = states * 256 + words.data[starts + length]
            indices = np.minimum(
                np.searchsorted(self._steps, transition_keys), len(self._steps) - 1
            )
            has_transition = self._steps[indices] == transition_keys
            length = length + 1
            starts = starts[has_transition]
            states = self._targets[indices[has_transition]]
            piece_ids = self._pieces[states]
            matches.append(
                np.stack([starts, np.full_like(starts, length), piece_ids])[
                    :, piece_ids >= 0
                ]
            )
            can_extend = remaining_bytes[starts] > length
            starts = starts[can_extend]
            states = states[can_extend]
        return np.concatenate(matches, axis=1)


class SegmentationLattice:
    """A lattice of word segmentations, with a node per byte boundary and an edge per piece match.

    Edges are grouped by their end offset within the word and their length. Edges in a group never
    share a node, so each group is processed in one vectorized operation across all words.
    """

    def __init__(self, trie: PieceTrie, words: Texts) -> None:
        starts, lengths, piece_ids = trie.occurrences(words)
        word_idx = bounds_to_group_ids(words.bounds)[starts]
        group_keys = (starts + lengths - words.bounds[word_idx]) * (
            lengths.max(initial=0) + 1
        ) + lengths
        order = np.argsort(group_keys)
        self.words = word_idx[order]
        self.pieces = piece_ids[order]
        self._sources = (starts + word_idx)[order]
        self._targets = self._sources + lengths[order]
        group_bounds = [*np.flatnonzero(change_mask(group_keys[order])), len(order)]
        self._groups = [slice(start, end) for start, end in pairwise(group_bounds)]
        self._first_nodes = words.bounds + np.arange(len(words.bounds))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood for each column of piece log probabilities."""
        forward = self._start(self._first_nodes[:-1], log_probabilities.shape[1:])
        for edges in self._groups:
            weights = log_probabilities[self.pieces[edges]]
            _accumulate_log_probs(
                forward, self._sources[edges], self._targets[edges], weights
            )
        return forward[self._first_nodes[1:] - 1]

    def posteriors(self, weights: np.ndarray) -> np.ndarray:
        """Compute edge posteriors from edge log probabilities with the forward-backward algorithm."""
        forward = self._start(self._first_nodes[:-1])
        backward = self._start(self._first_nodes[1:] - 1)
        for edges in self._groups:
            _accumulate_log_probs(
                forward, self._sources[edges], self._targets[edges], weights[edges]
            )
        for edges in reversed(self._groups):
            _accumulate_log_probs(
                backward, self._targets[edges], self._sources[edges], weights[edges]
            )
        log_marginals = backward[self._first_nodes[self.words]]
        return np.exp(
            forward[self._sources] + weights + backward[self._targets] - log_marginals
        )

    def _start(self, nodes: np.ndarray, shape: tuple = ()) -> np.ndarray:
        log_probs = np.full((self._first_nodes[-1], *shape), -np.inf)
        log_probs[nodes] = 0
        return log_probs


def _accumulate_log_probs(
    log_probs: np.ndarray, sources: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> None:
    log_probs[targets] = np.logaddexp(log_probs[targets], log_probs[sources] + weights)
