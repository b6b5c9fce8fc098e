"""Heuristic labelling functions for text quality, and hashed features for training a scorer."""

from collections.abc import Callable, Collection
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from closebook.llm.texts import (
    Texts,
    change_mask,
    is_ascii_letter,
    bounds_to_group_ids,
    rolling_hashes,
    splitmix64_mix,
)

GOOD, ABSTAIN, BAD = 1, 0, -1
NUM_FEATURES = 1 << 18

# Common English terms of abuse.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "idiots",
    "imbecile",
    "jerk",
    "loser",
    "losers",
    "moron",
    "morons",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "worthless",
)

_SYMBOL, _SMALL, _CAPITAL, _DIGIT, _PUNCTUATION = range(5)
_MIN_WORDS_TO_LABEL = 8
_MIN_BYTES_TO_LABEL = 80


def _build_byte_class_table() -> np.ndarray:
    """Map each byte to its class. Non-ASCII bytes count as lowercase, so no script is penalised."""
    byte_classes = np.full(256, _SYMBOL, np.uint8)
    byte_classes[ord("a") : ord("z") + 1] = byte_classes[0x80:] = _SMALL
    byte_classes[ord("A") : ord("Z") + 1] = _CAPITAL
    byte_classes[ord("0") : ord("9") + 1] = _DIGIT
    byte_classes[list(b".,;:?'\"()-")] = _PUNCTUATION
    return byte_classes


class TextProfile:
    """Word statistics for a batch of texts, and the per-text ratios used by labelling functions."""

    def __init__(self, texts: Texts) -> None:
        self._texts = texts.ascii_lower()
        self._kinds = _build_byte_class_table()[texts.data]
        self._starts, self._ends, bounds = texts.words()
        self._row = bounds_to_group_ids(bounds)
        self.word_counts = np.diff(bounds)
        self._lengths = self._ends - self._starts
        self._hashes = self._texts.hashes(self._starts, self._ends)
        self._own_hashes = splitmix64_mix(self._hashes + self._row.astype(np.uint64))
        self.byte_counts = self._total(self._lengths)

    def letter_bytes(self) -> np.ndarray:
        return self._total(self._small + self._capitals) / np.maximum(
            self.byte_counts, 1
        )

    def small_letter_bytes(self) -> np.ndarray:
        return self._total(self._small) / np.maximum(self.byte_counts, 1)

    def shouted_words(self) -> np.ndarray:
        return self._share(self._capitals > np.maximum(self._small, 1))

    def letterless_words(self) -> np.ndarray:
        return self._share(self._small + self._capitals == 0)

    def words_ending_in_symbols(self) -> np.ndarray:
        return self._share(self._kinds[self._ends - 1] == _SYMBOL)

    def echoed_words(self) -> np.ndarray:
        return self._share(~change_mask(self._own_hashes))

    def repeated_words(self) -> np.ndarray:
        """Return the fraction of words beyond the count allowed by each text's vocabulary size."""
        distinct_counts = self._total(~self._seen_before(1))
        return 1 - np.minimum(distinct_counts**1.5 / np.maximum(self.word_counts, 1), 1)

    def repeated_phrases(self) -> np.ndarray:
        return self._share(self._in_repeated_phrase)

    def count_of(self, terms: Collection[str]) -> np.ndarray:
        """Count the letter runs in each text that match one of the lowercase ``terms``."""
        if not terms:
            return np.zeros_like(self.word_counts)
        lexicon, (row_ids, hashes) = (
            Texts.of(pa.array(list(terms), pa.string())),
            self._letter_runs,
        )
        is_match = np.isin(
            hashes, lexicon.hashes(lexicon.bounds[:-1], lexicon.bounds[1:])
        )
        return np.bincount(row_ids[is_match], minlength=len(self.word_counts))

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's row index and hashed features: word, word shape and shape bigram."""
        shape_parts = [
            self._kinds[self._starts],
            self._kinds[self._ends - 1],
            self._capitals > np.maximum(self._small, 1),
            np.searchsorted([4, 8, 16, 64], self._lengths),
            ~change_mask(self._own_hashes),
            self._in_repeated_phrase,
        ]
        shape = (
            sum(part.astype(np.uint64) << 4 * i for i, part in enumerate(shape_parts))
            + 1
        )
        bigram = shape | (np.roll(shape, 1) * ~change_mask(self._row) + 1) << 32
        hashes = np.column_stack(
            [self._hashes, splitmix64_mix(shape), splitmix64_mix(bigram)]
        )
        return self._row, (hashes & (NUM_FEATURES - 1)).astype(np.int32)

    @cached_property
    def _letter_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """The row index and hash of each run of letters."""
        runs = self._texts.runs(
            is_ascii_letter(self._texts.data) | (self._texts.data >= 0x80)
        )
        return bounds_to_group_ids(runs.bounds), self._texts.hashes(
            runs.starts, runs.ends
        )

    @cached_property
    def _small(self) -> np.ndarray:
        return np.add.reduceat(self._kinds == _SMALL, self._starts, dtype=np.int32)

    @cached_property
    def _capitals(self) -> np.ndarray:
        return np.add.reduceat(self._kinds == _CAPITAL, self._starts, dtype=np.int32)

    @cached_property
    def _in_repeated_phrase(self) -> np.ndarray:
        return self._seen_before(3)

    def _seen_before(self, n: int) -> np.ndarray:
        """Return whether the word n-gram ending at each word occurred earlier in the same text."""
        ngrams = rolling_hashes(self._own_hashes, n)
        order = np.argsort(ngrams)
        seen = np.arange(len(self._row)) >= n - 1
        seen[
            np.minimum.reduceat(order, np.flatnonzero(change_mask(ngrams[order])))
            + n
            - 1
        ] = False
        return seen

    def _total(self, per_word: np.ndarray) -> np.ndarray:
        return np.bincount(self._row, per_word, len(self.word_counts))

    def _share(self, per_word: np.ndarray) -> np.ndarray:
        return self._total(per_word) / np.maximum(self.word_counts, 1)


class LabellingFunction(NamedTuple):
    """A metric with inclusive thresholds for voting good or bad. Either may be the higher one."""

    measure: Callable[[TextProfile], np.ndarray]
    good: float
    bad: float


LABELLING_FUNCTIONS = (
    LabellingFunction(TextProfile.letter_bytes, good=0.88, bad=0.75),
    LabellingFunction(TextProfile.small_letter_bytes, good=0.8, bad=0.6),
    LabellingFunction(TextProfile.shouted_words, good=0.1, bad=0.4),
    LabellingFunction(TextProfile.letterless_words, good=0.1, bad=0.25),
    LabellingFunction(TextProfile.words_ending_in_symbols, good=0.1, bad=0.25),
    LabellingFunction(TextProfile.echoed_words, good=0.1, bad=0.3),
    LabellingFunction(TextProfile.repeated_words, good=0.0, bad=0.3),
    LabellingFunction(TextProfile.repeated_phrases, good=0.3, bad=0.6),
)


def votes(profile: TextProfile) -> np.ndarray:
    """Return the label matrix, with one row per text and one column per labelling function.

    All functions abstain on a text that is too short to label.
    """
    severity = np.column_stack(
        [
            (rule.measure(profile) - rule.good) / (rule.bad - rule.good)
            for rule in LABELLING_FUNCTIONS
        ]
    )
    label_matrix = np.select(
        [severity <= 0, severity >= 1], [GOOD, BAD], ABSTAIN
    ).astype(np.int8)
    too_few_words = profile.word_counts < _MIN_WORDS_TO_LABEL
    label_matrix[too_few_words & (profile.byte_counts < _MIN_BYTES_TO_LABEL)] = ABSTAIN
    return label_matrix
