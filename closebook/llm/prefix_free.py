"""Suffix sorting using prefix-free parsing (Boucher et al., 2019).

A *trigger* is a short string selected by a rolling hash. A *phrase* runs from one trigger to the
end of the next, so no phrase suffix is a proper prefix of another. Text suffixes can therefore be
ordered by their first phrase suffix, with ties broken by the sequence of phrases that follows.
Only the dictionary of distinct phrases and the parse need suffix sorting, and for repetitive text
both are far shorter than the input.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from closebook.llm.texts import (
    Spans,
    Texts,
    change_mask,
    bounds_to_group_ids,
    find_triggers,
)

TRIGGER_BYTES = 10

_COMPARISON_BATCH_SIZE = 1 << 23


def parse_phrases(texts: Texts, spacing: int) -> Spans:
    """Split each text into phrases, with triggers about ``spacing`` bytes apart."""
    text_starts = texts.bounds[:-1][np.diff(texts.bounds) > 0]
    starts = np.sort(
        np.concatenate([find_triggers(texts, TRIGGER_BYTES, spacing), text_starts])
    )
    starts = starts[change_mask(starts)]
    bounds = np.searchsorted(starts, texts.bounds)
    next_starts = np.append(starts, len(texts.data))[1:]
    ends = np.minimum(
        next_starts + TRIGGER_BYTES, texts.bounds[bounds_to_group_ids(bounds) + 1]
    )
    return Spans(starts, ends, bounds)


def sort_suffixes(texts: Texts, positions: np.ndarray, spacing: int) -> np.ndarray:
    """Sort ``positions`` lexicographically by suffix. Each suffix stops at the end of its text."""
    parse = parse_phrases(texts, spacing)
    encoded = texts.excerpts(parse.starts, parse.ends).to_arrow().dictionary_encode()
    dictionary = Texts.of(encoded.dictionary)
    entry_offsets = dictionary.bounds[encoded.indices.to_numpy()]

    dictionary_ranks = suffix_ranks(dictionary.data, dictionary.bounds)
    parse_ranks = np.append(
        suffix_ranks(dictionary_ranks[entry_offsets], parse.bounds), 0
    )
    phrase_idx = np.searchsorted(parse.starts, positions, "right") - 1
    head_ranks = dictionary_ranks[
        entry_offsets[phrase_idx] + positions - parse.starts[phrase_idx]
    ]
    return positions[
        np.argsort(head_ranks * len(parse_ranks) + parse_ranks[phrase_idx + 1])
    ]


def suffix_ranks(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the 1-based inverse suffix array of multiple strings. Equal suffixes share a rank.

    Uses prefix doubling, re-sorting only the suffixes that are still tied after each pass.
    """
    size = len(symbols)
    tied, sorted_positions, ranks = (
        np.arange(size),
        np.arange(1, size + 1),
        np.zeros(size, np.int64),
    )
    suffix_lengths = bounds[1:][bounds_to_group_ids(bounds)] - tied

    def take_at_offset(values: np.ndarray, offset: int) -> np.ndarray:
        return np.where(
            suffix_lengths[tied] > offset, values.take(tied + offset, mode="clip"), 0
        )

    keys = symbols.astype(np.uint64) + 1
    prefix_length = 1
    bits = int(keys.max(initial=1)).bit_length()
    while 2 * bits <= 64:
        keys = (keys << bits) | take_at_offset(keys, prefix_length)
        bits = 2 * bits
        prefix_length = 2 * prefix_length
    while len(tied):
        order = np.argsort(keys)
        tied, is_group_start = tied[order], change_mask(keys[order])
        ranks[tied] = np.maximum.accumulate(sorted_positions * is_group_start)
        still_tied = ~(is_group_start & np.roll(is_group_start, -1)) & (
            suffix_lengths[tied] >= prefix_length
        )
        tied, sorted_positions = tied[still_tied], sorted_positions[still_tied]
        keys = ranks[tied] * (size + 1) + take_at_offset(ranks, prefix_length)
        prefix_length = 2 * prefix_length
    return ranks


def starts_new_prefix(
    texts: Texts, suffix_array: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of suffixes that differ from their predecessor in the first ``length`` bytes."""
    prefixes = sliding_window_view(texts.data, length)
    differs = change_mask(prefixes[suffix_array, -1]) | change_mask(
        prefixes[suffix_array, length // 2]
    )
    candidate_pairs = np.flatnonzero(~differs)
    for pairs in np.array_split(
        candidate_pairs, 1 + len(candidate_pairs) * length // _COMPARISON_BATCH_SIZE
    ):
        differs[pairs] = (
            prefixes[suffix_array[pairs]] != prefixes[suffix_array[pairs - 1]]
        ).any(axis=1)
    return differs
