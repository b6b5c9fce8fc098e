"""A suffix automaton over word sequences (Blumer et al., 1985)."""

import math
from collections.abc import Hashable, Iterable, Sequence


class SuffixAutomaton:
    """Index every contiguous word sequence in the passages and the first document containing it."""

    def __init__(self, passages: Iterable[tuple[int, Sequence[Hashable]]]) -> None:
        """Build the automaton from ``(doc_id, words)`` pairs, which must be sorted by id."""
        transitions = [{}]
        suffix_links = [-1]
        lengths = [0]
        first_doc_ids = [-math.inf]

        def get_or_clone_target(state: int, word: Hashable) -> int:
            """Return the transition's target state, cloning it if it also represents longer sequences."""
            target = transitions[state][word]
            if lengths[target] == lengths[state] + 1:
                return target
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            first_doc_ids.append(first_doc_ids[target])
            suffix_links[target] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = suffix_links[state]
            return clone

        for doc_id, words in passages:
            last = 0
            for word in words:
                if word in transitions[last]:
                    last = get_or_clone_target(last, word)
                    continue
                state, last = last, len(transitions)
                transitions.append({})
                suffix_links.append(0)
                lengths.append(lengths[state] + 1)
                first_doc_ids.append(doc_id)
                while state >= 0 and word not in transitions[state]:
                    transitions[state][word] = last
                    state = suffix_links[state]
                if state >= 0:
                    suffix_links[last] = get_or_clone_target(state, word)
        self._states = transitions, suffix_links, lengths, first_doc_ids

    def matching_statistics(
        self, words: Iterable[Hashable], before_doc_id: int
    ) -> list[int]:
        """Return the length of the longest match ending at each word.

        Only documents with an id less than ``before_doc_id`` are matched.
        """
        transitions, suffix_links, lengths, first_doc_ids = self._states
        state, match_length, match_lengths = 0, 0, []
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target and first_doc_ids[target] < before_doc_id:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = suffix_links[state]
                match_length = lengths[state]
            match_lengths.append(match_length)
        return match_lengths

    def matched_spans(
        self, words: Sequence[Hashable], before_doc_id: int, min_words: int
    ) -> list[list[int]]:
        """Return the maximal spans of ``words`` covered by matches at least ``min_words`` long."""
        spans = []
        match_lengths = self.matching_statistics(words, before_doc_id)
        for end, match_length in enumerate(match_lengths[min_words - 1 :], min_words):
            if match_length < min_words:
                continue
            if spans and end - match_length <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([end - match_length, end])
        return spans
