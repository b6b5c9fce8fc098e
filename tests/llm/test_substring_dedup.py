import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from closebook.llm.automaton import SuffixAutomaton
from closebook.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    WORD_PATTERN,
    documents,
    make_edge_case_rows,
    make_overlapping_rows,
    generate_text,
    rank,
)

WINDOW_SIZE = 13


def brute_force_dedup(rows):
    def sliding_windows(words):
        return [
            tuple(words[i : i + WINDOW_SIZE])
            for i in range(len(words) - WINDOW_SIZE + 1)
        ]

    tokenized = [(doc_id, WORD_PATTERN.findall(text or "")) for doc_id, text in rows]
    first_rank = {}
    for doc_id, words in sorted(tokenized, key=lambda row: rank(row[0])):
        for window in sliding_windows(words):
            first_rank.setdefault(window, rank(doc_id))
    for doc_id, words in tokenized:
        starts = [
            i
            for i, window in enumerate(sliding_windows(words))
            if first_rank[window] < rank(doc_id)
        ]
        removed_indices = {i + j for i in starts for j in range(WINDOW_SIZE)}
        kept_words = tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), kept_words


@given(
    st.lists(st.text("abc", max_size=9)),
    st.text("abcd", max_size=14),
    st.integers(0, 6),
)
def test_matching_statistics_use_only_earlier_documents(passages, text, cutoff):
    def longest_match_length(end):
        suffixes = (text[start:end] for start in range(end))
        return max(
            (len(s) for s in suffixes if any(s in p for p in passages[:cutoff])),
            default=0,
        )

    actual = SuffixAutomaton(enumerate(passages)).matching_statistics(text, cutoff)
    assert actual == [longest_match_length(end + 1) for end in range(len(text))]


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 600, "broadcast_bytes": 0}], ids=str
)
def test_removed_words_match_brute_force(spark, sizes):
    rng = random.Random(3)
    words = generate_text("line", 13).split()
    rows = make_edge_case_rows() + make_overlapping_rows()
    rows += [(500 + i, " ".join(rng.choices("ab", k=90))) for i in range(20)]
    rows += [
        (600, " ".join(words)),
        (601, "x\n" + "\t\n".join(words)),
        (602, " ".join(words[1:])),
    ]
    result = remove_repeated_passages(
        documents(spark, rows), WINDOW_SIZE, **sizes
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, tuple(WORD_PATTERN.findall(r.kept_text)))
        for r in result
    ]
    assert Counter(actual) == Counter(brute_force_dedup(rows))
    assert all(r.kept_text == (r.text or "") for r in result if not r.n_removed)
    assert {r.doc for r in result} == {r.notes for r in result} == {"mine"}
    (deduplicated_row,) = (row for row in result if row.doc_id == 601)
    assert (deduplicated_row.kept_text, deduplicated_row.removed_spans) == (
        "x\n",
        [(1, 14)],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, []), WINDOW_SIZE).collect() == []
