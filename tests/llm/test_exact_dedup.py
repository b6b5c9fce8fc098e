import hashlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from closebook.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from closebook.llm.patricia import PatriciaTrie, Terminal
from closebook.operators.joins import ROWS_PER_SALT_SETTING
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, encode_utf8

ROWS = [
    *make_edge_case_rows(),
    *((i, "the same" if i % 3 == 0 else generate_text(i % 40, 30)) for i in range(150)),
    *((200 + i, "a" * i) for i in range(6)),
    (300, "The same"),
    (301, "the same "),
]


def compute_expected_rows(select_id):
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[encode_utf8(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        canonical_id = select_id((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text).hexdigest()
        for index, doc_id in enumerate(ids):
            yield doc_id, canonical_id, len(ids), index == ids.index(
                canonical_id
            ), digest


@given(
    st.lists(st.text("ab", max_size=6).map(str.encode), min_size=1),
    st.integers(0, 5_000),
)
def test_trie_retains_or_spills_all_occurrences_of_each_string(strings, max_bytes):
    trie, spilled = PatriciaTrie(), Counter()
    for index, text in enumerate(strings):
        if not trie.insert(text, Terminal((index,), 1)):
            spilled[text] += 1
        for spilled_text, terminal in trie.spill(max_bytes):
            spilled[spilled_text] += terminal.copies
    in_memory = dict(trie.items())
    assert in_memory and not in_memory.keys() & spilled.keys()
    assert spilled + Counter(
        {text: in_memory[text].copies for text in in_memory}
    ) == Counter(strings)
    assert all(
        terminal.owner == (strings.index(text),) for text, terminal in in_memory.items()
    )


@pytest.mark.parametrize(
    "keep, choose, trie_bytes", [("largest", max, 1 << 26), ("smallest", min, 20_000)]
)
def test_keeps_one_row_per_distinct_text(spark, settings, keep, choose, trie_bytes):
    settings({ROWS_PER_SALT_SETTING: "10", "spark.sql.shuffle.partitions": "2"})
    marked = mark_exact_duplicates(documents(spark, ROWS), keep, trie_bytes)
    assert Counter(map(tuple, marked.collect())) == Counter(
        compute_expected_rows(choose)
    )


def test_deduplication_leaves_retained_rows_unchanged(spark):
    docs = documents(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    rows = deduplicated.collect()
    assert deduplicated.columns == docs.columns and set(rows) <= set(docs.collect())
    assert Counter(row.doc_id for row in rows) == Counter(
        r[0] for r in compute_expected_rows(min) if r[3]
    )


def test_empty_input(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []
