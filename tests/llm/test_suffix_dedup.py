import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from closebook.llm.prefix_free import sort_suffixes
from closebook.llm.suffix_dedup import remove_repeated_bytes
from closebook.llm.texts import Texts
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_overlapping_rows,
    encode_utf8,
)

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"abcabcabd", b"\x00\xff", b"a", b"banana bandana"])
)


def brute_force_dedup(rows, width):
    def hash_windows(text):
        return [hash(text[i : i + width]) for i in range(len(text) - width + 1)]

    counts = Counter(
        window_hash
        for _, text in rows
        for window_hash in hash_windows(encode_utf8(text))
    )
    for doc_id, text in rows:
        text = encode_utf8(text)
        removal_mask = bytearray(len(text))
        for i, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                removal_mask[i : i + width] = b"x" * width
        spans = tuple(run.span() for run in re.finditer(b"x+", removal_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


@given(st.lists(REPETITIVE_CHUNKS.map(b"".join), min_size=1), st.integers(2, 9))
def test_prefix_free_parsing_sorts_all_suffixes(strings, spacing):
    suffixes = [text[i:] for text in strings for i in range(len(text))]
    texts = Texts.of(pa.array(strings))
    order = sort_suffixes(texts, np.arange(len(suffixes)), spacing)
    assert [suffixes[i] for i in order] == sorted(suffixes)


@pytest.mark.parametrize(
    "width, bucket_bytes", [(400, 1 << 20), (400, 3_000), (50, 1 << 20)]
)
def test_removed_bytes_match_brute_force(spark, width, bucket_bytes):
    rows = make_edge_case_rows() + make_overlapping_rows()
    result = remove_repeated_bytes(
        documents(spark, rows), width, bucket_bytes
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed_spans)), r.kept_bytes)
        for r in result
    ]
    assert Counter(actual) == Counter(brute_force_dedup(rows, width))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, []), 400).collect() == []
