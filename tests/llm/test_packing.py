from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from closebook.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
    tokenize_into_pieces,
)
from closebook.llm.queries import PACKING_TOKENIZER, get_tokenizer_path
from closebook.runtime import materialize
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

CAPACITY = 256


def run_packing(spark, rows):
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), get_tokenizer_path(PACKING_TOKENIZER), CAPACITY, 1
    )
    return materialize(pack_pieces(pieces_df, CAPACITY, pieces_per_lane=400))


@given(st.lists(st.integers(1, 16)))
def test_best_fit_selects_fullest_sequence_with_enough_capacity(lengths):
    used_by_sequence = {}
    for length, sequence_id, offset in zip(lengths, *pack_best_fit(lengths, 16)):
        max_used = max(
            (used for used in used_by_sequence.values() if used + length <= 16),
            default=0,
        )
        assert offset == max_used == used_by_sequence.get(sequence_id, 0)
        used_by_sequence[sequence_id] = offset + length


def test_packs_each_token_once_with_high_utilization(spark):
    rows = make_edge_case_rows() + [
        (i, generate_text(i, 1 + i % 130)) for i in range(600)
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    expected = Counter()
    for doc_id, text in rows:
        token_ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"
        )
        for start in range(0, len(token_ids), CAPACITY):
            piece = token_ids[start : start + CAPACITY]
            expected[doc_id, start, len(piece), len(token_ids), piece.tobytes()] += 1

    packed_df = run_packing(spark, rows)
    pieces = packed_df.orderBy("offset").collect()
    assert Counter(piece[:5] for piece in pieces) == expected
    sequences = defaultdict(bytes)
    for piece in pieces:
        assert 4 * piece.offset == len(sequences[piece.sequence_id])
        sequences[piece.sequence_id] += piece.ids
    assert max(map(len, sequences.values())) == 4 * CAPACITY
    assert sum(piece.length for piece in pieces) >= 0.98 * CAPACITY * len(sequences)

    assembled = assemble_sequences(packed_df, CAPACITY, pad_id=0).collect()
    padded = {
        sequence_id: token_ids.ljust(4 * CAPACITY, b"\0")
        for sequence_id, token_ids in sequences.items()
    }
    assert {row.sequence_id: row.ids for row in assembled} == padded


def test_empty_input_returns_no_rows(spark):
    assert run_packing(spark, []).collect() == []
