import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from closebook.llm.bpe import (
    drop_unsafe_boundaries,
    find_chunk_boundaries,
    decode_documents,
    encode_documents,
)
from closebook.llm.queries import PACKING_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path
from closebook.llm.texts import Texts
from closebook.llm.tokenizer import TokenizerCodec, find_word_boundaries
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_overlapping_rows,
    generate_text,
)

BOTH = pytest.mark.parametrize("name", [WORD_TOKENIZER, PACKING_TOKENIZER])
# Fragments that tend to expose token boundary bugs.
FRAGMENTS = [
    *" \n\t\r.,'!aZ7éÀİΣ東🙂\x00\x1c\x7f\x85\xa0́    　",
    *("  ", "'s", "'ll", "the", "<|endoftext|>", "<|startoftext|>"),
]


@cache
def loaded(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    return TokenizerCodec(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@BOTH
@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    codec, reference = loaded(name)
    tokens = codec.encode(Texts.of(pa.array(texts)))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert codec.splits_words
    assert [
        ids.tolist() for ids in np.split(tokens.ids, tokens.bounds[1:-1])
    ] == expected
    assert codec.decode(tokens).to_pylist() == [
        reference.decode(ids, False) for ids in expected
    ]


def test_keeps_mid_word_boundaries_only_if_token_ids_are_unchanged():
    codec, _ = loaded(PACKING_TOKENIZER)
    text = generate_text("unspaced", 3_000).replace(" ", "").replace(".", "").encode()
    texts = Texts.of(pa.array([text]))
    boundaries = find_chunk_boundaries(texts, find_word_boundaries(texts), 100)
    safe_boundaries = drop_unsafe_boundaries(
        codec, texts, find_word_boundaries(texts), boundaries
    )
    assert 2 < len(safe_boundaries) < len(boundaries)
    assert codec.encode(
        Texts(texts.data, safe_boundaries)
    ).ids.tolist() == codec.encode_one(text)


@BOTH
def test_round_trip_with_reused_chunks_matches_reference_tokenizer(spark, name):
    noise = "".join(random.Random(0).choices(FRAGMENTS, k=6_000))
    unspaced = "".join(noise.split()) + generate_text("unspaced", 500).replace(" ", "")
    rows = make_edge_case_rows() + make_overlapping_rows()
    rows += [(700 + i, text[7 * i :]) for text in (noise, unspaced) for i in range(4)]
    encoded = encode_documents(
        documents(spark, rows), get_tokenizer_path(name), True, chunk_bytes=90
    )
    decoded = decode_documents(
        encoded.withColumnRenamed("decoded", "first"), get_tokenizer_path(name)
    )
    result, (_, reference) = decoded.collect(), loaded(name)
    assert len(result) == len(rows)
    for row in result:
        ids = reference.encode(row.text or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.ids) == (len(ids), np.array(ids, "<u4").tobytes())
        assert (
            row.first == row.decoded == reference.decode(ids, skip_special_tokens=False)
        )


def test_empty_input(spark):
    assert (
        encode_documents(
            documents(spark, []), get_tokenizer_path(WORD_TOKENIZER)
        ).collect()
        == []
    )
