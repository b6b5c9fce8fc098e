"""Encoding and decoding batches of texts with a ``tokenizers`` file."""

from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from closebook.llm.frames import broadcast_with_worker_cache
from closebook.llm.texts import Texts, counts_to_bounds, is_ascii_letter
from closebook.llm.word_memo import WordCache

TEXT_BYTES_PER_BATCH = 3 << 20

_WORDS_PER_CALL = 512
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_PROBE_TEXT = (
    "It's 1984, Émile.\n\n  We'll  go\tto  New York...\r\n 42,5 (ok).\n'd 東京 end. "
)


class TokenIds(NamedTuple):
    """Token ids for a batch of texts. Text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, dtype: str = "<u4") -> "TokenIds":
        packed = Texts.of(column)
        return cls(packed.data.view(dtype), packed.bounds // np.dtype(dtype).itemsize)

    def to_arrow(self, dtype: str = "<u4") -> pa.Array:
        """Pack the ids into one binary value per text, as little-endian uint32 by default."""
        ids = self.ids.astype(dtype, copy=False)
        return Texts(ids.view(np.uint8), self.bounds * ids.itemsize).to_arrow()


class TokenizerCodec:
    """Batch codec that matches ``tokenizers`` with no added special tokens, truncation or padding.

    If the tokenizer encodes words independently, as byte-level and end-of-word BPE do, each
    distinct word is encoded once and cached. Otherwise, texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = WordCache(self._encode_words)
        vocab_size = max(self._tokenizer.get_vocab().values()) + 1
        self._tokens = pa.array(
            map(self._tokenizer.id_to_token, range(vocab_size)), pa.string()
        )
        self.narrowest_dtype = "<u2" if vocab_size <= 1 << 16 else "<u4"
        self.splits_words = self._agrees_word_by_word()

    def encode(self, texts: Texts) -> TokenIds:
        return self._encode_cut(
            texts, find_word_boundaries(texts) if self.splits_words else texts.bounds
        )

    def encode_one(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids

    def decode(self, tokens: TokenIds) -> pa.Array:
        """Decode each sequence of ids to text, including special tokens."""
        if self._tokenizer.decoder is None:
            token_strings = pa.ListArray.from_arrays(
                tokens.bounds, self._tokens.take(tokens.ids)
            )
            return pc.binary_join(token_strings, " ")
        id_lists = np.split(tokens.ids, tokens.bounds[1:-1])
        texts = [
            self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)
            for ids in id_lists
        ]
        return pa.array(texts, pa.string())

    def _encode_cut(self, texts: Texts, split_offsets: np.ndarray) -> TokenIds:
        cached_ids, indices = self._memo.look_up(
            Texts(texts.data, split_offsets).to_arrow()
        )
        id_lists = cached_ids.take(indices)
        bounds = id_lists.offsets.to_numpy()[
            np.searchsorted(split_offsets, texts.bounds)
        ]
        return TokenIds(id_lists.values.to_numpy(), bounds.astype(np.int64))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids, counts = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = words[start : start + _WORDS_PER_CALL].to_pylist()
            encoding = self._tokenizer.encode(
                [word.decode(errors="replace") for word in chunk],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids += encoding.ids
            word_ids = np.array(encoding.word_ids, np.int64)
            counts[start : start + len(chunk)] = np.bincount(
                word_ids, minlength=len(chunk)
            )
        return pa.ListArray.from_arrays(
            counts_to_bounds(counts), pa.array(ids, pa.uint32())
        )

    def _agrees_word_by_word(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " x ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT]).encode()
        texts = Texts.of(pa.array([probe]))
        return self._encode_cut(
            texts, find_word_boundaries(texts)
        ).ids.tolist() == self.encode_one(probe)


def find_word_boundaries(texts: Texts) -> np.ndarray:
    """Return sorted offsets that no token crosses, including all text boundaries.

    A boundary occurs before a space or line feed that follows a non-whitespace character, and
    before a period or comma that follows an ASCII letter.
    """
    data = texts.data
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((next_bytes == ord(" ")) | (next_bytes == ord("\n"))) & (
        prev_bytes > ord(" ")
    )
    for byte in _UNICODE_SPACE_BYTES:
        is_boundary[2:] &= (prev_bytes != byte) | (next_bytes < 0x80)
    is_boundary[1:-1] |= (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    ) & is_ascii_letter(prev_bytes)
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


def broadcast_codec(
    spark: SparkSession, tokenizer_path: str, must_split_words: bool = False
) -> Callable[[], TokenizerCodec]:
    """Broadcast a tokenizer file from the driver and return a getter for each worker's codec."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if must_split_words and not TokenizerCodec(tokenizer_json).splits_words:
        raise ValueError(f"The tokens of {tokenizer_path} depend on neighbouring words")
    return broadcast_with_worker_cache(spark, tokenizer_json, TokenizerCodec)
