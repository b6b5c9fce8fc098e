"""BPE tokenization that encodes text shared between documents only once.

1. Split each text into content-defined chunks with a rolling hash, so identical passages produce
   identical chunks at any offset. Only the chunk digests are counted.
2. Encode each duplicated chunk once, from one of its occurrences.
3. For each document, reuse the token ids of shared chunks and encode the rest. If encoding the two
   sides of a boundary separately differs from encoding across it, merge the two chunks and
   re-encode them, repeating until all boundaries are consistent.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm import frames
from closebook.llm.frames import KEY_COLUMNS, KEY_SCHEMA, take_keys
from closebook.llm.texts import Texts, change_mask, spans_from_arrow, find_triggers
from closebook.llm.tokenizer import (
    TEXT_BYTES_PER_BATCH,
    TokenizerCodec,
    TokenIds,
    broadcast_codec,
    find_word_boundaries,
)
from closebook.operators.joins import join_group_summary
from closebook.runtime import frees_tables, materialize_as_table

CHUNK_BYTES = 1_024

_HASHED_BYTES = 16
_MIN_CHUNK_BYTES = 64
_WORD_SEARCH_BYTES = 16
_CHUNK_SCHEMA = f"{KEY_SCHEMA}, start int, end int, digest binary"


@frees_tables
def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    decode: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Tokenize each row, adding ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).

    The token ids match the tokenizer's output for the full text, without added special tokens,
    truncation or padding. If ``decode`` is set, the decoded text is added as ``decoded``. Null text
    is treated as empty and yields no tokens. Null or duplicate document ids do not affect the
    result. The tokenizer must encode words independently so chunk boundaries can be checked locally.
    """
    codec = broadcast_codec(docs.sparkSession, tokenizer_path, must_split_words=True)
    shared_chunks_df = _get_shared_chunk_token_ids(docs, codec, chunk_bytes)
    schema = "n_tokens long, ids binary" + ", decoded string" * decode
    encode = partial(_encode_batch, codec, chunk_bytes, decode)
    compressed_col_name = frames.unused_column_name(docs)

    def build_encoded_column(annotations: Column) -> Column:
        text = F.col(compressed_col_name)["text"]
        size = F.col(compressed_col_name)["bytes"]
        return frames.compute_struct_column(
            encode,
            schema,
            TEXT_BYTES_PER_BATCH,
            text=text,
            bytes=size,
            notes=annotations,
        )

    # Compress texts before the shuffle that joins them to their chunks. With shuffle compression
    # alone, the data is about 50% larger.
    compressed = frames.compute_struct_column(
        _compress_batch, "text binary, bytes int", text=frames.text_bytes()
    )
    return frames.apply_annotations(
        docs.withColumn(compressed_col_name, compressed),
        shared_chunks_df,
        build_encoded_column,
    ).drop(compressed_col_name)


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into ``decoded``, including special tokens. Null ids are treated as empty."""
    codec = broadcast_codec(encoded_df.sparkSession, tokenizer_path)

    def decode(batch: pa.RecordBatch) -> dict:
        return {"decoded": codec().decode(TokenIds.of(batch["ids"]))}

    size = F.zeroifnull(F.length("ids"))
    fields = frames.compute_struct_column(
        decode, "decoded string", ids=F.col("ids"), bytes=size
    )
    return frames.with_struct_fields(encoded_df, fields)


def find_chunk_boundaries(
    texts: Texts, word_boundaries: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return chunk boundaries, aligned to the next word if nearby, otherwise the next character."""
    candidates = find_triggers(texts, _HASHED_BYTES, chunk_bytes)
    text_starts = texts.bounds[np.searchsorted(texts.bounds, candidates, "right") - 1]
    candidates = candidates[
        np.minimum(np.diff(candidates, prepend=0), candidates - text_starts)
        >= _MIN_CHUNK_BYTES
    ]
    for _ in range(3):
        candidates += texts.data[candidates] & 0xC0 == 0x80
    next_word = word_boundaries[np.searchsorted(word_boundaries, candidates)]
    candidates = np.where(
        next_word - candidates <= _WORD_SEARCH_BYTES, next_word, candidates
    )
    boundaries = np.sort(np.concatenate([candidates, texts.bounds]))
    return boundaries[change_mask(boundaries)]


def drop_unsafe_boundaries(
    codec: TokenizerCodec,
    texts: Texts,
    word_boundaries: np.ndarray,
    boundaries: np.ndarray,
) -> np.ndarray:
    """Repeatedly drop chunk boundaries that change the tokenization of the surrounding text.

    The checked text extends to the nearest word or chunk boundary on each side. Chunk boundaries
    that fall on a word boundary need no check.
    """
    cache = {}

    def is_safe_split(start: int, split: int, end: int) -> bool:
        if (start, split, end) not in cache:
            left = texts.data[start:split].tobytes()
            right = texts.data[split:end].tobytes()
            split_token_ids = codec.encode_one(left) + codec.encode_one(right)
            cache[start, split, end] = split_token_ids == codec.encode_one(left + right)
        return cache[start, split, end]

    while True:
        next_word_idx = np.searchsorted(word_boundaries, boundaries)
        mid_word_idx = np.flatnonzero(word_boundaries[next_word_idx] != boundaries)
        starts = np.maximum(
            word_boundaries[next_word_idx[mid_word_idx] - 1],
            boundaries[mid_word_idx - 1],
        )
        ends = np.minimum(
            word_boundaries[next_word_idx[mid_word_idx]], boundaries[mid_word_idx + 1]
        )
        is_safe = np.array(
            list(map(is_safe_split, starts, boundaries[mid_word_idx], ends)), bool
        )
        if is_safe.all():
            return boundaries
        boundaries = np.delete(boundaries, mid_word_idx[~is_safe])


def _get_shared_chunk_token_ids(
    docs: DataFrame, codec: Callable[[], TokenizerCodec], chunk_bytes: int
) -> DataFrame:
    """Return one row per occurrence of a shared chunk, with the chunk's token ``ids``."""
    texts_df = frames.get_keyed_texts(docs)
    chunks_df = materialize_as_table(
        frames.map_batches(texts_df, partial(_chunk_batch, chunk_bytes), _CHUNK_SCHEMA)
    )
    counts_df = chunks_df.groupBy("digest").agg(
        F.min(F.struct(*KEY_COLUMNS, "start", "end")).alias("first"),
        F.count("*").alias("uses"),
    )
    first_occurrences_df = counts_df.where(F.col("uses") > 1).select(
        "first.*", "digest", "uses"
    )
    annotated_df = frames.get_annotated_texts(docs, first_occurrences_df, "inner")
    encode = partial(_encode_shared_chunks, codec)
    schema = "digest binary, uses long, ids binary"
    encoded_df = frames.map_batches(annotated_df, encode, schema, TEXT_BYTES_PER_BATCH)
    shared_chunks_df = join_group_summary(
        chunks_df, materialize_as_table(encoded_df), "digest", "uses", spread_by="doc"
    )
    return shared_chunks_df.select(*KEY_COLUMNS, "start", "end", "ids")


def _chunk_batch(chunk_bytes: int, batch: pa.RecordBatch) -> dict:
    texts = Texts.of(batch["text"])
    boundaries = find_chunk_boundaries(texts, find_word_boundaries(texts), chunk_bytes)
    meets_min_size = np.diff(boundaries) >= _MIN_CHUNK_BYTES
    starts = boundaries[:-1][meets_min_size]
    ends = boundaries[1:][meets_min_size]
    row_idx = np.searchsorted(texts.bounds, starts, "right") - 1
    return take_keys(batch, row_idx) | {
        "start": starts - texts.bounds[row_idx],
        "end": ends - texts.bounds[row_idx],
        "digest": [
            xxhash.xxh3_128_digest(texts.data[start:end])
            for start, end in zip(starts, ends)
        ],
    }


def _encode_shared_chunks(
    codec: Callable[[], TokenizerCodec], batch: pa.RecordBatch
) -> dict:
    texts = Texts.of(batch["text"])
    annotations = batch["notes"].flatten()
    chunks = spans_from_arrow(batch["notes"], texts.bounds)
    tokens = codec().encode(texts.excerpts(chunks.starts, chunks.ends))
    ids = tokens.to_arrow(codec().narrowest_dtype)
    return {
        "digest": annotations.field("digest"),
        "uses": annotations.field("uses"),
        "ids": ids,
    }


def _compress_batch(batch: pa.RecordBatch) -> dict:
    texts = batch["text"].to_pylist()
    compressor = zstandard.ZstdCompressor()
    return {
        "text": list(map(compressor.compress, texts)),
        "bytes": list(map(len, texts)),
    }


def _encode_batch(
    worker_codec: Callable[[], TokenizerCodec],
    chunk_bytes: int,
    decode: bool,
    batch: pa.RecordBatch,
) -> dict:
    codec = worker_codec()
    decompress = zstandard.ZstdDecompressor().decompress
    texts = Texts.of(pa.array(list(map(decompress, batch["text"].to_pylist()))))
    word_boundaries = find_word_boundaries(texts)
    boundaries = drop_unsafe_boundaries(
        codec,
        texts,
        word_boundaries,
        find_chunk_boundaries(texts, word_boundaries, chunk_bytes),
    )

    shared_spans = spans_from_arrow(batch["notes"], texts.bounds)
    chunk_idx = np.searchsorted(boundaries, shared_spans.starts, "right") - 1
    reusable_idx = np.flatnonzero(
        (boundaries[chunk_idx] == shared_spans.starts)
        & (boundaries[chunk_idx + 1] == shared_spans.ends)
    )
    needs_encoding = np.ones(len(boundaries) - 1, bool)
    needs_encoding[chunk_idx[reusable_idx]] = False
    new_tokens = codec.encode(
        Texts.of(Texts(texts.data, boundaries).to_arrow().filter(needs_encoding))
    )

    dtype = codec.narrowest_dtype
    reused_tokens = (
        batch["notes"].flatten().field("ids").take(reusable_idx).cast(pa.large_binary())
    )
    order = np.argsort(
        np.concatenate([chunk_idx[reusable_idx], np.flatnonzero(needs_encoding)])
    )
    chunk_tokens = TokenIds.of(
        pa.concat_arrays([reused_tokens, new_tokens.to_arrow(dtype)]).take(order), dtype
    )
    tokens = TokenIds(
        chunk_tokens.ids, chunk_tokens.bounds[np.searchsorted(boundaries, texts.bounds)]
    )
    result = {"n_tokens": np.diff(tokens.bounds), "ids": tokens.to_arrow()}
    return result | {"decoded": codec.decode(tokens)} if decode else result
