"""Pack tokenized documents into training sequences using best-fit decreasing.

A document is split only if it exceeds the sequence length, giving full sequences and one remainder
(Ding et al., "Fewer truncations improve language modeling", 2024). Pieces are sorted by length and
assigned round-robin to partitions (the ``lane`` column), so all partitions have a similar length
distribution. Each partition is packed by one task.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.frames import (
    map_batches,
    unused_column_name,
    text_bytes,
    with_struct_fields,
)
from closebook.llm.texts import Texts, counts_to_bounds, bounds_to_group_ids
from closebook.llm.tokenizer import TEXT_BYTES_PER_BATCH, TokenIds, broadcast_codec
from closebook.operators.ranking import with_row_number
from closebook.runtime import materialize_as_table

PIECES_PER_PARTITION = 25_000

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PLACEMENT_SCHEMA = "piece long, sequence_id long, offset long"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it every ``capacity`` tokens.

    Each piece has a ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, and its ``ids`` as little-endian uint32 values. A null or empty text yields one piece
    containing only ``eos_id``. All rows are tokenized, including those with null or duplicate ids.
    """
    codec = broadcast_codec(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batch: pa.RecordBatch) -> dict:
        tokens = codec().encode(Texts.of(batch["text"]))
        ids = np.insert(tokens.ids, tokens.bounds[1:], eos_id)
        doc_lengths = np.diff(tokens.bounds) + 1
        piece_bounds = counts_to_bounds(-(-doc_lengths // capacity))
        doc_idx = bounds_to_group_ids(piece_bounds)
        start = (np.arange(len(doc_idx)) - piece_bounds[doc_idx]) * capacity
        length = np.minimum(doc_lengths[doc_idx] - start, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": doc_lengths[doc_idx],
            "ids": TokenIds(ids, counts_to_bounds(length)).to_arrow(),
        }

    texts = docs.select("doc_id", text_bytes().alias("text"))
    return map_batches(texts, tokenize_and_split, _PIECE_SCHEMA, TEXT_BYTES_PER_BATCH)


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_lane: int = PIECES_PER_PARTITION
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` within it to each row of ``tokenize_into_pieces``.

    Only ``doc_id``, ``start`` and ``length`` are read and passed through the packing step. Ties in
    length are broken by id. Sequence ids are unique but may have gaps.
    """
    row_id_col = unused_column_name(pieces)
    pieces = materialize_as_table(
        pieces.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    num_pieces, max_length = pieces.agg(F.count("*"), F.max("length")).first()
    if num_pieces and max_length > capacity:
        raise ValueError(
            f"A piece of {max_length} ids does not fit a sequence of {capacity}"
        )
    num_partitions = max(1, math.ceil(num_pieces / pieces_per_lane))

    def pack_partition(key: tuple, partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("rank")
        local_sequence_id, offset = pack_best_fit(
            partition["length"].to_pylist(), capacity
        )
        sequence_id = local_sequence_id * num_partitions + key[0].as_py()
        return pa.table(
            {"piece": partition["piece"], "sequence_id": sequence_id, "offset": offset}
        )

    sizes = pieces.select(F.col(row_id_col).alias("piece"), "doc_id", "start", "length")
    ranked = with_row_number(
        sizes, [], [F.desc("length"), "doc_id", "start", "piece"], "rank"
    )
    partitioned = ranked.select(
        "piece", "length", "rank", (F.col("rank") % num_partitions).alias("lane")
    )
    placements = partitioned.groupBy("lane").applyInArrow(
        pack_partition, _PLACEMENT_SCHEMA
    )
    placement_col = unused_column_name(pieces)
    placements = placements.select(
        F.col("piece").alias(row_id_col),
        F.struct("sequence_id", "offset").alias(placement_col),
    )
    return with_struct_fields(
        pieces.join(placements, row_id_col), F.col(placement_col)
    ).drop(row_id_col, placement_col)


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``capacity`` and the piece ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    ids = F.aggregate(
        pieces["ids"], F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded = F.rpad(ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little")))
    return packed.groupBy("sequence_id").agg(
        padded.alias("ids"), pieces["length"].alias("lengths")
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Run best-fit bin packing in input order and return each piece's sequence id and offset."""
    tree = _CapacitySegmentTree(capacity)
    num_sequences = 0
    placements = np.zeros((2, len(lengths)), np.int64)
    for piece_idx, length in enumerate(lengths):
        sequence_id, remaining = tree.take_tightest(length) or (num_sequences, capacity)
        num_sequences += sequence_id == num_sequences
        placements[:, piece_idx] = sequence_id, capacity - remaining
        if remaining > length:
            tree.add(sequence_id, remaining - length)
    return placements[0], placements[1]


class _CapacitySegmentTree:
    """A max segment tree of open sequences, with one leaf per remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._with_room = [[] for _ in range(self._leaves)]

    def add(self, sequence_id: int, remaining: int) -> None:
        self._with_room[remaining].append(sequence_id)
        self._refresh(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length``; return its id and remaining capacity, or None."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        remaining = node - self._leaves
        sequence_id = self._with_room[remaining].pop()
        self._refresh(remaining)
        return sequence_id, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._largest[node] = remaining if self._with_room[remaining] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )
