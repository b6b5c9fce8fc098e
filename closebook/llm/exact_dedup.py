"""Exact deduplication with Patricia tries.

Each input task first combines its own duplicates in a trie, so a text that makes up a third of the
corpus is shuffled once per task. Texts are then partitioned by length and content hash and inserted
in full into one trie per partition, whose terminals keep the smallest identifier. Equality is
therefore decided on all bytes. A trie that exceeds its memory budget spills subtrees to the shared
folder, and these are repartitioned more finely and finalized in a later pass.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.frames import (
    BATCH_BYTES,
    ddl_to_arrow_schema,
    unused_column_name,
    text_bytes,
)
from closebook.llm.patricia import PatriciaTrie, Terminal
from closebook.operators.joins import join_group_summary
from closebook.runtime import materialize_as_table

TRIE_BYTES = 64 << 20

KeepStrategy = Literal["smallest", "largest"]
_KEEP_STRATEGY_SIGNS = {"smallest": 1, "largest": -1}
# A pending group carries its text; a finalized group carries its digest instead.
_GROUP_SCHEMA = "text binary, text_sha256 string, keep_id long, group_size long"
_ROW_BYTES = 200


def mark_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest", trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Texts are compared byte for byte, with null treated as empty. Exactly one row of each group is
    kept, even if that row is repeated: the one with the smallest or largest id, depending on
    ``keep``. A null id is kept only if its group has no other id. Only ``doc_id`` and ``text`` are
    read.
    """
    groups = get_duplicate_groups(docs, keep, trie_bytes)
    rows = docs.select("doc_id", F.sha2(text_bytes(), 256).alias("text_sha256"))
    rows = join_group_summary(
        rows, groups, "text_sha256", "group_size", spread_by="doc_id"
    )
    rows = materialize_as_table(rows.withColumn("row", F.monotonically_increasing_id()))

    candidates = rows.where(
        (F.col("group_size") > 1) & F.equal_null("doc_id", "keep_id")
    )
    canonical_rows = candidates.groupBy("text_sha256").agg(F.min("row").alias("row"))
    is_kept = (F.col("group_size") == 1) | F.col("won").isNotNull()
    return rows.join(
        canonical_rows.select("row", F.lit(True).alias("won")), "row", "left"
    ).select("doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest", trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with all their columns unchanged."""
    key_col = unused_column_name(docs)
    groups = get_duplicate_groups(docs, keep, trie_bytes)
    join_key = F.struct(
        F.sha2(text_bytes(), 256).alias("text_sha256"),
        F.col("doc_id").cast("long").alias("keep_id"),
    )
    keys_to_keep = groups.select(F.struct("text_sha256", "keep_id").alias(key_col))
    matched_docs = docs.withColumn(key_col, join_key).join(
        keys_to_keep, key_col, "left_semi"
    )
    return matched_docs.dropDuplicates([key_col]).drop(key_col)


def get_duplicate_groups(
    docs: DataFrame, keep: KeepStrategy, trie_bytes: int
) -> DataFrame:
    """Return one row per distinct text, with ``text_sha256``, ``keep_id`` and ``group_size``."""
    if keep not in _KEEP_STRATEGY_SIGNS:
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")

    def apply_trie_step(groups: DataFrame, step) -> DataFrame:
        map_fn = partial(
            _run_trie_step,
            partial(step, trie_bytes),
            _KEEP_STRATEGY_SIGNS[keep],
            ddl_to_arrow_schema(_GROUP_SCHEMA),
        )
        return groups.mapInArrow(map_fn, _GROUP_SCHEMA)

    singleton_groups = docs.select(
        text_bytes().alias("text"),
        F.col("doc_id").alias("keep_id"),
        F.lit(1).alias("group_size"),
    )
    pending = apply_trie_step(singleton_groups, _combine_duplicates)
    finalized = []
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while num_partitions:
        content_hash = F.xxhash64(F.lit(len(finalized)), "text")
        partitioned = pending.repartition(
            num_partitions, F.length("text"), content_hash
        )
        pass_result = materialize_as_table(
            apply_trie_step(partitioned, _finalize_groups)
        )
        finalized.append(
            pass_result.where(F.col("text_sha256").isNotNull()).drop("text")
        )
        pending = pass_result.where(F.col("text").isNotNull())
        spilled_bytes = F.zeroifnull(F.sum(F.length("text") + _ROW_BYTES))
        num_partitions = pending.agg(F.ceil(2 * spilled_bytes / trie_bytes)).first()[0]
    return reduce(DataFrame.unionByName, finalized)


def _combine_duplicates(
    trie_bytes: int, entries: Iterable[tuple[bytes, Terminal]]
) -> Iterator[tuple]:
    """Combine duplicates within one task (map-side), without finalizing any group."""
    trie = PatriciaTrie()
    for text, terminal in entries:
        trie.insert(text, terminal)
        if trie.size > trie_bytes:
            yield from ((*item, False) for item in trie.items())
            trie = PatriciaTrie()
    yield from ((*item, False) for item in trie.items())


def _finalize_groups(
    trie_bytes: int, entries: Iterable[tuple[bytes, Terminal]]
) -> Iterator[tuple]:
    """Finalize the groups of a partition, except those in subtrees that had to be spilled."""
    trie = PatriciaTrie()
    for text, terminal in entries:
        if not trie.insert(text, terminal):
            yield text, terminal, False
        yield from ((*item, False) for item in trie.spill(trie_bytes))
    yield from ((*item, True) for item in trie.items())


def _run_trie_step(
    step, sign: int, layout: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run ``step`` over Arrow batches, encoding ids so that the id to keep sorts first."""

    def iter_entries() -> Iterator[tuple[bytes, Terminal]]:
        for batch in batches:
            ids = batch["keep_id"].to_pylist()
            sizes = batch["group_size"].to_pylist()
            for text, doc_id, size in zip(batch["text"], ids, sizes):
                yield text.as_py(), Terminal(
                    (doc_id is None, sign * (doc_id or 0)), size
                )

    rows, buffered_bytes = [], 0
    for text, ((is_null, rank), size), is_finalized in step(iter_entries()):
        row = {"keep_id": None if is_null else sign * rank, "group_size": size}
        row |= (
            {"text_sha256": hashlib.sha256(text).hexdigest()}
            if is_finalized
            else {"text": text}
        )
        rows.append(row)
        buffered_bytes += len(text) + _ROW_BYTES
        if buffered_bytes > BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, layout)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, layout)
