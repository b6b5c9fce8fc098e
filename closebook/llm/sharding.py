"""Sharding as vector bin packing over bytes, tokens and rows.

Each group of identical texts is one item, assigned to the shard whose residual capacity has the
highest dot product with it (Panigrahy et al., "Heuristics for vector bin packing", 2011). The few
heavy items are packed in a single task, largest first. The rest are hash-partitioned by size class
into *lanes*, and each lane is packed into its proportional share of the remaining capacity.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.frames import unused_column_name, text_bytes, with_struct_fields
from closebook.operators.joins import join_group_summary
from closebook.operators.ranking import with_row_number
from closebook.runtime import materialize_as_table

GROUPS_PER_PARTITION_AND_SHARD = 2_000

_LOAD_COLUMNS = ("bytes", "tokens", "rows")
# An item is heavy if any of its loads exceeds 1/250 of a shard, so there are under 750 per shard.
_HEAVY_PARTS = 250
_SIZE_CLASS_RATIO = 64.0
_SWEEP_ITEMS_PER_SHARD = 16
_PLACEMENT_SCHEMA = "group binary, bytes long, tokens long, rows long, shard int"


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    carry: Sequence[Column | str] = ("*",),
    token_count: Column | None = None,
    groups_per_lane: int | None = None,
) -> DataFrame:
    """Return the ``carry`` columns of each document, plus its ``size``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 length plus one. ``slot`` is a 0-based row number within the shard,
    unrelated to the input order. ``token_count`` defaults to the word count; a null count is 0.
    Identical texts (null is treated as empty) always share a shard, so an oversized group overfills
    its shard and the remaining data is balanced across the others. Bytes take priority: a shard is
    eligible only while it has capacity for an item's bytes. Ids are only used to order identical
    texts, and may be null or duplicated.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    token_count = (
        F.regexp_count("text", F.lit(r"\S+")) if token_count is None else token_count
    )
    rows = materialize_as_table(
        docs.select(
            F.struct(*carry).alias("carried"),
            "doc_id",
            F.unhex(F.sha2(text_bytes(), 256)).alias("group"),
            (F.length(text_bytes()).cast("long") + 1).alias("size"),
            F.greatest(token_count, F.lit(0)).cast("long").alias("tokens"),
        )
    )
    loads = [F.sum("size"), F.sum("tokens"), F.count("*")]
    groups = materialize_as_table(
        rows.groupBy("group").agg(*loads).toDF("group", *_LOAD_COLUMNS)
    )
    assignments = _assign_groups_to_shards(
        groups,
        num_shards,
        groups_per_lane or GROUPS_PER_PARTITION_AND_SHARD * num_shards,
    )

    rows = materialize_as_table(
        join_group_summary(rows, assignments, "group", "rows", spread_by="doc_id")
    )
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    numbered = with_row_number(rows, ["shard"], ["group", "doc_id", "row"], "number")
    temp_name = unused_column_name(numbered.select("carried.*"))
    placement = F.struct("size", "shard", (F.col("number") - 1).alias("slot")).alias(
        temp_name
    )
    return with_struct_fields(
        numbered.select("carried.*", placement), F.col(temp_name)
    ).drop(temp_name)


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write all documents to new ``shard=N`` Parquet partitions. A shard may span several tasks."""
    sorted_docs = assign_shards(docs, num_shards).sortWithinPartitions("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(path)


def _assign_groups_to_shards(
    groups: DataFrame, num_shards: int, groups_per_lane: int
) -> DataFrame:
    sums = [F.zeroifnull(F.sum(name)) for name in _LOAD_COLUMNS]
    num_groups, *totals = groups.agg(F.count("*"), *sums).first()
    weight = F.greatest(
        *(F.col(name) / max(total, 1) for name, total in zip(_LOAD_COLUMNS, totals))
    )
    is_heavy, totals = weight * num_shards * _HEAVY_PARTS > 1, np.array(totals, float)

    def pack_heavy_groups(items: pa.Table) -> pa.Table:
        return _pack_into_shards(items, np.tile(totals / num_shards, (num_shards, 1)))

    heavy = (
        groups.where(is_heavy)
        .groupBy(F.lit("all"))
        .applyInArrow(pack_heavy_groups, _PLACEMENT_SCHEMA)
    )
    heavy = materialize_as_table(heavy)
    used_capacity = np.zeros((num_shards, len(_LOAD_COLUMNS)))
    for shard, *loads in heavy.groupBy("shard").sum(*_LOAD_COLUMNS).collect():
        used_capacity[shard] = loads
    shares = np.column_stack(
        [_water_fill_shares(*load) for load in zip(used_capacity.T, totals)]
    )

    def pack_lane(key: tuple, items: pa.Table) -> pa.Table:
        capacity = shares * _to_load_matrix(items).sum(axis=0)
        num_sweeps = math.ceil(len(items) / (_SWEEP_ITEMS_PER_SHARD * num_shards))
        return _pack_into_shards(items, capacity, num_sweeps, key[0].as_py())

    # At most 1 in 64 items can have 64x the average weight, so larger classes need fewer lanes.
    size_class = F.floor(
        F.log(_SIZE_CLASS_RATIO, F.greatest(weight * num_groups, F.lit(1)))
    )
    num_lanes = F.ceil(
        max(num_groups, 1) / groups_per_lane / F.pow(_SIZE_CLASS_RATIO, size_class)
    )
    light = groups.where(~is_heavy).withColumns(
        {"lane": F.pmod(F.xxhash64("group"), num_lanes), "size_class": size_class}
    )
    packed_light = light.groupBy("lane", "size_class").applyInArrow(
        pack_lane, _PLACEMENT_SCHEMA
    )
    return materialize_as_table(
        packed_light.union(heavy).select("group", "rows", "shard")
    )


def _to_load_matrix(items: pa.Table) -> np.ndarray:
    return np.column_stack([items[name].to_numpy() for name in _LOAD_COLUMNS]).astype(
        float
    )


def _pack_into_shards(
    items: pa.Table, capacity: np.ndarray, num_sweeps: int = 1, first_shard: int = 0
) -> pa.Table:
    """Assign each item a ``shard``. Ties go to ``first_shard``, which callers vary to avoid skew.

    Each sweep processes items in descending size. Multiple sweeps let a shard that is short on
    rows, but not on bytes, take small items before its byte capacity is exhausted.
    """
    items = items.select(["group", *_LOAD_COLUMNS])
    items = items.sort_by([("bytes", "descending"), ("group", "ascending")])
    items = items.take(np.argsort(np.arange(len(items)) % num_sweeps, kind="stable"))
    bin_ids = place_by_dot_product(
        _to_load_matrix(items), np.roll(capacity, -first_shard, axis=0)
    )
    return items.append_column(
        "shard", pa.array((bin_ids + first_shard) % len(capacity), pa.int32())
    )


def place_by_dot_product(loads: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Return a bin index for each row of ``loads``, among the bins that fit its first component.

    Falls back to the bin with the most remaining capacity if none fits. Each component is
    normalized by its total capacity.
    """
    scale = np.maximum(capacity.sum(axis=0), 1)
    residual = capacity / scale
    bin_ids = np.zeros(len(loads), np.int64)
    for i, load in enumerate(loads / scale):
        available = residual[:, 0]
        eligible = available >= min(load[0], available.max())
        bin_ids[i] = np.where(eligible, residual @ load, -np.inf).argmax()
        residual[bin_ids[i]] -= load
    return bin_ids


def _water_fill_shares(used: np.ndarray, total: float) -> np.ndarray:
    """Return each bin's share of the remaining load, equalizing the least-loaded bins."""
    remaining = total - used.sum()
    level = ((remaining + np.cumsum(np.sort(used))) / np.arange(1, len(used) + 1)).min()
    return np.maximum(level - used, 0) / max(remaining, 1)
