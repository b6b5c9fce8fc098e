"""Build verified connected components from hash buckets without enumerating each bucket's pairs.

Every bucket has a *leader*, and all members of the buckets it leads form its *candidate group* (the
``unit`` column), so each candidate pair lies within some group. First every node is verified
against the leader with which it shares the most buckets, which links a large cluster of near
duplicates in linear work. A group that then lies in one component needs no further comparison. The
others are compared exactly, in *tiles* of bounded size that skip the pairs within the group's
largest component and return only spanning edges.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.components import EDGE_SCHEMA, connected_components, to_star_edges
from closebook.llm.frames import map_batches
from closebook.llm.texts import counts_to_bounds
from closebook.operators.joins import join_group_summary
from closebook.runtime import materialize_as_table

BLOCK_BYTES = 1 << 20

Payloads = list[np.ndarray]
# Returns a boolean matrix indicating which left payloads match which right payloads.
Matcher = Callable[[Payloads, Payloads], np.ndarray]

_MIN_ITEM_BYTES = 1 << 10


class Tile(NamedTuple):
    """Row indices and payloads of two blocks of members to compare. They may be the same block."""

    left_rows: np.ndarray
    right_rows: np.ndarray
    left: Payloads
    right: Payloads


def payload_bytes() -> Column:
    """Estimate an item's size in a block. The floor caps a block's members, and so its pairs."""
    return F.greatest(8 * F.size("payload").cast("long"), F.lit(_MIN_ITEM_BYTES))


def build_candidate_groups(memberships: DataFrame) -> DataFrame:
    """Return each leader (``unit``) and member ``node``, with their number of shared ``buckets``.

    ``memberships`` has ``node``, ``bucket`` and ``priority``, and is read twice. A bucket's leader
    is its highest-priority member.
    """
    bucket_stats = memberships.groupBy("bucket").agg(
        F.max_by("node", "priority").alias("unit"), F.count("*").alias("members")
    )
    shared_buckets = materialize_as_table(bucket_stats.where(F.col("members") > 1))
    with_leaders = join_group_summary(
        memberships, shared_buckets, "bucket", "members", spread_by="node"
    )
    return materialize_as_table(
        with_leaders.groupBy("unit", "node").agg(F.count("*").alias("buckets"))
    )


def find_verified_components(
    members: DataFrame,
    items: DataFrame,
    matcher: Matcher,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the components of the edges that ``matcher`` confirms within each group of ``members``.

    ``items`` is a materialized table of ``node``, an array ``payload`` and its ``payload_bytes`` as
    ``bytes``. The result has the same format as that of ``connected_components``.
    """
    closest_leaders = (
        members.where("node != unit")
        .groupBy("node")
        .agg(F.max_by("unit", F.struct("buckets", "unit")).alias("unit"))
    )
    candidates = closest_leaders.join(items.select("node", "payload", "bytes"), "node")
    leaders = (
        closest_leaders.groupBy("unit")
        .count()
        .join(items, F.col("unit") == F.col("node"))
    )
    leaders = leaders.select("unit", "count", F.col("payload").alias("leading"))
    pairs = join_group_summary(
        candidates, materialize_as_table(leaders), "unit", "count", spread_by="node"
    )
    labels = connected_components(
        map_batches(pairs, partial(_link_pairs, matcher), EDGE_SCHEMA)
    )

    unresolved_tiles = tiles(
        _get_unresolved_groups(members, items, labels, block_bytes), items, block_bytes
    )
    tile_edges = map_batches(
        unresolved_tiles, partial(_link_tiles, matcher), EDGE_SCHEMA
    )
    return connected_components(labels.unionByName(tile_edges))


def with_components(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``node``, defaulting to the node itself if it has no label."""
    labelled = nodes.join(labels, "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _get_unresolved_groups(
    members: DataFrame, items: DataFrame, labels: DataFrame, block_bytes: int
) -> DataFrame:
    """Return the members of candidate groups that span multiple components.

    In a group larger than one block, ``is_inside`` flags the members of the largest component.
    """
    member_sizes = members.select("unit", "node").join(
        items.select("node", "bytes"), "node"
    )
    members = materialize_as_table(with_components(member_sizes, labels))
    component_stats = members.groupBy("unit", "component").agg(
        F.sum("bytes").alias("bytes"), F.count("*").alias("members")
    )
    group_stats = component_stats.groupBy("unit").agg(
        F.max_by("component", "bytes").alias("main"),
        F.max("bytes").alias("main_bytes"),
        F.sum("bytes").alias("unit_bytes"),
        F.sum("members").alias("members"),
    )
    unresolved = materialize_as_table(group_stats.where("main_bytes < unit_bytes"))
    is_large = F.col("unit_bytes") > block_bytes
    return join_group_summary(
        members, unresolved, "unit", "members", spread_by="node"
    ).select(
        "unit",
        "node",
        F.col("component").alias("tag"),
        (is_large & (F.col("component") == F.col("main"))).alias("is_inside"),
        F.when(is_large, F.col("main_bytes")).otherwise(0).alias("inside_bytes"),
        "unit_bytes",
    )


def tiles(members: DataFrame, items: DataFrame, block_bytes: int) -> DataFrame:
    """Build bounded-size tiles, one per row, that cover each pair of a group's members once.

    Pairs in which both members are flagged ``is_inside`` are skipped. ``members`` has ``unit``,
    ``node``, a caller-defined ``tag``, ``is_inside``, and the group's ``inside_bytes`` and
    ``unit_bytes``. Read the result with ``read_tiles``.
    """
    inner_blocks = F.ceil(F.col("inside_bytes") / block_bytes)
    outer_blocks = F.ceil((F.col("unit_bytes") - F.col("inside_bytes")) / block_bytes)
    is_inside = F.col("is_inside")
    node_hash = F.xxhash64("node")
    block = F.when(is_inside, outer_blocks + F.pmod(node_hash, inner_blocks)).otherwise(
        F.pmod(node_hash, outer_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_inside, outer_blocks).otherwise(outer_blocks + inner_blocks) - 1,
    )
    replicated = members.select(
        "unit",
        "node",
        "tag",
        block.alias("block"),
        F.explode(partner_blocks).alias("partner"),
    )
    side = F.signum(F.col("block") - F.col("partner")).cast("int").alias("side")
    member = F.struct("node", "tag", side, "payload")
    return (
        replicated.join(items.select("node", "payload", "bytes"), "node")
        .groupBy("unit", F.least("block", "partner"), F.greatest("block", "partner"))
        .agg(F.collect_list(member).alias("members"), F.sum("bytes").alias("bytes"))
        .select("members", "bytes")
    )


def read_tiles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, Iterator[Tile]]:
    """Return the nodes and tags of all members in a batch, and the tiles that they form."""
    members = batch["members"].flatten()
    sides = members.field("side").to_numpy()
    payloads = _to_numpy_arrays(members.field("payload"))

    def build_tile(rows: np.ndarray) -> Tile:
        left_rows = rows[sides[rows] <= 0]
        right_rows = rows[sides[rows] >= 0]
        left = [payloads[row] for row in left_rows]
        if sides[rows[0]] == 0:
            return Tile(left_rows, left_rows, left, left)
        return Tile(left_rows, right_rows, left, [payloads[row] for row in right_rows])

    bounds = counts_to_bounds(batch["members"].value_lengths().to_numpy())
    all_tiles = (build_tile(np.arange(start, end)) for start, end in pairwise(bounds))
    non_empty_tiles = (tile for tile in all_tiles if tile.left and tile.right)
    return (
        members.field("node").to_numpy(),
        members.field("tag").to_numpy(),
        non_empty_tiles,
    )


def _to_numpy_arrays(lists: pa.Array) -> Payloads:
    values = lists.flatten().to_numpy()
    bounds = counts_to_bounds(lists.value_lengths().to_numpy())
    return [values[start:end] for start, end in pairwise(bounds.tolist())]


def _link_pairs(matcher: Matcher, batch: pa.RecordBatch) -> dict:
    pairs = zip(_to_numpy_arrays(batch["payload"]), _to_numpy_arrays(batch["leading"]))
    is_match = np.array([matcher([left], [right])[0, 0] for left, right in pairs])
    return to_star_edges(
        batch["node"].to_numpy()[is_match], batch["unit"].to_numpy()[is_match]
    )


def _link_tiles(matcher: Matcher, batch: pa.RecordBatch) -> dict:
    _, components, batch_tiles = read_tiles(batch)
    edges = [np.zeros((2, 0), np.int64)]
    for tile in batch_tiles:
        left, right = np.nonzero(matcher(tile.left, tile.right))
        edges.append(
            components[np.stack([tile.left_rows[left], tile.right_rows[right]])]
        )
    return to_star_edges(*np.concatenate(edges, axis=1))
