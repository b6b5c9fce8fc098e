"""Near-duplicate vector detection using E8 lattice LSH, verified by cosine similarity.

Identical vectors are deduplicated into one node. Nodes that share a lattice cell, directly or by
probing, are candidates, which ``linking`` resolves into verified connected components. Links are
then counted per component, in tiles and without materializing the pairs. Any two vectors within
half the threshold angle of the component's root are guaranteed to be linked, so a dense cluster of
any size takes linear time.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm import linking
from closebook.llm.e8 import LatticeHash
from closebook.llm.frames import map_batches
from closebook.llm.linking import read_tiles
from closebook.operators.joins import join_group_summary
from closebook.runtime import frees_tables, materialize_as_table

_ROUNDING_MARGIN = 1e-9


@frees_tables
def mark_near_vectors(
    vectors: DataFrame,
    min_cosine: float,
    hashing: LatticeHash = LatticeHash(),
    block_bytes: int = linking.BLOCK_BYTES,
) -> DataFrame:
    """Flag near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked if their double-precision cosine similarity is at least ``min_cosine``. There
    are no false positives, but hashing may miss a few links. Null, empty and zero vectors, and
    those with null or non-finite elements, are never linked, nor are vectors of different dimensions.

    The result has one row per input vector. ``component_id`` is the smallest id in the connected
    component, and ``kept`` is true for rows with that id. Null ids sort last, and duplicate rows
    are linked to each other. Only ``vec_id`` and ``embedding`` are read.
    """
    rows_df = vectors.select(
        "vec_id", F.when(_is_valid_embedding(), F.col("embedding")).alias("payload")
    )
    rows_df = rows_df.withColumn(
        "digest", F.unhex(F.sha2(F.to_json(F.struct("payload")), 256))
    )
    distinct_df = rows_df.groupBy("digest").agg(
        F.first("payload").alias("payload"),
        F.min("vec_id").alias("first"),
        F.count("*").alias("rows"),
    )
    nodes_df = distinct_df.withColumn("node", F.monotonically_increasing_id())
    nodes_df = materialize_as_table(
        nodes_df.withColumn("bytes", linking.payload_bytes())
    )

    valid_df = nodes_df.where(F.col("payload").isNotNull())
    valid_df = valid_df.select(
        "node", "payload", "bytes", F.xxhash64("digest").alias("priority")
    )
    schema = "node long, priority long, cells array<long>"
    hashed_df = materialize_as_table(
        map_batches(valid_df, partial(_hash_to_cells, hashing, min_cosine), schema)
    )
    candidates_df = linking.build_candidate_groups(
        hashed_df.select("node", "priority", F.explode("cells").alias("bucket"))
    )
    labels_df = linking.find_verified_components(
        candidates_df, nodes_df, partial(_match_by_cosine, min_cosine), block_bytes
    )

    link_counts_df = _count_links(
        linking.with_components(nodes_df, labels_df), nodes_df, min_cosine, block_bytes
    )
    rows_df = rows_df.select(
        "vec_id", "digest", F.col("payload").isNotNull().alias("is_usable")
    )
    rows_df = join_group_summary(
        rows_df, link_counts_df, "digest", "rows", spread_by="vec_id"
    )
    component_id = (
        F.when(rows_df.is_usable, F.col("least"))
        .otherwise(F.col("vec_id"))
        .cast("long")
    )
    return rows_df.select(
        "vec_id",
        F.when(rows_df.is_usable, F.col("n_links")).otherwise(0).alias("n_links"),
        component_id.alias("component_id"),
        F.equal_null("vec_id", component_id).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    return is_finite & F.exists("embedding", lambda x: x != 0)


def _count_links(
    labelled_df: DataFrame, nodes_df: DataFrame, min_cosine: float, block_bytes: int
) -> DataFrame:
    """Return each digest's row count, links per row and the smallest id in its component."""
    sizes_df = (
        labelled_df.groupBy("component")
        .count()
        .join(nodes_df, F.col("component") == F.col("node"))
    )
    roots_df = materialize_as_table(
        sizes_df.select("component", "count", F.col("payload").alias("root"))
    )
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN
    is_near_root = (F.col("node") == F.col("component")) | (
        _cosine_similarity("payload", "root") >= half_angle_cosine
    )
    members_df = join_group_summary(
        labelled_df, roots_df, "component", "count", spread_by="node"
    )
    members_df = members_df.withColumn("is_inside", is_near_root).drop(
        "payload", "root", "count"
    )
    members_df = materialize_as_table(members_df.withColumnRenamed("component", "unit"))

    totals_df = members_df.groupBy("unit").agg(
        F.count("*").alias("members"),
        F.min("first").alias("least"),
        F.sum("bytes").alias("unit_bytes"),
        F.sum(F.when(members_df.is_inside, members_df.bytes)).alias("inside_bytes"),
        F.sum(F.when(members_df.is_inside, members_df.rows)).alias("inside_rows"),
    )
    members_df = join_group_summary(
        members_df, materialize_as_table(totals_df), "unit", "members", spread_by="node"
    )
    to_compare_df = members_df.where("inside_bytes < unit_bytes").withColumn(
        "tag", F.col("rows")
    )
    tiles_df = linking.tiles(to_compare_df, nodes_df, block_bytes)
    tile_counts_df = map_batches(
        tiles_df, partial(_count_links_in_tiles, min_cosine), "node long, links long"
    )
    tile_counts_df = tile_counts_df.groupBy("node").agg(F.sum("links").alias("links"))

    guaranteed_links = (
        F.when(F.col("is_inside"), F.col("inside_rows")).otherwise(F.col("rows")) - 1
    )
    n_links = (guaranteed_links + F.zeroifnull("links")).alias("n_links")
    link_counts_df = members_df.join(tile_counts_df, "node", "left").select(
        "digest", "rows", "least", n_links
    )
    return materialize_as_table(link_counts_df)


def _cosine_similarity(left: str, right: str) -> Column:
    """Return the cosine similarity of two vector columns, or 0 if it could overflow or underflow.

    Those pairs fall back to the tiled comparison.
    """

    def dot(left_col: str, right_col: str) -> Column:
        products = F.zip_with(left_col, right_col, lambda x, y: x.cast("double") * y)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    squared_norm_product = dot(left, left) * dot(right, right)
    return F.when(
        squared_norm_product.between(1e-150, 1e150),
        dot(left, right) / F.sqrt(squared_norm_product),
    ).otherwise(0)


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale each row by a power of two and return the scaled rows and their L2 norms.

    Power-of-two scaling is exact and prevents overflow.
    """
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors.astype(np.float64), -exponents)
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _match_by_cosine(
    min_cosine: float, left: linking.Payloads, right: linking.Payloads
) -> np.ndarray:
    left_vectors, left_norms = _rescale_vectors(np.array(left))
    right_vectors, right_norms = (
        (left_vectors, left_norms)
        if right is left
        else _rescale_vectors(np.array(right))
    )
    return (
        left_vectors @ right_vectors.T / np.outer(left_norms, right_norms) >= min_cosine
    )


def _hash_to_cells(
    hashing: LatticeHash, min_cosine: float, batch: pa.RecordBatch
) -> dict:
    dimensions = batch["payload"].value_lengths().to_numpy()
    cells = [None] * len(batch)
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        values = batch["payload"].take(rows).flatten().to_numpy()
        vectors, norms = _rescale_vectors(values.reshape(-1, dimension))
        for row, keys in zip(rows, hashing.keys(vectors / norms[:, None], min_cosine)):
            cells[row] = keys
    return {"node": batch["node"], "priority": batch["priority"], "cells": cells}


def _count_links_in_tiles(min_cosine: float, batch: pa.RecordBatch) -> dict:
    nodes, row_counts, tiles = read_tiles(batch)
    link_counts = np.zeros(len(nodes), np.int64)
    for tile in tiles:
        adjacency = _match_by_cosine(min_cosine, tile.left, tile.right)
        if tile.right is tile.left:
            adjacency = np.triu(adjacency, 1)
        link_counts[tile.left_rows] += adjacency @ row_counts[tile.right_rows]
        link_counts[tile.right_rows] += row_counts[tile.left_rows] @ adjacency
    return {"node": nodes[link_counts > 0], "links": link_counts[link_counts > 0]}
