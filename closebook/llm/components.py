"""Connected components of a large edge list with integer node ids.

Each task contracts its partition's edges into star graphs, which resolves most of a near-duplicate
graph in one pass. Components that span partitions are merged by pointer jumping, which halves the
depth of every tree in each iteration.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.joins import join_group_summary
from closebook.runtime import frees_tables, materialize_as_table

EDGE_SCHEMA = "node long, component long"
EDGES_PER_TASK = 1_000_000


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> dict[str, np.ndarray]:
    """Contract edges into stars, pointing each non-root node to its component's smallest node."""
    node_ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(node_ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parent != np.arange(len(node_ids))
    return {"node": node_ids[is_child], "component": node_ids[parent[is_child]]}


@frees_tables
def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each linked ``node`` with the smallest node id in its ``component``.

    The smallest node itself is omitted from the result.
    """
    links = materialize_as_table(links)
    num_partitions = max(1, math.ceil(links.count() / links_per_task))
    links = links.coalesce(num_partitions)
    while True:
        links = materialize_as_table(
            links.mapInArrow(_contract_partition_edges, EDGE_SCHEMA)
        )
        parents_df = links.select(
            F.col("node").alias("component"), F.col("component").alias("above")
        )
        endpoints_df = parents_df.unionByName(
            links.select("component"), allowMissingColumns=True
        )
        node_stats_df = endpoints_df.groupBy("component").agg(
            F.min("above").alias("above"), F.count("*").alias("mentions")
        )
        unresolved_df = materialize_as_table(
            node_stats_df.where("above IS NOT NULL AND mentions > 1")
        )
        if unresolved_df.isEmpty():
            return links
        joined_df = join_group_summary(
            links, unresolved_df, "component", "mentions", "node", "left"
        )
        links = joined_df.select(
            "node", F.coalesce("above", "component").alias("component")
        )
        links = links.repartition(num_partitions, "node")


def _contract_partition_edges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        links = pa.Table.from_batches(batches)
        yield pa.record_batch(
            to_star_edges(links["node"].to_numpy(), links["component"].to_numpy())
        )
