"""Find connected components of nodes that share links, using randomised contraction.

Each iteration merges every node into its neighbour with the smallest hash and drops links that no
longer connect two nodes. A link's nodes are merged without generating pairwise edges, and reseeding
the hash shortens any path by a constant factor per iteration (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.joins import lookup_join
from closebook.runtime import materialize, materialize_as_table


def connected_components(links: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` that shares a ``link`` with another node.

    ``links`` must have distinct rows, and is read more than once.
    """
    mappings = []
    while not (active_links := _with_leaders(links, seed=len(mappings))).isEmpty():
        representative = F.min(F.struct("rank", "leader"))["leader"].alias("component")
        mappings.append(active_links.groupBy("node").agg(representative))
        joined = lookup_join(
            active_links, mappings[-1], ["node"], "inner", spread_by="link"
        )
        relabelled = joined.select(F.col("component").alias("node"), "link")
        links = materialize_as_table(relabelled.distinct())

    if not mappings:
        return active_links.select("node", F.col("leader").alias("component"))
    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        labels = lookup_join(
            mapping, final_labels, ["component"], "left", spread_by="node"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return labels


def _with_leaders(links: DataFrame, seed: int) -> DataFrame:
    """Keep links with multiple nodes and add ``leader``, the node with the lowest hash ``rank``."""
    ranked_node = F.struct(
        F.xxhash64("node", F.lit(seed)).alias("rank"), F.col("node").alias("leader")
    )
    link_stats = links.groupBy("link").agg(
        F.min(ranked_node).alias("least"), F.count("*").alias("nodes")
    )
    shared_links = link_stats.where(F.col("nodes") > 1).select("link", "least.*")
    return materialize(
        lookup_join(links, shared_links, ["link"], "inner", spread_by="node")
    )
