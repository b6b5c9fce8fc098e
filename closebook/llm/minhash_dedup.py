"""Near-duplicate document detection using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for every hash table. Here each document gets a few
small *collections* of minhashes, and each pair of collections forms the key of one table (Andoni
and Indyk, 2005), so hashing cost grows with the square root of the number of tables. Each
collection hashes to a *half-key*. Half-keys unique to one document cannot produce a bucket
collision, so they are dropped before pairing.

Documents with identical shingle sets collapse into one node. Candidates are verified against their
full sets of 64-bit shingle hashes; see ``linking`` for how large groups are handled.
"""

from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm import frames, linking
from closebook.llm.frames import KEY_COLUMNS, KEY_SCHEMA
from closebook.llm.texts import (
    Texts,
    counts_to_bounds,
    change_mask,
    bounds_to_group_ids,
    rolling_hashes,
    splitmix64_mix,
)
from closebook.operators.joins import join_group_summary
from closebook.runtime import frees_tables, materialize_as_table

_SIGNATURE_SCHEMA = (
    f"{KEY_SCHEMA}, doc_id long, n_shingles long, digest binary, halves array<long>"
)
_SHINGLES_PER_PRODUCT = 2_048


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash settings. Documents match if their Jaccard similarity is at least ``percent`` / 100.

    ``miss_rate`` is the false negative rate at the threshold; it is far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-5
    hashes_per_collection: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100 and self.shingle_words > 0 and self.miss_rate > 0
        ):
            raise ValueError(f"Not a usable similarity: {self}")

    @property
    def collections(self) -> int:
        """The minimum number of collections such that P(fewer than two match) <= ``miss_rate``."""
        match_prob = (self.percent / 100) ** self.hashes_per_collection

        def miss_prob(n: int) -> float:
            return (1 - match_prob) ** n + n * match_prob * (1 - match_prob) ** (n - 1)

        return next(n for n in count(2) if miss_prob(n) <= self.miss_rate)


def mark_near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    block_bytes: int = linking.BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle width
    yields a single shingle of all its words; a null or blank text yields none and never matches.
    ``component_id`` is the smallest id in the connected component, and ``kept`` is true when it
    equals ``doc_id``. Null ids sort last. Rows with the same id match only if their texts do. Only
    ``doc_id`` and ``text`` are read.
    """
    labeled = _find_component_representatives(docs, similarity, block_bytes)
    marked = labeled.select(
        "doc_id", "n_shingles", F.col("least.doc_id").alias("component_id")
    )
    return marked.withColumn("kept", F.equal_null("doc_id", "component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id. Columns are unchanged."""
    labeled = _find_component_representatives(docs, similarity, linking.BLOCK_BYTES)
    representatives = labeled.where("doc = least.doc AND variant = least.variant")
    return frames.select_unique_docs_by_key(docs, representatives)


@frees_tables
def _find_component_representatives(
    docs: DataFrame, similarity: MinHashConfig, block_bytes: int
) -> DataFrame:
    """Label each document with the key and id of its component's representative (``least``)."""
    texts = frames.get_keyed_texts(docs, "doc_id")
    signatures = materialize_as_table(
        frames.map_batches(
            texts, partial(_compute_signatures, similarity), _SIGNATURE_SCHEMA
        )
    )
    row_key = F.struct(*KEY_COLUMNS, "doc_id")
    distinct_signatures = signatures.groupBy("digest").agg(
        F.min(row_key).alias("first"),
        F.first("halves").alias("halves"),
        F.count("*").alias("rows"),
    )
    nodes = materialize_as_table(
        distinct_signatures.withColumn("node", F.monotonically_increasing_id())
    )

    candidates = linking.build_candidate_groups(_assign_lsh_buckets(nodes))
    candidate_keys = nodes.join(candidates, "node", "left_semi").select(
        "first.doc", "first.variant", "node"
    )
    candidate_texts = (
        frames.get_keyed_texts(docs)
        .join(candidate_keys, list(KEY_COLUMNS))
        .dropDuplicates(list(KEY_COLUMNS))
    )
    payloads = frames.map_batches(
        candidate_texts,
        partial(_compute_shingle_payloads, similarity),
        "node long, payload array<long>",
    )
    payloads = materialize_as_table(
        payloads.withColumn("bytes", linking.payload_bytes())
    )
    candidates = _prune_candidates(candidates, payloads, similarity.percent)
    matcher = partial(similar_sets, similarity.percent)
    labels = linking.find_verified_components(
        candidates, payloads, matcher, block_bytes
    )

    nodes = linking.with_components(nodes.drop("halves"), labels)
    representatives = nodes.groupBy("component").agg(
        F.min("first").alias("least"), F.count("*").alias("nodes")
    )
    nodes = join_group_summary(
        nodes,
        materialize_as_table(representatives),
        "component",
        "nodes",
        spread_by="node",
    )
    nodes = materialize_as_table(nodes.select("digest", "rows", "least"))
    labeled = join_group_summary(
        signatures.drop("halves"), nodes, "digest", "rows", spread_by="doc"
    )
    return labeled.withColumn(
        "least", F.when(F.col("n_shingles") > 0, labeled.least).otherwise(row_key)
    )


def _assign_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Assign a ``bucket`` per pair of shared half-keys. Frequent half-keys raise leader priority."""
    half_keys = nodes.select(
        "node", F.hash("digest").alias("draw"), F.explode("halves").alias("half")
    )
    shared_keys = materialize_as_table(
        half_keys.groupBy("half").count().where(F.col("count") > 1)
    )
    per_node = (
        join_group_summary(half_keys, shared_keys, "half", "count", spread_by="node")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list("half")).alias("halves"),
            (F.sum("count") + F.min("draw") / 2**33).alias("priority"),
        )
    )
    per_node = materialize_as_table(per_node.where(F.size("halves") > 1))
    exploded = per_node.select("*", F.posexplode("halves").alias("place", "first"))
    second_half = F.explode(
        F.slice("halves", F.col("place") + 2, F.size("halves"))
    ).alias("second")
    bucket = F.xxhash64("first", "second").alias("bucket")
    return exploded.select("node", "priority", "first", second_half).select(
        "node", "priority", bucket
    )


def _prune_candidates(
    candidates: DataFrame, payloads: DataFrame, percent: int
) -> DataFrame:
    """Drop candidates whose upper bound on Jaccard similarity is below the threshold.

    A shingle unique to one candidate can only increase the union. This linear-time filter has no
    false negatives and removes most of a large group caused by boilerplate or loosely similar copies.
    """
    shingles = payloads.select("node", F.explode("payload").alias("shingle"))
    doc_freqs = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("n")
    )
    unique_counts = (
        doc_freqs.where("n = 1").groupBy("node").agg(F.count("*").alias("private"))
    )
    sizes = payloads.select("node", F.size("payload").cast("long").alias("size"))
    candidate_stats = materialize_as_table(
        candidates.join(sizes, "node").join(unique_counts, "node", "left")
    )
    group_stats = candidate_stats.groupBy("unit").agg(
        F.min("size").alias("smallest"), F.count("*").alias("n")
    )
    candidate_stats = join_group_summary(
        candidate_stats,
        materialize_as_table(group_stats),
        "unit",
        "n",
        spread_by="node",
    )

    unique_counts = F.zeroifnull("private")
    max_overlap = F.col("size") - unique_counts
    can_match = 100 * max_overlap >= percent * (
        unique_counts + F.greatest("smallest", max_overlap)
    )
    return materialize_as_table(
        candidate_stats.where(can_match).select(candidates.columns)
    )


def shingle_sets(texts: Texts, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    texts = texts.ascii_lower()
    words = texts.words()
    word_counts = np.diff(words.bounds)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    hashes = np.insert(
        texts.hashes(words.starts, words.ends), words.bounds[1:].repeat(padding), 0
    )
    shingles = splitmix64_mix(rolling_hashes(hashes, width)).view(np.int64)
    sets = []
    for start, end in pairwise(counts_to_bounds(word_counts + padding).tolist()):
        doc_shingles = np.sort(shingles[start : max(start, end - width + 1)])
        sets.append(doc_shingles[change_mask(doc_shingles)])
    return sets


def similar_sets(
    percent: int, left: linking.Payloads, right: linking.Payloads
) -> np.ndarray:
    """Return a mask of the (left, right) pairs with Jaccard similarity >= ``percent`` / 100."""
    sets = left if right is left else left + right
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    rows = bounds_to_group_ids(counts_to_bounds(sizes))[is_shared]
    columns = counts_to_bounds(doc_freqs > 1)[shingle_ids[is_shared]]

    overlap = np.zeros((len(left), len(right)), np.int64)
    num_shared = np.count_nonzero(doc_freqs > 1)
    for chunk_start in range(0, num_shared, _SHINGLES_PER_PRODUCT):
        incidence = np.zeros(
            (len(sets), min(num_shared - chunk_start, _SHINGLES_PER_PRODUCT)),
            np.float32,
        )
        in_chunk = (columns >= chunk_start) & (
            columns < chunk_start + _SHINGLES_PER_PRODUCT
        )
        incidence[rows[in_chunk], columns[in_chunk] - chunk_start] = 1
        overlap += (incidence[: len(left)] @ incidence[-len(right) :].T).astype(
            np.int64
        )
    return 100 * overlap >= percent * (
        sizes[: len(left), None] + sizes[-len(right) :] - overlap
    )


def _compute_signatures(similarity: MinHashConfig, batch: pa.RecordBatch) -> dict:
    sets = shingle_sets(Texts.of(batch["text"]), similarity.shingle_words)
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets).astype(np.uint32)
    starts = counts_to_bounds(sizes)[:-1][sizes > 0]
    shape = similarity.collections, similarity.hashes_per_collection
    multipliers = np.random.default_rng(similarity.seed).integers(
        0, 2**32, shape, np.uint32
    )

    half_keys = np.zeros((len(starts), len(multipliers)), np.uint64)
    for collection_idx, collection in enumerate(multipliers | 1):
        half_key = np.full(len(starts), collection_idx << 32, np.uint64)
        for multiplier in collection:
            half_key = splitmix64_mix(
                half_key ^ np.minimum.reduceat(shingles * multiplier, starts)
            )
        half_keys[:, collection_idx] = half_key
    bounds = counts_to_bounds((sizes > 0) * len(multipliers))
    return {name: batch[name] for name in (*KEY_COLUMNS, "doc_id")} | {
        "n_shingles": sizes,
        "digest": [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets],
        "halves": pa.ListArray.from_arrays(bounds, half_keys.ravel().view(np.int64)),
    }


def _compute_shingle_payloads(similarity: MinHashConfig, batch: pa.RecordBatch) -> dict:
    sets = shingle_sets(Texts.of(batch["text"]), similarity.shingle_words)
    return {"node": batch["node"], "payload": sets}
