import random
from collections import Counter
from itertools import combinations

import pytest

from closebook.llm.components import connected_components
from closebook.llm.minhash_dedup import MinHashConfig, mark_near_duplicates
from tests.llm.corpus import (
    find_connected_components,
    documents,
    make_edge_case_rows,
    generate_text,
    rank,
    encode_utf8,
)


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_near_duplicates():
    """Build a large cluster near the similarity threshold, a chain, and texts too short to shingle."""
    rng = random.Random(2)
    chain = [generate_text("chain", 200)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 4, rng))
    cluster = [generate_text("group", 150)]
    for _ in range(120):
        cluster.append(
            apply_random_edits(rng.choice(cluster[:12]), rng.randint(0, 6), rng)
        )
    partial_overlaps = [
        generate_text(i, 60) + generate_text("shared", 80) for i in range(40)
    ]
    texts = [
        *chain,
        *cluster,
        *partial_overlaps,
        "a b",
        "A\n B",
        "a b a",
        "b a",
        "É b",
        "é b",
    ]
    return make_edge_case_rows() + list(
        zip(rng.sample(range(len(texts)), len(texts)), texts)
    )


def brute_force_dedup(rows, shingle_size, threshold_percent):
    tokenized = [encode_utf8(text).lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
            if words
        }
        for words in tokenized
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)
    ]
    labels = find_connected_components(len(rows), edges)
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        canonical_id = min(
            (row[0] for row, row_label in zip(rows, labels) if row_label == label),
            key=rank,
        )
        yield doc_id, len(shingles), canonical_id, doc_id == canonical_id


@pytest.mark.parametrize(
    "width, percent, block_bytes", [(3, 85, 8_000), (5, 80, 1 << 20)]
)
def test_components_match_brute_force(spark, width, percent, block_bytes):
    rows = make_near_duplicates()
    marked_df = mark_near_duplicates(
        documents(spark, rows), MinHashConfig(width, percent), block_bytes
    )
    assert Counter(map(tuple, marked_df.collect())) == Counter(
        brute_force_dedup(rows, width, percent)
    )


def test_long_chain_and_large_star_converge_across_tasks(spark):
    node_ids = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(node_ids, node_ids[1:]),
        *((500, 100 + i) for i in range(60)),
        (7, 7),
        (900, 900),
    ]
    edges_df = spark.createDataFrame(edges, "node long, component long").repartition(4)
    labels = dict(connected_components(edges_df, links_per_task=30).collect())
    assert labels == {
        **dict.fromkeys(range(1, 60), 0),
        **dict.fromkeys([*range(101, 160), 500], 100),
    }


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(documents(spark, [])).collect() == []
