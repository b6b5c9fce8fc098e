import math
from collections import Counter
from itertools import combinations

import numpy as np

from closebook.llm.e8 import LatticeHash, nearest_lattice_points, root_vectors
from closebook.llm.embedding_dedup import mark_near_vectors
from tests.llm.corpus import find_connected_components, rank

SCHEMA = "vec_id long, embedding array<float>, payload int, n_links string"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_with_similarity(vectors, cosine, rng):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = unit(noise - vectors * (noise * vectors).sum(axis=-1, keepdims=True))
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (500, 8))
    lattice_points = nearest_lattice_points(points)
    assert len(root_vectors()) == 240 and not (lattice_points.sum(axis=1) % 2).any()
    assert (
        (lattice_points % 1 == 0).all(axis=1) | (lattice_points % 1 == 0.5).all(axis=1)
    ).all()
    assert ((points - lattice_points) @ root_vectors().T <= 1).all()


def test_hash_collides_for_pairs_at_threshold_but_not_unrelated_pairs():
    rng = np.random.default_rng(1)
    vectors = unit(rng.standard_normal((1_000, 64)))
    keys, neighbour_keys = (
        LatticeHash().keys(v, 0.95)
        for v in (vectors, make_vectors_with_similarity(vectors, 0.95, rng))
    )
    assert np.mean([np.isin(a, b).any() for a, b in zip(keys, neighbour_keys)]) >= 0.999
    assert np.mean([np.isin(a, b).any() for a, b in zip(keys, keys[1:])]) <= 0.002


def test_degrees_and_components_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = list(unit(rng.standard_normal((60, 64))))
    vectors += [
        make_vectors_with_similarity(vectors[i], (0.9499, 0.9501)[i % 2], rng)
        for i in range(40)
    ]
    vectors += [
        3 * make_vectors_with_similarity(vectors[50], rng.uniform(0.94, 1), rng)
        for _ in range(90)
    ]
    for _ in range(20):
        vectors.append(make_vectors_with_similarity(unit(vectors[-1]), 0.96, rng))
    vectors += [vectors[50]] * 30 + [vectors[55][:8], 2 * vectors[55][:8], -vectors[1]]
    valid_vectors = [vector.astype(np.float32).astype(float) for vector in vectors]
    invalid_vectors = [
        None,
        None,
        [],
        [0.0] * 64,
        [0.0] * 64,
        [1.0, None],
        *[[1.0, math.nan]] * 2,
    ]
    embeddings = (
        [vector.tolist() for vector in valid_vectors]
        + invalid_vectors
        + [[-math.inf, 1.0]] * 2
    )
    ids = [None, 7, 7, *rng.permutation(len(embeddings) - 4).tolist(), None]

    edges = [
        (a, b)
        for (a, vector_a), (b, vector_b) in combinations(
            enumerate(map(unit, valid_vectors)), 2
        )
        if len(vector_a) == len(vector_b) and vector_a @ vector_b >= 0.95
    ]
    labels = find_connected_components(len(ids), edges)
    degrees = Counter(np.ravel(edges))
    expected = Counter()
    for index, vec_id in enumerate(ids):
        component_id = min(
            (i for i, label in zip(ids, labels) if label == labels[index]), key=rank
        )
        expected[vec_id, degrees[index], component_id, vec_id == component_id] += 1

    df = spark.createDataFrame(
        [(*row, 0, "mine") for row in zip(ids, embeddings)], SCHEMA
    )
    marked = mark_near_vectors(df, 0.95, block_bytes=16_000)
    assert Counter(map(tuple, marked.collect())) == expected


def test_empty_input(spark):
    assert mark_near_vectors(spark.createDataFrame([], SCHEMA), 0.95).collect() == []
