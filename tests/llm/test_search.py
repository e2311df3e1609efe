"""Tests for exact maximum inner product search, checked against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import table, with_conflicting_columns
from tonewatch.llm import search
from tonewatch.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch, Vectors

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors_by_id: dict, query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in sorted(query_ids):
        scored = (
            (
                -sum(int(a) * int(b) for a, b in zip(vectors_by_id[query_id], vector)),
                vec_id,
            )
            for vec_id, vector in vectors_by_id.items()
            if vec_id != query_id
        )
        top_k = enumerate(sorted(scored)[:k], 1)
        results += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return results


def generate_clustered_points(n: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = np.vstack([np.eye(6), -np.eye(6)]).astype(np.int64) * 200
    return centres[rng.integers(0, len(centres), n)] + rng.integers(-3, 4, (n, 6))


def build_search(points: np.ndarray, k: int) -> DualTreeSearch:
    data = Vectors(np.arange(len(points)), points)
    queries = Vectors(data.ids[::7], points[::7])
    return DualTreeSearch(
        queries, data, k, np.full((2, len(queries.ids)), NO_SCORE), leaf_size=4
    )


POINTS = {
    "clusters": generate_clustered_points(500),
    "ties": np.random.default_rng(1).integers(-1, 2, (300, 3)),
    "copies": np.ones((200, 4), np.int64),
    "lengths of all sizes": (
        np.random.default_rng(2).standard_cauchy((300, 20)) * 9
    ).astype(np.int64),
    "beyond floats": 2**29 + np.random.default_rng(3).integers(0, 3, (100, 8)),
}


@pytest.mark.parametrize("name", POINTS)
def test_every_node_covers_its_points(name):
    points = POINTS[name].astype(float)
    tree = CoverTree(points, leaf_size=4)
    leaves = np.flatnonzero(tree.n_children == 0)
    assert sorted(tree.members(leaves)) == list(range(len(points)))
    for node, (centre, radius) in enumerate(zip(tree.centres, tree.radii)):
        assert (
            np.linalg.norm(points[tree.members([node])] - centre, axis=1).max()
            <= radius
        )


@pytest.mark.parametrize("name", POINTS)
def test_dual_tree_search_matches_brute_force(name):
    points = POINTS[name]
    expected = brute_force_top_k(dict(enumerate(points)), range(0, len(points), 7), 5)
    actual = build_search(points, 5).best().T.tolist()
    assert sorted(actual) == sorted(
        [query_id, vec_id, score] for query_id, _, vec_id, score in expected
    )


def test_clusters_are_pruned():
    tree_search = build_search(generate_clustered_points(2100), 5)
    tree_search.best()
    assert tree_search.n_scored < 0.15 * 300 * 2100


def test_partitioned_search_matches_brute_force_and_prunes_most_cell_pairs(
    spark, monkeypatch
):
    pair_counts, original_meet = [], search._meet

    def spy_meet(queries, data, pairs, k):
        pair_counts.append(pairs.count())
        return original_meet(queries, data, pairs, k)

    monkeypatch.setattr(search, "_meet", spy_meet)
    points = generate_clustered_points(900)
    points[::3] = points[0]
    vectors_by_id = dict(enumerate(points.tolist(), -100))
    vectors = table(spark, VECTORS_SCHEMA, vectors_by_id.items())
    result = search.top_inner_products(
        vectors, F.col("vec_id") % 2 == 0, 4, block_components=16 * 60
    )
    assert sorted(result.collect()) == brute_force_top_k(
        vectors_by_id, range(-100, 800, 2), 4
    )
    n_cells, n_unpruned = pair_counts
    assert n_unpruned < n_cells**2 / 2


def test_handles_null_duplicate_and_variable_length_rows(spark):
    valid_vectors = {0: [1, 2], 1: [], 2: [3], 3: [1, 1, 9], 4: [-5, 0], 6: [2, 2]}
    ignored_rows = [
        (8, None),
        (10, [1, None]),
        (None, [9, 9]),
        (6, [1, 5]),
        (0, [1, 2]),
    ]
    vectors = with_conflicting_columns(
        table(spark, VECTORS_SCHEMA, [*valid_vectors.items(), *ignored_rows]),
        "cell",
        "score",
    )
    result = search.top_inner_products(vectors, F.col("vec_id") % 2 == 0, 20)
    assert sorted(result.collect()) == brute_force_top_k(
        valid_vectors, [0, 2, 4, 6], 20
    )


@pytest.mark.parametrize("rows", [[], [(0, [1])], [(1, [1]), (3, [2])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert (
        search.top_inner_products(
            table(spark, VECTORS_SCHEMA, rows), F.col("vec_id") == 0, 3
        ).collect()
        == []
    )


def test_raises_when_scores_could_overflow(spark):
    with pytest.raises(ValueError, match="64 bits"):
        search.top_inner_products(
            table(spark, VECTORS_SCHEMA, [(0, [2**40]), (1, [2**40])]), F.lit(True), 1
        )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = table(
        spark, "x array<float>", [([0.5, -0.001, math.nan, -math.inf, None],), (None,)]
    )
    assert df.select(search.quantize("x", 64)).collect() == [
        ([32, -1, None, None, None],),
        (None,),
    ]
