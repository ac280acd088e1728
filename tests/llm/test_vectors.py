"""Test top-k search and near-duplicate embedding detection against brute-force references."""

import numpy as np

from panelcast.llm.forest import find_near_duplicate_vectors
from panelcast.llm.mtree import MTree, Search, top_inner_products
from panelcast.llm.vectors import quantize
from tests.llm.made_up import (
    EMBEDDINGS_SCHEMA,
    find_connected_components,
    make_df,
    sort_rows,
    collect_sorted_rows,
)

BROKEN = [
    None,
    [1.0, None],
    [float("nan"), 1.0],
    [float("inf"), 1.0],
    [-float("inf"), 1.0],
]


def _exact_top_k(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    rows = []
    for query_id, query in vectors.items():
        candidates = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return sort_rows(rows)


def test_mtree_search_is_exact_and_prunes_most_clustered_data():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-500, 500, (40, 8))[
        rng.integers(40, size=6000)
    ] + rng.integers(-3, 4, (6000, 8))
    vectors[:700] = vectors[0]
    queries = np.vstack([vectors[::30], np.zeros((1, 8), np.int64)])
    search = Search(MTree(vectors, page_size=32), queries, 10).run()
    products = queries @ vectors.T
    np.testing.assert_array_equal(
        search.objects, np.argsort(-products, axis=1, kind="stable")[:, :10]
    )
    assert search.products_computed < products.size / 4


def test_top_k_across_shards_and_blocks_with_ties(spark, cluster_routes):
    vectors = dict(
        enumerate(np.random.default_rng(1).integers(-2, 3, (150, 3)).tolist(), -20)
    )
    df = make_df(spark, vectors.items(), "vec_id bigint, embedding array<bigint>")
    assert collect_sorted_rows(
        top_inner_products(df, df, 7, shard_rows=20, block_rows=40)
    ) == _exact_top_k(vectors, 7)


def test_top_k_handles_edge_cases(spark):
    valid_vectors = [
        [0.0, 0.0],
        [],
        [-0.01],
        [1.0, 0.5, 2.0],
        [2.0**24 + 1 / 64, 1.0],
        [2.0**24 + 3 / 64, 0.0],
    ]
    rows = [
        *enumerate(valid_vectors),
        *enumerate(BROKEN, 10),
        (None, [1.0]),
        (3, valid_vectors[3]),
        (3, [9.0]),
    ]
    df = make_df(spark, rows, EMBEDDINGS_SCHEMA).withColumn(
        "embedding", quantize("embedding", 64)
    )
    expected = _exact_top_k(
        {
            vec_id: [int(np.floor(64 * x)) for x in vector]
            for vec_id, vector in enumerate(valid_vectors)
        },
        20,
    )
    assert collect_sorted_rows(top_inner_products(df, df)) == expected
    assert collect_sorted_rows(top_inner_products(df, df.limit(0))) == []
    assert collect_sorted_rows(top_inner_products(df.limit(0), df)) == []


def _adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


def _perturb_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    noise = rng.normal(size=vectors.shape)
    noise -= unit_vectors * np.vecdot(noise, unit_vectors)[:, None]
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * noise / np.linalg.norm(
        noise, axis=1, keepdims=True
    )


def test_forest_recall_just_above_threshold(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(2000, 64))
    vectors = np.vstack(
        [
            base,
            _perturb_to_cosine(base[:1000], 0.9001, rng),
            _perturb_to_cosine(base[1000:], 0.8999, rng),
        ]
    )
    result = find_near_duplicate_vectors(
        make_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA), leaf_rows=32
    )
    actual_degrees = result.toPandas().sort_values("vec_id").n_links.to_numpy()
    expected_degrees = _adjacency_matrix(vectors).sum(axis=1)
    assert (
        actual_degrees <= expected_degrees
    ).all() and actual_degrees.sum() >= 0.99 * expected_degrees.sum()


def test_forest_is_exact_on_dense_clusters_duplicates_and_chains(spark, cluster_routes):
    rng = np.random.default_rng(3)
    dense_cluster = rng.normal(size=16) + 0.05 * rng.normal(size=(120, 16))
    chain = np.pad(
        [[np.cos(step / 3), np.sin(step / 3)] for step in range(12)], [(0, 0), (0, 14)]
    )
    duplicates = np.repeat(dense_cluster[:2], 70, axis=0)
    unrelated = rng.normal(size=(90, 16))
    vectors = rng.permutation(np.vstack([dense_cluster, duplicates, chain, unrelated]))
    adjacency = _adjacency_matrix(vectors)
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    df = make_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    assert collect_sorted_rows(
        find_near_duplicate_vectors(df, leaf_rows=32, tile_rows=40)
    ) == sort_rows(expected)


def test_near_duplicate_detection_handles_edge_cases(spark):
    singletons = [*BROKEN, [], [0.0, 0.0], [0.0, 0.0], [-1.0, 0.0]]
    collinear_rows = [
        (20, [1.0]),
        (21, [1e300, 0.0]),
        (22, [1e-300, 0.0, 0.0]),
        (22, [1e-300, 0.0, 0.0]),
        (None, [1.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(len(singletons))] + [
        (vec_id, 2, 20, vec_id == 20) for vec_id in (20, 21, 22)
    ]
    df = make_df(spark, [*enumerate(singletons), *collinear_rows], EMBEDDINGS_SCHEMA)
    assert collect_sorted_rows(find_near_duplicate_vectors(df)) == sort_rows(expected)
    assert (
        collect_sorted_rows(
            find_near_duplicate_vectors(make_df(spark, [], EMBEDDINGS_SCHEMA))
        )
        == []
    )
