"""Near-duplicate detection for embeddings, using a forest of random-projection trees.

Each node splits along a random direction, and vectors near the split point spill into both children. Vectors are
routed through all trees without a shuffle, then grouped by leaf to verify the candidate pairs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import columns_to_numpy, combine_hashes, to_list_array
from panelcast.llm.components import connected_components, find_local_roots
from panelcast.llm.rows import (
    hash_uniform,
    can_broadcast,
    deduplicate_by_key,
    salted_join,
    with_canonical_ids,
)
from panelcast.llm.sharing import broadcast_by_value
from panelcast.llm.vectors import all_finite, to_padded_matrix
from panelcast.operators.skew import get_cpu_bound_partition_count
from panelcast.sources.folders import materialize

# Levels with more nodes than this share splits between nodes, so that each split is fitted on enough sample rows.
_SPLITS_PER_LEVEL = 256
# Candidate split points, as offsets from the median in units of the spill margin. The last leaves the node unsplit.
_SPLIT_OFFSETS = np.array([0, -1.5, 1.5, -3, 3, -5, 5, np.inf])
_NODE_BITS = 48


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which preserves cosine similarity and avoids overflow or underflow in squares."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    rescaled = _rescale_rows(matrix)
    return rescaled / np.maximum(np.linalg.norm(rescaled, axis=1, keepdims=True), 0.5)


@dataclass(frozen=True)
class Tree:
    """Random-projection tree, stored as directions and split points per level. Node `n` has children `2n`, `2n + 1`."""

    levels: Sequence[tuple[np.ndarray, np.ndarray]]
    margin: float

    @classmethod
    def grow(
        cls, sample: np.ndarray, depth: int, margin: float, rng: np.random.Generator
    ) -> "Tree":
        """Fit a tree, splitting each node near its median so as to minimize candidate pairs and avoid dense clusters."""
        levels = []
        nodes = np.zeros(len(sample), np.int64)
        for level in range(depth):
            n_splits = min(1 << level, _SPLITS_PER_LEVEL)
            directions, split_ids = (
                _normalize_rows(rng.normal(size=(n_splits, sample.shape[1]))),
                nodes % n_splits,
            )
            projections = np.einsum("ij,ij->i", sample, directions[split_ids])
            sizes = np.bincount(split_ids, minlength=n_splits)
            medians = projections[np.lexsort((projections, split_ids))].take(
                np.cumsum(sizes) - sizes // 2 - 1, mode="clip"
            )
            candidates = medians + margin * _SPLIT_OFFSETS[:, None]
            pair_counts = [
                np.bincount(split_ids, offsets <= margin, n_splits) ** 2
                + np.bincount(split_ids, offsets >= -margin, n_splits) ** 2
                for offsets in projections - candidates[:, split_ids]
            ]
            split_points = candidates[
                np.argmin(pair_counts, axis=0), np.arange(n_splits)
            ]
            levels.append((directions, split_points))
            nodes = 2 * nodes + (projections > split_points[split_ids])
        return cls(levels, margin)

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Route the unit `vectors` through the tree. Return the row index and leaf id of every leaf assignment."""
        rows = np.arange(len(vectors))
        nodes = np.zeros(len(vectors), np.int64)
        for directions, split_points in self.levels:
            split_ids = nodes % len(split_points)
            offsets = (
                np.einsum("ij,ij->i", vectors[rows], directions[split_ids])
                - split_points[split_ids]
            )
            left = offsets <= self.margin
            right = offsets >= -self.margin
            rows = np.append(rows[left], rows[right])
            nodes = np.append(2 * nodes[left], 2 * nodes[right] + 1)
        return rows, nodes


def build_forest(
    sample: np.ndarray,
    depth: int,
    threshold: float,
    recall: float,
    min_trees: int = 8,
    spill: float = 0.3,
) -> list[Tree]:
    """Add trees until a `recall` fraction of the unit vectors in `sample` share a leaf with a synthetic neighbour.

    Each neighbour has a cosine similarity of exactly `threshold`; more similar pairs are separated less often.
    `spill` sets the margin, as a multiple of the typical difference between such a pair's projections.
    """
    rng = np.random.default_rng(0)
    margin = max(spill * np.sqrt(2 * (1 - threshold) / sample.shape[1]), 1e-9)
    noise = rng.normal(size=sample.shape)
    orthogonal = _normalize_rows(
        noise - sample * np.einsum("ij,ij->i", noise, sample)[:, None]
    )
    neighbours = _normalize_rows(
        threshold * sample + np.sqrt(1 - threshold**2) * orthogonal
    )
    trees, missed = [], np.arange(len(sample))
    while len(trees) < min_trees or len(missed) > (1 - recall) * len(sample):
        trees.append(Tree.grow(sample, depth, margin, rng))
        sample_leaves, neighbour_leaves = (
            np.stack(trees[-1].leaves(vectors[missed])).astype(np.uint64)
            for vectors in (sample, neighbours)
        )
        missed = np.delete(
            missed,
            sample_leaves[0][
                np.isin(
                    combine_hashes(*sample_leaves), combine_hashes(*neighbour_leaves)
                )
            ].astype(np.int64),
        )
    return trees


def _with_leaf_ids(vectors_df: DataFrame, trees: Sequence[Tree], dim: int) -> DataFrame:
    """Add a `leaves` column with each vector's leaf ids across all trees, in ascending order."""
    broadcast_trees = broadcast_by_value(vectors_df.sparkSession, trees)

    @F.arrow_udf("array<bigint>")
    def assign_leaves(embeddings: pa.Array) -> pa.Array:
        unit_vectors = _normalize_rows(to_padded_matrix(embeddings, dim))
        assignments = [
            np.stack(tree.leaves(unit_vectors)) + [[0], [i << _NODE_BITS]]
            for i, tree in enumerate(broadcast_trees.value)
        ]
        rows, leaves = np.hstack(assignments)
        return to_list_array(leaves[np.lexsort((leaves, rows))], np.bincount(rows))

    return vectors_df.withColumn("leaves", assign_leaves("embedding"))


def _build_tiles(indexed_df: DataFrame, tile_rows: int) -> DataFrame:
    """Explode vectors by leaf. Large leaves are split into blocks, with one tile per block pair (`low`, `high`)."""
    by_leaf = indexed_df.select(F.explode("leaves").alias("leaf")).groupBy("leaf")
    large_leaves = materialize(
        by_leaf.agg(F.ceil(F.count("*") / tile_rows).alias("blocks")).filter(
            "blocks > 1"
        )
    )
    members_df = indexed_df.select("*", F.posexplode("leaves").alias("place", "leaf"))
    if can_broadcast(large_leaves):
        members_df = members_df.join(F.broadcast(large_leaves), "leaf", "left")
    else:
        members_df = salted_join(members_df, large_leaves, "leaf", "vec_id", "left")
    n_blocks = F.coalesce("blocks", F.lit(1))
    block = F.pmod(F.xxhash64("vec_id"), n_blocks)
    return members_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    ).select(
        "leaf",
        F.least(block, "other").alias("low"),
        F.greatest(block, "other").alias("high"),
        block.alias("block"),
        F.slice("leaves", 1, "place").alias("earlier"),
        "vec_id",
        "copies",
        "embedding",
    )


def _shares_earlier_leaf(
    earlier_leaves: pa.ChunkedArray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return a boolean [row, column] matrix marking the pairs of vectors that also share an earlier leaf."""
    leaf_lists = earlier_leaves.take(np.append(rows, columns)).combine_chunks()
    leaves = leaf_lists.flatten().dictionary_encode()
    membership = np.zeros((len(leaf_lists), len(leaves.dictionary)), np.float32)
    membership[
        pc.list_parent_indices(leaf_lists).to_numpy(), leaves.indices.to_numpy()
    ] = 1
    return membership[: len(rows)] @ membership[len(rows) :].T > 0


def _verify_tile_pairs(tile: pa.Table, dim: int, threshold: float) -> pa.Table:
    """Verify a tile's candidate pairs and return each matched vector's local root and neighbour count.

    A pair is counted only in the first leaf that contains both vectors.
    """
    ids, copies, block, low, high = columns_to_numpy(
        tile, "vec_id", "copies", "block", "low", "high"
    )
    vectors = _rescale_rows(to_padded_matrix(tile["embedding"], dim))
    norms = np.linalg.norm(vectors, axis=1)
    rows = np.flatnonzero(block == low)
    columns = np.flatnonzero(block == high)
    is_similar = (
        vectors[rows] @ vectors[columns].T / np.outer(norms[rows], norms[columns])
        >= threshold
    )
    if low[0] == high[0]:
        is_similar &= ids[rows, None] < ids[columns]
    row_mask = is_similar.any(axis=1)
    column_mask = is_similar.any(axis=0)
    rows = rows[row_mask]
    columns = columns[column_mask]
    new_pairs = np.nonzero(
        is_similar[np.ix_(row_mask, column_mask)]
        & ~_shares_earlier_leaf(tile["earlier"], rows, columns)
    )
    src = rows[new_pairs[0]]
    dst = columns[new_pairs[1]]
    degrees = np.bincount(
        np.append(src, dst), copies[np.append(dst, src)], len(ids)
    ).astype(np.int64)
    nodes, roots = find_local_roots(src, dst)
    return pa.table(
        {"original": ids[nodes], "root": ids[roots], "links": degrees[nodes]}
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    leaf_rows: int = 256,
    tile_rows: int = 1_500,
    sample_rows: int = 8_192,
) -> DataFrame:
    """Cluster vectors with cosine similarity >= `threshold`. Return `vec_id`, `n_links`, `component_id` and `kept`.

    The trees are fitted on at most `sample_rows` vectors, but every vector is indexed and all pairs in a leaf are
    compared regardless of its size. Pairs are verified in double precision, and about `recall` of the pairs at the
    threshold are found. Exact duplicates are indexed once and always match each other. Vectors that are null, empty
    or zero, or contain a null or non-finite component, never match; shorter vectors are zero-padded. Rows with a null
    `vec_id` are dropped, duplicate `vec_id`s are reduced to their smallest vector, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    deduped_df = deduplicate_by_key(embeddings, "vec_id", "embedding")
    valid_df = deduped_df.filter(
        all_finite("embedding")
        & F.exists("embedding", lambda component: component != 0)
    )
    digest = F.struct(*[F.xxhash64(F.lit(salt), "embedding") for salt in (0, 1)]).alias(
        "digest"
    )
    canonical_mapping = materialize(
        with_canonical_ids(materialize(valid_df.select("vec_id", digest)), "vec_id")
    )
    canonical_ids = canonical_mapping.filter("vec_id = original").select(
        "vec_id", "copies"
    )
    distinct_df = deduped_df.withColumn(
        "embedding", F.col("embedding").cast("array<double>")
    ).join(canonical_ids, "vec_id")
    distinct_df = materialize(
        distinct_df.repartition(
            get_cpu_bound_partition_count(deduped_df.sparkSession), "vec_id"
        )
    )

    n_vectors, dim = distinct_df.agg(
        F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
    ).first()
    sample_df = (
        distinct_df.filter(hash_uniform("vec_id") * n_vectors < sample_rows)
        .orderBy("vec_id")
        .limit(sample_rows)
    )
    sample = _normalize_rows(to_padded_matrix(sample_df.toArrow()["embedding"], dim))
    depth = (max(n_vectors - 1, 0) // leaf_rows).bit_length()
    trees = build_forest(sample, depth, threshold, recall)
    tiles = _build_tiles(
        materialize(_with_leaf_ids(distinct_df, trees, dim)), tile_rows
    ).groupBy("leaf", "low", "high")
    schema = "original bigint, root bigint, links bigint"
    matches_df = materialize(
        tiles.applyInArrow(
            lambda tile: _verify_tile_pairs(tile, dim, threshold), schema
        )
    )

    components_df = connected_components(
        matches_df.select("original", "root")
    ).withColumnRenamed("node", "original")
    degrees_df = (
        matches_df.groupBy("original")
        .agg(F.sum("links").alias("links"))
        .join(components_df, "original", "left")
    )
    joined_df = deduped_df.select("vec_id").join(
        salted_join(canonical_mapping, degrees_df, "original", "vec_id", "left"),
        "vec_id",
        "left",
    )
    return joined_df.selectExpr(
        "vec_id",
        "coalesce(links, 0) + coalesce(copies, 1) - 1 AS n_links",
        "coalesce(component_id, original, vec_id) AS component_id",
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
