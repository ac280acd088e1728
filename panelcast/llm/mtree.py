"""Exact top-k maximum inner product search, using one M-tree per shard of candidates.

Inner product is not a metric, so each candidate is augmented with one extra coordinate that gives all candidates the
same norm. Maximizing the inner product is then equivalent to minimizing the Euclidean distance, and the M-tree of
Ciaccia, Patella and Zezula (1997) applies.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from panelcast.llm.rows import deduplicate_by_key
from panelcast.llm.vectors import all_finite, max_vector_length, to_padded_matrix
from panelcast.operators.ranking import top_n_per_group
from panelcast.operators.skew import get_cpu_bound_partition_count
from panelcast.sources.folders import materialize

_MAX_SCORE = 2**63 - 1
# Scores are exact but distances have rounding error, so pruning bounds are widened by this fraction of the norms.
_DISTANCE_TOLERANCE = 1e-6
_QUERIES_PER_SEARCH = 1024


@dataclass(frozen=True)
class Page:
    """An M-tree node. Each entry holds an object index and its distance to the page's own routing object.

    Entries of an internal page point to `children`, whose objects all lie within the covering `radii`.
    """

    objects: np.ndarray
    to_parent: np.ndarray
    radii: np.ndarray | float = 0.0
    children: np.ndarray | None = None


class MTree:
    """An M-tree bulk-loaded by clustering objects around sampled routing objects. The root is the last page."""

    def __init__(self, vectors: np.ndarray, page_size: int = 256, fan_out: int = 16):
        self.vectors = vectors
        self.floats = vectors.astype(float)
        squared_norms = np.einsum("ij,ij->i", self.floats, self.floats)
        self.length = np.sqrt(squared_norms.max())
        self._lifted = np.column_stack(
            [self.floats, np.sqrt(squared_norms.max() - squared_norms)]
        )
        self._page_size = page_size
        self._fan_out = fan_out
        self._random = np.random.default_rng(0)
        self.pages: list[Page] = []
        self._load(np.arange(len(vectors)), np.zeros(len(vectors)))

    def _load(self, objects: np.ndarray, parent_distances: np.ndarray) -> int:
        page = Page(objects, parent_distances)
        if len(objects) > self._page_size:
            num_pivots = min(self._fan_out, -(-len(objects) // self._page_size))
            pivots = self._random.choice(len(objects), num_pivots, replace=False)
            points = self._lifted[objects]
            distances = np.sqrt(
                np.maximum(2 * (self.length**2 - points @ points[pivots].T), 0)
            )
            labels = distances.argmin(axis=1)
            if np.bincount(labels).max() > 0.95 * len(objects):
                # Distance cannot separate duplicate vectors; assign them round-robin to keep the tree shallow.
                labels = np.arange(len(objects)) % num_pivots
            used_labels = np.unique(labels)
            clusters = [
                (objects[labels == label], distances[labels == label, label])
                for label in used_labels
            ]
            radii = [dists.max() for _, dists in clusters]
            children = [self._load(*cluster) for cluster in clusters]
            page = Page(
                objects[pivots[used_labels]],
                parent_distances[pivots[used_labels]],
                np.array(radii),
                np.array(children),
            )
        self.pages.append(page)
        return len(self.pages) - 1


class Search:
    """Batched best-first search over an M-tree. Ties are broken by the lower object index.

    Each query has its own priority queue of pages, ordered by a lower bound on their distance. In each iteration a
    query pops twice as many pages as in the previous one, and queries that need the same page are processed together.
    """

    def __init__(self, tree: MTree, queries: np.ndarray, k: int):
        self._tree = tree
        self._queries = queries
        self._floats = queries.astype(float)
        norms = np.linalg.norm(self._floats, axis=1)
        self._squares = norms**2 + tree.length**2
        self._slack = _DISTANCE_TOLERANCE * (norms + tree.length)
        self._floats_are_exact = norms.max() * tree.length < 2**52
        self._queued = np.full((len(queries), len(tree.pages)), np.inf)
        self._to_routing = np.zeros(self._queued.shape)
        self._reach = np.full(len(queries), np.inf)
        self.scores = np.full((len(queries), min(k, len(tree.vectors))), -_MAX_SCORE)
        self.objects = np.full(self.scores.shape, len(tree.vectors))
        self.products_computed = 0

    def run(self) -> "Search":
        self._queued[:, -1], pages_per_query = 0, 1
        while np.isfinite(self._queued).any():
            kth = min(pages_per_query, len(self._tree.pages)) - 1
            popped = np.isfinite(self._queued) & (
                self._queued <= np.partition(self._queued, kth, axis=1)[:, [kth]]
            )
            for page_idx in np.flatnonzero(popped.any(axis=0)):
                self._read(
                    page_idx,
                    np.flatnonzero(
                        popped[:, page_idx] & (self._queued[:, page_idx] <= self._reach)
                    ),
                )
            self._queued[popped | (self._queued > self._reach[:, None])] = np.inf
            pages_per_query *= 2
        return self

    def _distances(self, query_idx: np.ndarray, products: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._squares[query_idx, None] - 2.0 * products, 0))

    def _read(self, page_idx: int, query_idx: np.ndarray) -> None:
        page = self._tree.pages[page_idx]
        # Apply the triangle inequality to two stored distances to prune entries before computing inner products.
        lower_bounds = (
            np.abs(self._to_routing[query_idx, page_idx, None] - page.to_parent)
            - page.radii
        )
        in_range = lower_bounds <= self._reach[query_idx, None]
        query_idx = query_idx[in_range.any(axis=1)]
        entry_mask = in_range.any(axis=0)
        objects = page.objects[entry_mask]
        products = self._floats[query_idx] @ self._tree.floats[objects].T
        self.products_computed += products.size
        if page.children is not None:
            distances = self._distances(query_idx, products)
            cells = np.ix_(query_idx, page.children[entry_mask])
            self._to_routing[cells], self._queued[cells] = (
                distances,
                distances - page.radii[entry_mask],
            )
        elif self._floats_are_exact:
            self._keep_best(query_idx, objects, products.astype(np.int64))
        else:
            exact_products = (
                self._queries[query_idx].astype(object)
                @ self._tree.vectors[objects].astype(object).T
            )
            self._keep_best(
                query_idx,
                objects,
                np.clip(exact_products, -_MAX_SCORE, _MAX_SCORE).astype(np.int64),
            )

    def _keep_best(
        self, query_idx: np.ndarray, objects: np.ndarray, scores: np.ndarray
    ) -> None:
        rows, columns = np.nonzero(scores >= self.scores[query_idx, -1:])
        updated_idx = np.unique(query_idx[rows])
        k = self.scores.shape[1]
        merged_query_idx = np.concatenate([np.repeat(updated_idx, k), query_idx[rows]])
        merged_scores = np.concatenate(
            [self.scores[updated_idx].ravel(), scores[rows, columns]]
        )
        merged_objects = np.concatenate(
            [self.objects[updated_idx].ravel(), objects[columns]]
        )
        order = np.lexsort((merged_objects, -merged_scores, merged_query_idx))
        top_k = order[
            np.searchsorted(merged_query_idx[order], updated_idx)[:, None]
            + np.arange(k)
        ]
        self.scores[updated_idx], self.objects[updated_idx] = (
            merged_scores[top_k],
            merged_objects[top_k],
        )
        full_idx = updated_idx[self.scores[updated_idx, -1] > -_MAX_SCORE]
        self._reach[full_idx] = (
            self._distances(full_idx, self.scores[full_idx, -1:])[:, 0]
            + self._slack[full_idx]
        )


def _assign_hash_partitions(
    vectors: DataFrame, partition_col: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    valid_df = deduplicate_by_key(vectors, "vec_id", "embedding").filter(
        all_finite("embedding")
    )
    materialized_df = materialize(
        valid_df.withColumn("embedding", F.col("embedding").cast("array<bigint>"))
    )
    num_partitions = max(1, -(-materialized_df.count() // rows_per_partition))
    return (
        materialized_df.withColumn(
            partition_col,
            F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int"),
        ),
        num_partitions,
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `embedding` (see `vectors.quantize`); other columns are ignored.
    Each pair of query block and candidate shard is searched in a task of bounded size. Both sides are hash-partitioned
    by id, so duplicate vectors do not cause skew. A query never matches its own id, and ties go to the lower `vec_id`.
    Rows with a null id, vector or component are dropped; duplicate ids keep their smallest vector.
    Shorter vectors are zero-padded. Scores are exact and saturate at the limits of a 64-bit integer.
    """
    blocks_df, num_blocks = _assign_hash_partitions(queries, "block", block_rows)
    shards_df, num_shards = _assign_hash_partitions(candidates, "shard", shard_rows)

    def replicate_and_group(
        df: DataFrame, partition_col: str, num_partitions: int
    ) -> GroupedData:
        replicated_df = df.withColumn(
            partition_col, F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
        )
        return replicated_df.repartition(
            get_cpu_bound_partition_count(df.sparkSession), "shard", "block"
        ).groupBy("shard", "block")

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = [np.zeros((3, 0), np.int64)]
        if len(block) and len(shard):
            shard, dim = shard.sort_by("vec_id"), max_vector_length(
                block["embedding"], shard["embedding"]
            )
            tree = MTree(to_padded_matrix(shard["embedding"], dim))
            candidate_ids = shard["vec_id"].to_numpy()
            for query_batch in block.to_batches(_QUERIES_PER_SEARCH):
                top_k = Search(
                    tree, to_padded_matrix(query_batch["embedding"], dim), k + 1
                ).run()
                query_ids = query_batch["vec_id"].to_numpy()[:, None]
                hits = np.stack(
                    np.broadcast_arrays(
                        query_ids, candidate_ids[top_k.objects], top_k.scores
                    )
                )
                results.append(hits[:, hits[0] != hits[1]])
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    cogrouped = replicate_and_group(blocks_df, "shard", num_shards).cogroup(
        replicate_and_group(shards_df, "block", num_blocks)
    )
    hits_df = cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score bigint"
    )
    ranked_df = top_n_per_group(
        hits_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")
