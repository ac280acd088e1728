"""Co-movement analysis of recent ticker returns: PCA factors, k-means clusters and nearest-neighbor peers.

All three use the `returns` arrays from `get_recent_returns`. None builds a ticker-by-ticker matrix.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.defaults import LOOKBACK, SEED
from panelcast.operators.ranking import top_n_per_group
from panelcast.operators.series import pack_series, sum_arrays, to_list_array, to_matrix
from panelcast.operators.skew import get_rows_per_task
from panelcast.sources.folders import materialize

# Components with an eigenvalue below this fraction of the largest are treated as noise.
_MIN_COMPONENT_VARIANCE = 1e-9
# Unit vectors that match to this many decimals are treated as equal.
_VECTOR_DECIMALS = 11
_CLUSTER_ATTEMPTS = 10

_PEER_SCHEMA = "ticker string, peer_rank int, peer string, correlation double"
_MIN_TILE_SIZE = 64
_TICKERS_PER_BATCH = 1024
# Each task compares one query bucket with one index shard; this is the approximate maximum size of either.
_VECTORS_PER_SIDE = 16_384
# K-means need not converge for the index: search quality is measured and the probe count is set accordingly.
_CELL_REFINEMENTS = 5
_AUDITED_TICKERS_PER_CELL = 20
_AUDIT_PASS_SHARE = 0.995


def _center_returns(returns: pa.Array) -> np.ndarray:
    matrix = to_matrix(returns)
    return matrix - matrix.mean(axis=1, keepdims=True)


def principal_factors(
    recent_returns: DataFrame, num_components: int = 5, lookback: int = LOOKBACK
) -> DataFrame:
    """Compute the leading eigenvectors of the return covariance, as one `loading` per component and ticker.

    They are derived from the date-by-date Gram matrix, which is a sum over tickers and has a fixed size.
    """
    recent_returns = materialize(recent_returns)

    def compute_gram_terms(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        returns = _center_returns(batch["returns"])
        yield returns.T @ returns, returns.sum(axis=0)

    gram, market_returns = sum_arrays(
        recent_returns, compute_gram_terms, [(lookback, lookback), (lookback,)]
    )
    eigvals, eigvecs = np.linalg.eigh(gram)
    top_idx = np.flatnonzero(
        (eigvals > 0) & (eigvals >= _MIN_COMPONENT_VARIANCE * eigvals[-1])
    )[::-1][:num_components]
    eigvals, eigvecs = eigvals[top_idx], eigvecs[:, top_idx]
    projection = (
        eigvecs * np.where(market_returns @ eigvecs < 0, -1, 1) / np.sqrt(eigvals)
    )
    variance_ratios = eigvals / np.trace(gram)

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, loading in enumerate(
                projection.T @ _center_returns(batch["returns"]).T
            ):
                yield pa.record_batch(
                    {
                        "component": np.full(batch.num_rows, i + 1, dtype=np.int32),
                        "ticker": batch["ticker"],
                        "eigenvalue": np.full(
                            batch.num_rows, eigvals[i] / (lookback - 1)
                        ),
                        "explained_share": np.full(batch.num_rows, variance_ratios[i]),
                        "loading": loading,
                    }
                )

    schema = "component int, ticker string, eigenvalue double, explained_share double, loading double"
    return recent_returns.mapInArrow(compute_loadings, schema)


def unit_vectors(recent_returns: DataFrame) -> DataFrame:
    """Center and L2-normalize each ticker's returns, so that inner products are correlations."""

    def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            returns = _center_returns(batch["returns"])
            vectors = np.round(
                returns / np.linalg.norm(returns, axis=1, keepdims=True),
                _VECTOR_DECIMALS,
            )
            yield pa.record_batch(
                {"ticker": batch["ticker"], "vector": to_list_array(vectors)}
            )

    return materialize(
        recent_returns.mapInArrow(normalize, "ticker string, vector array<double>")
    )


def _distinct_vectors(vectors: DataFrame) -> DataFrame:
    return materialize(vectors.groupBy("vector").agg(F.count("*").alias("copies")))


def _kmeans(
    vectors: DataFrame, distinct: DataFrame, num_clusters: int, **params
) -> tuple[DataFrame, np.ndarray, int]:
    """Fit k-means on `distinct`, the output of `_distinct_vectors`, which needs at least `num_clusters` rows.
    Return `vectors` with the nearest centroid's `cluster_id`, the centroids, and the iteration count.
    """
    if num_clusters == 1:
        return (
            vectors.withColumn("cluster_id", F.lit(0)),
            np.array([distinct.first().vector]),
            0,
        )
    features = array_to_vector("vector").alias("features")
    kmeans = KMeans(
        k=num_clusters, weightCol="copies", predictionCol="cluster_id", **params
    )
    model = kmeans.fit(distinct.select(features, "copies"))
    assigned = model.transform(vectors.select("*", features)).drop("features")
    return assigned, np.array(model.clusterCenters()), model.summary.numIter


def cluster_vectors(
    vectors: DataFrame, num_clusters: int = 8, max_passes: int = 1000
) -> tuple[DataFrame, DataFrame]:
    """Cluster unit vectors with k-means. Return each ticker's cluster and distance, and each cluster's `mean`.

    With fewer distinct vectors than `num_clusters`, each forms its own cluster. A fit that leaves a cluster empty is
    retried with a new seed; one that does not converge within `max_passes` raises RuntimeError.
    """
    distinct = _distinct_vectors(vectors)
    num_clusters = min(num_clusters, distinct.count())
    if not num_clusters:
        empty_assignments = vectors.selectExpr(
            "ticker", "0 AS cluster_id", "double(0) AS distance"
        )
        return empty_assignments, vectors.selectExpr(
            "0 AS cluster_id", "vector AS mean"
        )
    squared_diffs = F.zip_with(
        "vector", "mean", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    for seed in range(SEED, SEED + _CLUSTER_ATTEMPTS):
        # Each init step finds a new vector, even among near-duplicates; MLlib fails if it finds too few.
        params = {"seed": seed, "initSteps": num_clusters, "maxIter": max_passes + 1}
        assigned, _, num_iterations = _kmeans(vectors, distinct, num_clusters, **params)
        if num_iterations > max_passes:
            raise RuntimeError(f"k-means did not converge in {max_passes} passes")
        exploded = assigned.select(
            "cluster_id", F.posexplode("vector").alias("lag", "value")
        )
        averaged = exploded.groupBy("cluster_id", "lag").agg(
            F.avg("value").alias("mean")
        )
        centroids = materialize(
            pack_series(averaged, ["mean"], keys=["cluster_id"], order="lag").drop(
                "lag"
            )
        )
        if centroids.count() == num_clusters:
            members = assigned.join(F.broadcast(centroids), "cluster_id")
            return (
                members.select("ticker", "cluster_id", distance.alias("distance")),
                centroids,
            )
    raise RuntimeError(
        f"k-means left one of {num_clusters} groups empty in {_CLUSTER_ATTEMPTS} attempts"
    )


@dataclass(frozen=True)
class _IvfIndex:
    """Inverted-file (IVF) index that assigns each vector to the cell of its nearest centroid.

    Large cells are split into tiles of bounded size, with tile IDs numbered consecutively across all cells.
    The arrays have one entry per cell.
    """

    centres: np.ndarray
    tickers: np.ndarray
    tiles: np.ndarray

    def _routes(self, batch: pa.RecordBatch, tiles: int, tickers: int) -> pa.Array:
        neg_similarity = -to_matrix(batch["vector"]) @ self.centres.T
        neg_similarity[np.arange(batch.num_rows), batch["cell"].to_numpy()] = -np.inf
        # Every cell has at least one tile and one ticker, so no query probes more cells than this.
        max_cells = min(max(tiles, tickers), len(self.centres))
        nearest = np.argpartition(neg_similarity, max_cells - 1, axis=1)[:, :max_cells]
        cells = np.take_along_axis(
            nearest, np.take_along_axis(neg_similarity, nearest, 1).argsort(axis=1), 1
        )
        tile_counts = self.tiles[cells]
        tile_sizes = (self.tickers // self.tiles)[cells]
        tiles_needed = tiles - (tile_counts.cumsum(axis=1) - tile_counts)
        tickers_needed = tickers - (
            (tile_counts * tile_sizes).cumsum(axis=1) - tile_counts * tile_sizes
        )
        num_probes = np.clip(
            np.maximum(tiles_needed, -(-tickers_needed // tile_sizes)), 0, tile_counts
        )
        cell = np.repeat(cells, num_probes.ravel())
        salt = np.repeat(batch["spin"].to_numpy(), num_probes.sum(axis=1))
        offset = np.arange(len(cell)) - np.repeat(
            num_probes.cumsum() - num_probes.ravel(), num_probes.ravel()
        )
        tile_ids = (np.cumsum(self.tiles) - self.tiles)[cell] + (
            salt + offset
        ) % self.tiles[cell]
        return pa.ListArray.from_arrays(
            np.append(0, num_probes.sum(axis=1).cumsum()), tile_ids
        )

    def visits(
        self, indexed_vectors: DataFrame, tiles: int, tickers: int = 1
    ) -> DataFrame:
        """Return each ticker with its probe list (`route`): its own tile first, then the others, nearest cell first.

        The list has at least `tiles` tiles and covers at least `tickers` tickers.
        """

        def add_probe_lists(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, _TICKERS_PER_BATCH):
                    chunk = batch.slice(start, _TICKERS_PER_BATCH)
                    yield chunk.select(["ticker", "vector"]).append_column(
                        "route", self._routes(chunk, tiles, tickers)
                    )

        return indexed_vectors.mapInArrow(
            add_probe_lists, "ticker string, vector array<double>, route array<bigint>"
        )


def _build_index(vectors: DataFrame, tickers: int) -> tuple[_IvfIndex, DataFrame]:
    """Return the IVF index, and the vectors with their `cell` and a hash salt (`spin`) that selects their tile."""
    distinct = _distinct_vectors(vectors)
    num_cells = min(math.isqrt(tickers), distinct.count())
    assigned, centroids, _ = _kmeans(
        vectors,
        distinct,
        num_cells,
        seed=SEED,
        initMode="random",
        maxIter=_CELL_REFINEMENTS,
    )
    salted = materialize(
        assigned.withColumn("spin", F.pmod(F.xxhash64("ticker"), F.lit(2**31)))
    )
    cluster_sizes = dict(salted.groupBy("cluster_id").count().collect())
    cluster_ids = sorted(cluster_sizes)
    tile_size = max(_MIN_TILE_SIZE, get_rows_per_task(vectors.sparkSession) // LOOKBACK)
    cell_sizes = np.array([cluster_sizes[cluster_id] for cluster_id in cluster_ids])
    index = _IvfIndex(
        centroids[cluster_ids], cell_sizes, np.ceil(cell_sizes / tile_size).astype(int)
    )
    cell = (
        F.array_position(
            F.lit(np.array(cluster_ids, dtype=np.int32)), F.col("cluster_id")
        )
        - 1
    )
    return index, salted.withColumn("cell", cell)


def _search_tiles(
    queries: pa.Table, shard: pa.Table, top_k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each query's `top_k` matches per probed tile as (query index, probe index, peer index, correlation)."""
    probes = queries["stops"].combine_chunks()
    shard_tiles = shard["tile"].to_numpy()
    query_idx = np.repeat(np.arange(len(probes)), probes.value_lengths().to_numpy())
    probed_tiles, probe_idx = (
        probes.flatten().field(name).to_numpy() for name in ("tile", "visit")
    )
    query_vectors = to_matrix(queries["vector"])
    shard_vectors = to_matrix(shard["vector"].chunk(0))
    for tile in np.intersect1d(probed_tiles, shard_tiles):
        tile_probes = np.flatnonzero(probed_tiles == tile)
        members = np.flatnonzero(shard_tiles == tile)
        correlations = query_vectors[query_idx[tile_probes]] @ shard_vectors[members].T
        k = min(top_k, len(members))
        top_idx = np.argpartition(-correlations, k - 1, axis=1)[:, :k].ravel()
        row = np.repeat(np.arange(len(tile_probes)), k)
        yield query_idx[tile_probes][row], probe_idx[tile_probes][row], members[
            top_idx
        ], correlations[row, top_idx].clip(-1, 1)


def _find_candidate_peers(
    queries: DataFrame,
    corpus: DataFrame,
    num_peers: int,
    num_buckets: int,
    num_shards: int,
    per_tile: bool = False,
) -> DataFrame:
    """Find each query's `num_peers` most correlated `corpus` vectors per probed shard, or per tile if `per_tile`.

    Tiles are partitioned into shards (`shelf`) and queries into buckets (`party`), so a query vector is shuffled
    once per shard rather than once per tile.
    """
    # Keep one extra match, since a query may match itself.
    top_k = num_peers + 1
    schema = pa.schema(
        {
            "ticker": pa.string(),
            "visit": pa.int32(),
            "peer": pa.string(),
            "correlation": pa.float64(),
        }
    )

    def search_shard(bucket: pa.Table, shard: pa.Table) -> pa.Table:
        results = [schema.empty_table()]
        shard = shard.sort_by("ticker").combine_chunks()
        for start in range(
            0, bucket.num_rows if shard.num_rows else 0, _TICKERS_PER_BATCH
        ):
            query_batch = bucket.slice(start, _TICKERS_PER_BATCH)
            if not (matches := list(_search_tiles(query_batch, shard, top_k))):
                continue
            query_idx, probe_idx, peer_idx, correlation = map(
                np.concatenate, zip(*matches)
            )
            order = np.lexsort((peer_idx, -correlation, query_idx))
            if not per_tile:
                order = order[
                    np.arange(len(order))
                    - query_idx[order].searchsorted(query_idx[order])
                    < top_k
                ]
            tickers = query_batch["ticker"].take(query_idx[order])
            peers = shard["ticker"].take(peer_idx[order])
            results.append(
                pa.table(
                    [tickers, probe_idx[order], peers, correlation[order]],
                    schema=schema,
                )
            )
        return pa.concat_tables(results)

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1)))

    probes = F.transform(
        "route",
        lambda tile, probe_idx: F.struct(tile.alias("tile"), probe_idx.alias("visit")),
    )
    query_side = (
        queries.select("ticker", "vector", probes.alias("stops"))
        .withColumns(
            {
                "party": F.pmod(F.hash("ticker"), F.lit(num_buckets)).cast("bigint"),
                "shelf": explode_range(num_shards),
            }
        )
        .withColumn(
            "stops",
            F.filter(
                "stops", lambda probe: probe["tile"] % num_shards == F.col("shelf")
            ),
        )
        .where(F.size("stops") > 0)
    )
    corpus_side = corpus.withColumns(
        {"party": explode_range(num_buckets), "shelf": F.col("tile") % num_shards}
    )
    cogroup_key = (F.col("party") * num_shards + F.col("shelf")).cast("int")
    query_side, corpus_side = (
        side.withColumn("meeting", cogroup_key)
        .repartition(num_buckets * num_shards, "meeting")
        .groupBy("meeting")
        for side in (query_side, corpus_side)
    )
    return (
        query_side.cogroup(corpus_side)
        .applyInArrow(search_shard, from_arrow_schema(schema))
        .where("ticker != peer")
    )


def _top_peers(candidates: DataFrame, num_peers: int) -> DataFrame:
    ranked = top_n_per_group(
        candidates, ["ticker"], [F.desc("correlation"), "peer"], num_peers, "peer_rank"
    )
    return ranked.select("ticker", "peer_rank", "peer", "correlation")


def _estimate_num_probes(
    exact_matches: DataFrame, num_peers: int, tolerance: float
) -> int:
    """Estimate the probes needed for nearly all peers to be within `tolerance`, from a sample's exhaustive search."""
    thresholds = _top_peers(exact_matches, num_peers).select(
        "ticker", "peer_rank", (F.col("correlation") - tolerance).alias("goal")
    )
    hits = exact_matches.join(F.broadcast(thresholds), "ticker").where(
        "correlation >= goal"
    )
    required_probes = top_n_per_group(
        hits, ["ticker", "peer_rank"], ["visit"], num_peers, "found"
    ).where("found = peer_rank")
    return (
        math.ceil(
            required_probes.agg(F.percentile("visit", _AUDIT_PASS_SHARE)).first()[0]
        )
        + 1
    )


def find_nearest_peers(
    vectors: DataFrame, num_peers: int = 5, tolerance: float = 0.05
) -> DataFrame:
    """Find each ticker's most correlated peers by approximate search, nearly all within `tolerance` of the true ones.

    Each ticker probes only the nearest tiles of an IVF index with sqrt(N) cells, fitted on all N tickers.
    The required probe count depends on the data, so it is calibrated by an exhaustive search for a sample of
    O(sqrt(N)) tickers, which costs no more than building the index. Reported correlations are exact.
    """
    num_tickers = vectors.count()
    if num_tickers < 2:
        return vectors.sparkSession.createDataFrame([], _PEER_SCHEMA)
    index, indexed_vectors = _build_index(vectors, num_tickers)
    tile_assignments = index.visits(indexed_vectors, tiles=1).select(
        "ticker", "vector", F.explode("route").alias("tile")
    )
    corpus = materialize(tile_assignments)
    sample_fraction = _AUDITED_TICKERS_PER_CELL / math.sqrt(num_tickers)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = math.ceil(max(num_tickers / _VECTORS_PER_SIDE, math.sqrt(parallelism)))
    sample_queries = index.visits(
        indexed_vectors.where(F.col("spin") < 2**31 * sample_fraction),
        index.tiles.sum(),
    )
    num_buckets = math.ceil(num_shards * min(sample_fraction, 1))
    exact_matches = materialize(
        _find_candidate_peers(
            sample_queries, corpus, num_peers, num_buckets, num_shards, per_tile=True
        )
    )
    queries = index.visits(
        indexed_vectors,
        _estimate_num_probes(exact_matches, num_peers, tolerance),
        tickers=num_peers + 1,
    )
    return _top_peers(
        _find_candidate_peers(queries, corpus, num_peers, num_shards, num_shards),
        num_peers,
    )
