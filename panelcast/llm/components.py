"""Distributed connected components, without collecting the full edge list in any task or on the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import columns_to_numpy
from panelcast.llm.rows import salted_join
from panelcast.sources.folders import materialize_compacted

_FOREST_SCHEMA = "child bigint, parent bigint"
_EDGES_PER_BATCH = 1_000_000


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find in memory. Return the sorted node ids and the smallest id in each node's component."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
    return nodes, nodes[roots]


def _build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    nodes, roots = find_local_roots(
        *columns_to_numpy(pa.Table.from_batches(batches), "child", "parent")
    )
    return pa.record_batch({"child": nodes, "parent": roots}).filter(nodes != roots)


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges, in bounded chunks, with star graphs that preserve connectivity."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGES_PER_BATCH:
            yield _build_star_edges(buffer)
            buffer = []
    if buffer:
        yield _build_star_edges(buffer)


def _contract_forest(forest_df: DataFrame) -> DataFrame:
    """Contract the edges in each partition. Sorting first keeps the result deterministic across task retries."""
    return forest_df.sortWithinPartitions("child", "parent").mapInArrow(
        _contract_partition, _FOREST_SCHEMA
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each non-root `node` and the smallest id in its component, `component_id`.

    Alternates the two steps of Kiveris et al. (2014) until every component is a star: union the parents of each
    node, then repoint each edge to its parent's parent. Neither step increases the edge count, and the join is
    salted to handle skew at star centres.
    """
    forest_df = edges_df.toDF("child", "parent")
    while True:
        forest_df = materialize_compacted(
            _contract_forest(
                _contract_forest(forest_df).repartition("child")
            ).distinct()
        )
        # In a star, every node has exactly one parent once the centre is given a self-loop.
        with_self_loops = forest_df.union(forest_df.select("parent", "parent"))
        parent_bounds = with_self_loops.groupBy("child").agg(
            F.min("parent").alias("lowest"), F.max("parent").alias("highest")
        )
        unconverged_df = materialize_compacted(
            parent_bounds.filter("lowest != highest").selectExpr(
                "child AS parent", "lowest"
            )
        )
        if not unconverged_df.count():
            return forest_df.toDF("node", "component_id")
        joined_df = salted_join(forest_df, unconverged_df, "parent", "child", "left")
        forest_df = joined_df.select(
            "child", F.coalesce("lowest", "parent").alias("parent")
        )
