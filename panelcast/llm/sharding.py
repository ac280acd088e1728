"""Balanced sharding that co-locates linked documents, using label propagation in pure DataFrame operations.

Based on Ugander and Backstrom (2013). Linked documents start evenly distributed. In each round, every document
proposes a move to the shard that holds most of its neighbours, and quotas allow as many moves as possible without
exceeding any shard's capacity. Documents without links then fill the remaining capacity.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.rows import (
    find_skewed_keys,
    salted_join,
    with_canonical_ids,
    with_group_index,
)
from panelcast.sources.folders import materialize

Routes = Mapping[tuple[int, int], int]


def exact_duplicate_edges(documents: DataFrame) -> DataFrame:
    """Link each duplicate (`a`) to the first document (`b`) with its `digest`: a star graph, rather than all pairs."""
    duplicates = with_canonical_ids(
        documents.select("doc_id", "digest"), "doc_id"
    ).filter("doc_id != original")
    return duplicates.selectExpr("doc_id AS a", "original AS b")


def compute_move_quotas(requested: Routes, free_slots: Sequence[int]) -> Routes:
    """Return the moves allowed per (source, target) shard pair: all swaps first, then moves into free slots."""
    quotas, free_slots = {}, list(free_slots)
    for (source, target), count in requested.items():
        quotas[source, target] = min(count, requested.get((target, source), 0))
    # A slot freed by one move can allow another; such a chain visits each shard at most once.
    for _ in free_slots:
        pending = sorted(
            route
            for route in requested
            if quotas[route] < requested[route] and free_slots[route[1]]
        )
        for source, target in pending:
            extra = min(
                requested[source, target] - quotas[source, target], free_slots[target]
            )
            quotas[source, target] += extra
            free_slots[target] -= extra
            free_slots[source] += extra
        if not pending:
            break
    return quotas


def _edges_and_hubs(nodes: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the edges between `nodes` in both directions, and the high-degree nodes (hubs) that need salting."""
    pairs = links.filter("a != b")
    edges = materialize(
        pairs.select("a", "b")
        .union(pairs.select("b", "a"))
        .toDF("doc_id", "neighbour")
        .distinct()
    )
    hubs = materialize(find_skewed_keys(edges, "neighbour"))
    for join_key, other_col in (("neighbour", "doc_id"), ("doc_id", "neighbour")):
        edges = salted_join(
            edges,
            nodes.toDF(join_key),
            join_key,
            other_col,
            "left_semi",
            hubs.toDF(join_key, "_salts"),
        )
    return materialize(edges), hubs


def _propose_moves(
    edges: DataFrame, hubs: DataFrame, assigned: DataFrame, iteration: int
) -> DataFrame:
    """Find each linked document's `target` shard, which holds most of its neighbours, and the `gain` in uncut edges."""
    neighbours = assigned.selectExpr("doc_id AS neighbour", "shard AS target")
    votes = (
        salted_join(edges, neighbours, "neighbour", "doc_id", crowded=hubs)
        .groupBy("doc_id", "target")
        .count()
    )
    current_votes = F.max(
        F.when(F.col("target") == F.col("shard"), F.col("count")).otherwise(0)
    )
    best_shard = F.max_by(
        "target", F.struct("count", F.xxhash64("doc_id", "target", F.lit(iteration)))
    )
    gain = F.max("count") - current_votes
    return (
        votes.join(assigned, "doc_id")
        .groupBy("doc_id", "shard")
        .agg(best_shard.alias("target"), gain.alias("gain"))
    )


def _resolve_move_conflicts(
    edges: DataFrame, hubs: DataFrame, proposals: DataFrame, iteration: int
) -> DataFrame:
    """When two neighbours both propose a move, defer the one with the lower gain, so every move reduces the edge cut."""
    ranked = proposals.select(
        "doc_id",
        F.struct("gain", F.xxhash64("doc_id", F.lit(iteration)), "doc_id").alias(
            "claim"
        ),
    )
    conflicts = salted_join(
        edges, ranked.toDF("neighbour", "claim"), "neighbour", "doc_id", crowded=hubs
    )
    winners = (
        ranked.unionByName(conflicts.drop("neighbour"))
        .groupBy("doc_id")
        .agg(F.max("claim").alias("claim"))
    )
    return proposals.join(
        winners.filter("claim.doc_id = doc_id"), "doc_id", "left_semi"
    )


def _apply_move_quotas(moves: DataFrame, quotas: Routes, shards: int) -> DataFrame:
    """Keep the highest-gain moves for each (source, target) shard pair, up to its quota."""
    flat_quotas = [
        quotas.get((source, target), 0)
        for source in range(shards)
        for target in range(shards)
    ]
    quota = F.get(
        _bigint_array_literal(flat_quotas), F.col("shard") * shards + F.col("target")
    )
    ranked = with_group_index(
        moves.withColumn("loss", -F.col("gain")),
        "doc_id",
        "place",
        ["shard", "target"],
        ["loss"],
    )
    return ranked.filter(F.col("place") < quota)


def _bigint_array_literal(values: Sequence[int]) -> Column:
    return F.from_json(F.lit(str(list(values))), "array<bigint>")


def _even_split(total: int, shards: int) -> list[int]:
    return [total // shards + (shard < total % shards) for shard in range(shards)]


def assign_balanced_shards(
    documents: DataFrame, links: DataFrame, shards: int = 8, max_rounds: int = 12
) -> DataFrame:
    """Assign each `doc_id` a `shard` and a contiguous, zero-based `slot` in it. Shard sizes differ by at most one.

    `links` holds edges between documents `a` and `b`. Direction, duplicates, self-loops and edges with a null or
    unknown endpoint are ignored. Iteration stops when no move is allowed or after `max_rounds`, which affects only
    the edge cut, not the balance. A group too large for one shard fills it and overflows into others. Rows with a
    null `doc_id` are dropped, repeated ids are deduplicated and other columns are ignored. Ties are broken by
    hashes of `doc_id`, so the result does not depend on partitioning.
    """
    nodes = materialize(
        documents.select("doc_id").filter("doc_id IS NOT NULL").distinct()
    )
    edges, hubs = _edges_and_hubs(nodes, links)
    linked = with_group_index(edges.select("doc_id").distinct(), "doc_id", "start")
    assigned = materialize(
        linked.select("doc_id", (F.col("start") % shards).cast("int").alias("shard"))
    )
    capacities_and_loads = zip(
        _even_split(nodes.count(), shards), _even_split(assigned.count(), shards)
    )
    free_slots = [capacity - load for capacity, load in capacities_and_loads]
    for iteration in range(max_rounds):
        proposals = materialize(
            _propose_moves(edges, hubs, assigned, iteration).filter("gain > 0")
        )
        if not proposals.count():
            break
        moves = materialize(_resolve_move_conflicts(edges, hubs, proposals, iteration))
        requested = {
            (source, target): n
            for source, target, n in moves.groupBy("shard", "target").count().collect()
        }
        quotas = compute_move_quotas(requested, free_slots)
        if not any(quotas.values()):
            break
        allowed = (
            moves if quotas == requested else _apply_move_quotas(moves, quotas, shards)
        ).select("doc_id", "target")
        joined = assigned.join(allowed, "doc_id", "left")
        assigned = materialize(
            joined.select("doc_id", F.coalesce("target", "shard").alias("shard"))
        )
        for (source, target), count in quotas.items():
            free_slots[source] += count
            free_slots[target] -= count

    unlinked = with_group_index(
        nodes.join(assigned, "doc_id", "left_anti"), "doc_id", "place"
    )
    first_free_shard = F.size(
        F.filter(
            _bigint_array_literal(list(accumulate(free_slots))),
            lambda x: x <= F.col("place"),
        )
    )
    all_assigned = assigned.unionByName(
        unlinked.select("doc_id", first_free_shard.alias("shard"))
    )
    return with_group_index(all_assigned, "doc_id", "slot", ["shard"])
