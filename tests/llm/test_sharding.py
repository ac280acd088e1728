"""Test that shards are balanced, contiguous and deterministic, and that linked documents are co-located."""

import zlib
from itertools import combinations

from panelcast.llm.queries import shard_documents
from panelcast.llm.sharding import assign_balanced_shards, compute_move_quotas
from panelcast.llm.tables import SCHEMAS, read_corpus_table
from tests.llm.made_up import EDGE_CASE_TEXTS, make_df, collect_sorted_rows

EDGES_SCHEMA = "a bigint, b bigint"


def _assert_balanced_and_contiguous(assignments, num_shards: int) -> None:
    counts = assignments.shard.value_counts().reindex(range(num_shards), fill_value=0)
    assert (
        counts.sum() == len(assignments) == assignments.doc_id.nunique()
        and counts.max() - counts.min() <= 1
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def test_duplicate_documents_share_a_shard(spark, medium_dir):
    documents = read_corpus_table(spark, medium_dir, "documents")
    assignments = (
        shard_documents(spark, medium_dir).join(documents, "doc_id").toPandas()
    )
    _assert_balanced_and_contiguous(assignments, 8)
    assert (
        len(assignments) == documents.count()
        and assignments.groupby("text").shard.nunique().max() == 1
    )


def test_move_quotas_allow_swaps_then_fill_spare_capacity_along_chains():
    assert compute_move_quotas({(0, 1): 5, (1, 0): 2}, [0, 1]) == {(0, 1): 3, (1, 0): 2}
    assert compute_move_quotas({(0, 1): 4, (1, 2): 3}, [0, 0, 2]) == {
        (0, 1): 2,
        (1, 2): 2,
    }


def test_oversized_component_fills_one_shard(spark, cluster_routes):
    documents = make_df(spark, [(doc_id, None) for doc_id in [*range(600), 5, None]])
    clique_edges = [
        pair
        for start in range(200, 300, 4)
        for pair in combinations(range(start, start + 4), 2)
    ]
    edges = (
        [(leaf, 0) for leaf in range(200)]
        + clique_edges
        + [(1, 0), (0, 1), (None, 3), (3, 9999)]
    )
    assignments = assign_balanced_shards(
        documents, make_df(spark, edges, EDGES_SCHEMA), shards=4, max_rounds=4
    ).toPandas()
    _assert_balanced_and_contiguous(assignments, 4)
    shard_by_id = assignments.set_index("doc_id").shard.sort_index()
    assert (
        len(assignments) == 600 and (shard_by_id[:200] == shard_by_id[0]).sum() >= 110
    )
    assert (
        sum(shard_by_id[a] != shard_by_id[b] for a, b in clique_edges)
        < len(clique_edges) / 3
    )


def test_sharding_handles_edge_cases_and_ignores_input_partitioning(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "é" * 2_000_000]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    documents = make_df(spark, rows, SCHEMAS["documents"])
    for name, num_partitions in (("one", 1), ("five", 5)):
        documents.repartition(num_partitions).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
    result = shard_documents(spark, f"{tmp_path}/one", 3)
    encoded = [(text or "").encode() for text in texts]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "rows", None)
        for doc_id, data in enumerate(encoded)
    ]
    assert (
        collect_sorted_rows(
            result, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
        == expected
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(
        shard_documents(spark, f"{tmp_path}/five", 3)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            assign_balanced_shards(
                make_df(spark, []), make_df(spark, [(1, 2)], EDGES_SCHEMA)
            )
        )
        == []
    )
