"""Test connected components, the Jaccard join and span deduplication against brute-force references."""

import random
import tracemalloc
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from panelcast.llm import passages
from panelcast.llm.components import connected_components
from panelcast.llm.jaccard import jaccard_components
from panelcast.llm.passages import strip_repeated_passages
from panelcast.llm.rtree import CountRTree, Points
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    make_df,
    sort_rows,
    random_words,
    collect_sorted_rows,
    split_words,
)


def test_connected_components_on_path_and_star_graphs(spark, cluster_routes):
    path = random.Random(0).sample(range(-100, 200), 300)
    edges = [
        *pairwise(path),
        *((999, leaf) for leaf in range(500, 900)),
        (1001, 1000),
        (1000, 1001),
        (1002, 1002),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    result = connected_components(
        make_df(spark, edges, "a bigint, b bigint", clash=False)
    )
    assert collect_sorted_rows(result) == sort_rows(
        (node, root) for node, root in roots.items() if node != root
    )


def test_count_rtree_returns_exactly_the_pairs_within_jaccard_bound():
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 6, (400, 6)).astype(np.uint8)
    points = Points(
        rng.integers(3, size=400), counts.sum(axis=1, dtype=np.int64), counts
    )
    actual_pairs = {
        pair
        for probe, point, _ in CountRTree(points).search(points, Fraction(4, 5))
        for pair in zip(probe, point)
    }
    overlap = np.minimum(counts[:, None], counts).sum(axis=2)
    union = points.size[:, None] + points.size - overlap
    is_candidate = (5 * overlap >= 4 * union) & (points.cell[:, None] == points.cell)
    assert actual_pairs == set(zip(*np.nonzero(is_candidate)))


def test_count_rtree_search_bounds_memory_on_dense_cluster_of_long_texts():
    counts = np.full((100, 4096), 9, np.uint8)
    points = Points(np.zeros(100, np.int64), counts.sum(axis=1, dtype=np.int64), counts)
    tracemalloc.start()
    pair_count = sum(
        len(probe) for probe, _, _ in CountRTree(points).search(points, Fraction(4, 5))
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert pair_count == 100 * 100 and peak < 16 << 20


def _expected_near_duplicate_groups(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text, lower=True)
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
            if words
        }
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    roots = find_connected_components(shingles, edges)
    return sort_rows(
        (doc_id, len(shingles[doc_id]), roots[doc_id]) for doc_id in shingles
    )


def _replace_random_words(words: list[str], num_edits: int, seed: int) -> str:
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return " ".join(
        f"edit{seed}" if i in positions else word for i, word in enumerate(words)
    )


def test_jaccard_join_is_exact_on_dense_clusters_chains_and_borderline_pairs(
    spark, cluster_routes
):
    dense_words = random_words(150, 1)
    borderline_words = random_words(100, 2)
    chain_words = random_words(400, 3)
    texts = [_replace_random_words(dense_words, 1, seed) for seed in range(150)] + [
        " ".join(dense_words)
    ] * 140
    texts += [
        _replace_random_words(borderline_words, 1 + seed % 3, seed)
        for seed in range(80)
    ]
    texts += [
        " ".join(chain_words[start : start + 103])
        for start in (0, 8, 16, 24, 33, 41, 49, 58)
    ]
    random.Random(4).shuffle(texts)
    result = jaccard_components(make_df(spark, enumerate(texts)), 4, 0.85, cell_rows=16)
    assert collect_sorted_rows(result) == _expected_near_duplicate_groups(
        dict(enumerate(texts)), 4, 85
    )


def test_jaccard_join_handles_edge_cases_and_ties_at_threshold(spark):
    at_threshold = random_words(14, 5)
    below_threshold = random_words(13, 6)
    long_doc = random_words(400_000, 7)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\nB",
        "a b c",
        "É",
        "é",
        " ".join(long_doc),
        _replace_random_words(long_doc, 500, 0),
    ]
    texts += [
        " ".join(at_threshold),
        " ".join(at_threshold[:12]),
        " ".join(below_threshold),
        " ".join(below_threshold[:11]),
    ]
    rows = [*enumerate(texts), (None, "a b"), (14, "A b"), (14, "zz")]
    assert collect_sorted_rows(
        jaccard_components(make_df(spark, rows))
    ) == _expected_near_duplicate_groups(dict(enumerate(texts)), 5, 80)
    assert collect_sorted_rows(jaccard_components(make_df(spark, []))) == []


def _expected_span_deduplication(rows: list[tuple], window: int) -> list[tuple]:
    tokenized = [split_words(text) for _, text in rows]
    ngram_counts = Counter(
        tuple(words[i : i + window])
        for words in tokenized
        for i in range(len(words) - window + 1)
    )
    result = []
    for (doc_id, _), words in zip(rows, tokenized):
        duplicate_starts = [
            i
            for i in range(len(words) - window + 1)
            if ngram_counts[tuple(words[i : i + window])] > 1
        ]
        removed_positions = {
            i + offset for i in duplicate_starts for offset in range(window)
        }
        result.append(
            (
                doc_id,
                [word for i, word in enumerate(words) if i not in removed_positions],
                len(words),
                len(removed_positions),
            )
        )
    return sort_rows(result)


def _run_span_deduplication(
    spark, rows: list[tuple], window: int, **options
) -> list[tuple]:
    deduplicated_df = strip_repeated_passages(
        make_df(spark, rows), window, **options
    ).select("doc_id", "text", "n_words", "n_removed")
    return sort_rows(
        (doc_id, split_words(text), *counts)
        for doc_id, text, *counts in deduplicated_df.collect()
    )


@pytest.mark.parametrize("window", [1, 4, 12])
def test_span_deduplication_with_small_vocabulary(
    spark, cluster_routes, monkeypatch, window
):
    monkeypatch.setattr(passages, "_SAMPLED_SHARE", 1.0)
    vocab_size = {1: 4000, 4: 9, 12: 2}[window]
    rows = [
        (seed, " ".join(random_words(seed, seed, vocab_size))) for seed in range(70)
    ]
    assert _run_span_deduplication(
        spark, rows, window, shard_bytes=500
    ) == _expected_span_deduplication(rows, window)


def test_span_deduplication_handles_window_boundary_frequent_spans_and_edge_cases(
    spark,
):
    full_window_span, short_span, frequent_span = (
        " ".join(random_words(count, count)) for count in (35, 34, 60)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        f"a {full_window_span} b",
        f"a2 {short_span} b",
        f"c {short_span} d",
        "ho " * 36,
        "hi " * 35,
        "la di " * 5000,
    ]
    texts += [
        " ".join(random_words(300_000, 0)) + "\n" + full_window_span.replace(" ", "\t")
    ]
    texts += [f"own{n} {frequent_span} end{n}" for n in range(1500)]
    rows = [*enumerate(texts), *[(None, " ".join(random_words(40, 9)))] * 2]
    assert _run_span_deduplication(spark, rows, 35) == _expected_span_deduplication(
        rows, 35
    )
    assert _run_span_deduplication(spark, [], 35) == []


def test_span_deduplication_preserves_whitespace_and_extra_columns(spark):
    rows = [
        (1, " One\ttwo\nred green blue\nthree\n"),
        (2, "red  green blue"),
        (3, " as\n\nit was "),
        (4, None),
    ]
    deduplicated_df = strip_repeated_passages(make_df(spark, rows), 3)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, " One\ttwo\nthree\n"),
        (2, ""),
        rows[2],
        rows[3],
    ]
    assert set(collect_sorted_rows(deduplicated_df, "shard", "rest", "`a.b`")) == {
        ("extra",) * 3
    }
