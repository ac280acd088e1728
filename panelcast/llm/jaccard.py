"""Exact Jaccard similarity self-join on word shingles, using count-vector R-trees.

Prefix filtering: under any fixed token order, two sets that meet the threshold share a token in their prefixes.
Bucketing the corpus by prefix token therefore loses no matches. Within each bucket, `rtree.CountRTree` finds the
candidate pairs whose count vectors could meet the threshold, and these are verified against the actual words.

Only connected components are needed, so a large cluster of near-duplicates is never expanded into all its pairs. The
first pass links each set to its best candidate, and the second searches exhaustively across the remaining components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
    HashIndex,
    columns_to_numpy,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    slice_by_size,
    sliding_reduce,
    rebatch_by_key,
    factorize_windows,
)
from panelcast.llm.components import connected_components
from panelcast.llm.rows import (
    find_skewed_keys,
    hash_uniform,
    can_broadcast,
    most_frequent,
    deduplicate_by_key,
    salted_join,
    with_canonical_ids,
    anti_join_ids,
)
from panelcast.llm.rtree import count_vectors, find_candidate_pairs
from panelcast.llm.sharing import limit_arrow_batch_size, broadcast_by_value
from panelcast.llm.text import (
    TEXT_BATCH_BYTES,
    Words,
    rebatch_by_text_bytes,
    texts_to_bytes,
)
from panelcast.operators.ranking import top_n_per_group
from panelcast.sources.folders import materialize_compacted

# A shingle's token is also its sort key: sampled frequency, then descending length, then hash. Rare shingles sort
# first, which keeps buckets small. Sampling affects only performance, never the result.
_HASH_BITS = 52
_LENGTH_BITS = 6
_COMMONNESS_BITS = 5
_SAMPLED_SHARE, _MAX_COMMON = 0.02, 500_000
# The first pass needs only one good match per set, so searching a small block of each cluster is enough.
_FIRST_CELL_ROWS, _RUNNERS_UP = 128, 8
_LARGE_BUCKET_ROWS = 32


def _split_and_pad_words(texts: pa.Array, width: int) -> Words:
    """Split texts into lowercase words, padding short texts with empty words so that they form one shingle."""
    words = Words.of(pc.ascii_lower(texts))
    pad_counts = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    codes = np.insert(
        words.codes,
        np.repeat(np.cumsum(words.counts), pad_counts),
        len(words.vocabulary),
    )
    return Words(
        pa.concat_arrays([words.vocabulary, pa.array([""])]),
        codes,
        words.counts + pad_counts,
    )


def _distinct_per_text(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct values and the text index of each value. Sorts `values` in place."""
    for segment in np.split(values, np.cumsum(counts)[:-1]):
        segment.sort()
    text_ids = lengths_to_segment_ids(counts)
    is_distinct = run_start_mask(text_ids, values)
    return values[is_distinct], text_ids[is_distinct]


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's token, with its frequency bits unset, and the shingle count of each text."""
    words = _split_and_pad_words(texts, width)
    starts, counts = words.windows(width)
    byte_offsets = lengths_to_offsets(
        pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    )
    inverted_lengths = np.maximum(
        (1 << _LENGTH_BITS) - 1 - (byte_offsets[starts + width] - byte_offsets[starts]),
        0,
    )
    hashes = sliding_reduce(words.hashes(), width)[starts] >> np.uint64(64 - _HASH_BITS)
    return inverted_lengths << _HASH_BITS | hashes.view(np.int64), counts


def _block(num_blocks: Column, *columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), num_blocks)


def _build_prefix_index(signatures: DataFrame) -> DataFrame:
    """Return one row per document and shared prefix `token`, with the `count` of prefixes containing that token."""
    postings = signatures.select("doc_id", F.explode("prefix").alias("token"))
    buckets = materialize_compacted(
        postings.groupBy("token").count().filter("count > 1")
    )
    skewed_keys = find_skewed_keys(buckets, "token", F.col("count"))
    return materialize_compacted(
        salted_join(postings, buckets, "token", "doc_id", crowded=skewed_keys)
    )


def _find_mixed_buckets(labelled_postings: DataFrame) -> DataFrame:
    """Find tokens that also occur outside their `majority` component, and assign each a search `bucket`.

    Similar sets share many tokens. To avoid emitting a pair once per token, tokens that occur in the same sets are
    deduplicated, and all tokens of a large cluster share a bucket, whose `members` and `outsiders` are upper bounds.
    """
    mixed_tokens = (
        labelled_postings.groupBy("token", "component_id")
        .agg(
            *map(
                F.expr,
                [
                    "count(*) AS count",
                    "min(doc_id) AS leader",
                    "bit_xor(xxhash64(doc_id)) AS roster",
                ],
            )
        )
        .groupBy("token")
        .agg(
            F.sum("count").alias("count"),
            F.max(F.struct("count", "component_id", "leader")).alias("largest"),
            F.bit_xor("roster").alias("roster"),
        )
        .filter("largest.count < count")
        .groupBy("count", "largest", "roster")
        .agg(F.min("token").alias("token"))
    )
    bucket = F.when(
        F.col("largest.count") >= _LARGE_BUCKET_ROWS, F.xxhash64("largest.leader")
    ).otherwise(F.col("token"))
    bucket_window = Window.partitionBy("bucket")
    return mixed_tokens.withColumn("bucket", bucket).select(
        "token",
        "count",
        "bucket",
        F.col("largest.component_id").alias("majority"),
        F.sum("count").over(bucket_window).alias("members"),
        F.sum(F.col("count") - F.col("largest.count"))
        .over(bucket_window)
        .alias("outsiders"),
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    """Stages of the similarity join. Each cell holds about `cell_rows` `indexed` sets and as many `probes`."""

    documents: DataFrame
    width: int
    threshold: Fraction
    cell_rows: int

    def _common_tokens(self) -> tuple[HashIndex, np.ndarray]:
        width = self.width

        def extract_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_bytes(batches):
                yield pa.record_batch(
                    {
                        "token": _distinct_per_text(
                            *_hash_shingles(batch["text"], width)
                        )[0]
                    }
                )

        sample = self.documents.filter(
            hash_uniform("doc_id") < _SAMPLED_SHARE
        ).mapInArrow(extract_tokens, "token bigint")
        frequent_tokens = most_frequent(
            sample.groupBy("token").count().filter("count > 1"), _MAX_COMMON
        )
        tokens, counts = columns_to_numpy(
            frequent_tokens.toArrow().sort_by("token"), "token", "count"
        )
        log_counts = np.minimum(
            np.log2(counts).astype(np.int64), (1 << _COMMONNESS_BITS) - 1
        )
        return HashIndex(tokens), log_counts << (_HASH_BITS + _LENGTH_BITS)

    def signatures(self) -> DataFrame:
        """Compute each document's set size, `digest`, count vector (`counts`) and `prefix` for prefix filtering."""
        common_tokens_bc = broadcast_by_value(
            self.documents.sparkSession, self._common_tokens()
        )
        width = self.width
        threshold = self.threshold

        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index, frequency_bits = common_tokens_bc.value
            for batch in rebatch_by_text_bytes(batches):
                tokens, shingle_counts = _hash_shingles(batch["text"], width)
                found, positions = index.find(tokens)
                tokens[found] |= frequency_bits[positions]
                tokens, text_ids = _distinct_per_text(tokens, shingle_counts)
                sizes = np.bincount(text_ids, minlength=len(batch))
                max_unmatched = (
                    sizes
                    * (threshold.denominator - threshold.numerator)
                    // threshold.denominator
                )
                prefix_lengths, offsets = np.minimum(
                    max_unmatched + 1, sizes
                ), lengths_to_offsets(sizes)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_shingles": sizes,
                        "digest": [
                            xxhash.xxh3_128_digest(doc_tokens)
                            for doc_tokens in np.split(tokens, offsets[1:-1])
                        ],
                        "counts": count_vectors(tokens, sizes),
                        "prefix": to_list_array(
                            tokens[concat_ranges(offsets[:-1], prefix_lengths)],
                            prefix_lengths,
                        ),
                    }
                )

        schema = "doc_id bigint, n_shingles bigint, digest binary, counts binary, prefix array<bigint>"
        return self.documents.mapInArrow(compute_signatures, schema)

    def first_cells(self, prefix_index: DataFrame) -> DataFrame:
        """Assign each set to a random block of its largest bucket and of one of its next largest buckets.

        This makes a cluster's blocks overlap and connect, and also reaches sets that lack the cluster's top token.
        """
        ranked = top_n_per_group(
            prefix_index,
            ["doc_id"],
            [F.desc("count"), "token"],
            1 + _RUNNERS_UP,
            "choice",
        )
        selected = ranked.filter(
            F.col("choice").isin(1, 2 + _block(F.lit(_RUNNERS_UP), "doc_id"))
        )
        num_blocks = F.ceil(F.col("count") / min(self.cell_rows, _FIRST_CELL_ROWS))
        cell = F.xxhash64("token", _block(num_blocks, "doc_id", "token"))
        role_exprs = ["true AS probes", "true AS indexed"]
        return selected.withColumn("cell", cell).selectExpr(
            "cell", "doc_id", "doc_id AS component_id", *role_exprs
        )

    def remaining_cells(
        self, prefix_index: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Build bounded-size cells that compare the sets outside each bucket's largest component with all its sets."""
        joined = prefix_index.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        labelled = materialize_compacted(
            joined.selectExpr(
                "token", "doc_id", "coalesce(component_id, doc_id) AS component_id"
            )
        )
        mixed_buckets = materialize_compacted(_find_mixed_buckets(labelled))
        skewed_keys = find_skewed_keys(mixed_buckets, "token", F.col("count"))
        bucket_members = (
            salted_join(labelled, mixed_buckets, "token", "doc_id", crowded=skewed_keys)
            .drop("token", "count")
            .distinct()
        )
        num_probe_blocks, num_index_blocks = (
            F.ceil(F.col(name) / self.cell_rows) for name in ("outsiders", "members")
        )
        is_probe = F.col("probes")
        other_block = F.col("other")
        cell = F.xxhash64(
            "bucket",
            F.when(is_probe, _block(num_probe_blocks, "doc_id")).otherwise(other_block),
            F.when(is_probe, other_block).otherwise(_block(num_index_blocks, "doc_id")),
        )
        num_other_blocks = F.when(is_probe, num_index_blocks).otherwise(
            num_probe_blocks
        )
        return (
            bucket_members.withColumn("probes", F.explode(F.lit([False, True])))
            .filter(~is_probe | (F.col("component_id") != F.col("majority")))
            .withColumn("other", F.explode(F.sequence(F.lit(0), num_other_blocks - 1)))
            .select(
                cell.alias("cell"),
                "doc_id",
                "component_id",
                "probes",
                (~is_probe).alias("indexed"),
            )
        )

    def survivors(
        self, cells: DataFrame, signatures: DataFrame, best_only: bool
    ) -> DataFrame:
        """Return the candidate pairs from different components that the R-tree cannot prune.

        With `best_only`, keep only each set's best candidate among those with a smaller id.
        """
        threshold = self.threshold

        def search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_key(batches, "cell"):
                doc_ids, component_ids = columns_to_numpy(
                    batch, "doc_id", "component_id"
                )
                best_bounds = np.zeros(len(doc_ids))
                best_match_ids = doc_ids.copy()
                for left, right, bounds in find_candidate_pairs(batch, threshold):
                    if best_only:
                        bounds = np.where(doc_ids[right] < doc_ids[left], bounds, -1)
                        np.maximum.at(best_bounds, left, bounds)
                        is_best = bounds == best_bounds[left]
                        best_match_ids[left[is_best]] = doc_ids[right[is_best]]
                    else:
                        is_cross_component = component_ids[left] != component_ids[right]
                        yield pa.record_batch(
                            {
                                "a": doc_ids[left[is_cross_component]],
                                "b": doc_ids[right[is_cross_component]],
                            }
                        )
                yield pa.record_batch({"a": doc_ids, "b": best_match_ids}).filter(
                    doc_ids != best_match_ids
                )

        vectors = signatures.selectExpr("doc_id", "n_shingles AS size", "counts")
        points = salted_join(materialize_compacted(cells), vectors, "doc_id", "cell")
        pairs = (
            points.repartition("cell")
            .sortWithinPartitions("cell")
            .mapInArrow(search_cells, "a bigint, b bigint")
        )
        return pairs.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, comparing their actual words rather than hashes."""
        width, threshold = self.width, self.threshold

        @F.arrow_udf("boolean")
        def meets_threshold(text_pairs: pa.Array) -> pa.Array:
            results = []
            for chunk in slice_by_size(
                np.diff(texts_to_bytes(text_pairs.flatten())[1][::2]), TEXT_BATCH_BYTES
            ):
                words = _split_and_pad_words(text_pairs[chunk].flatten(), width)
                starts, counts = words.windows(width)
                shingles, text_ids = _distinct_per_text(
                    factorize_windows(words.codes, starts, width).copy(), counts
                )
                total_sizes = np.bincount(text_ids // 2)
                union_sizes = np.bincount(_distinct_per_text(shingles, total_sizes)[1])
                results.append(
                    (total_sizes - union_sizes) * threshold.denominator
                    >= union_sizes * threshold.numerator
                )
            return pa.array(np.concatenate(results))

        endpoints = materialize_compacted(
            pairs.withColumn("doc_id", F.explode(F.array("a", "b")))
        )
        if can_broadcast(endpoints):
            with_texts = self.documents.join(F.broadcast(endpoints), "doc_id")
        else:
            with_texts = salted_join(
                endpoints.withColumn("pair", F.xxhash64("a", "b")),
                self.documents,
                "doc_id",
                "pair",
            )
        text_pairs = with_texts.groupBy("a", "b").agg(
            F.collect_list("text").alias("texts")
        )
        return materialize_compacted(
            text_pairs.filter(meets_threshold("texts")).select("a", "b")
        )


def jaccard_components(
    documents: DataFrame, width: int = 5, threshold: float = 0.8, cell_rows: int = 512
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id`, the smallest `doc_id` in its connected component.

    A document is represented by its set of `width`-word shingles after ASCII lowercasing; a shorter text is a single
    shingle. Two documents match when their Jaccard similarity is at least `threshold`, compared in integer arithmetic,
    with no false negatives. A null text, or one without words, has an empty set and matches nothing. Rows with a null
    `doc_id` are dropped, duplicate `doc_id`s keep their smallest text, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    limit_arrow_batch_size(documents.sparkSession)
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    join = _SimilarityJoin(
        deduplicate_by_key(documents, "doc_id", "text"),
        width,
        exact_threshold,
        cell_rows,
    )
    signatures = materialize_compacted(join.signatures())
    non_empty_docs = signatures.filter("n_shingles > 0").select(
        "doc_id", "n_shingles", "digest"
    )
    canonical_ids = materialize_compacted(with_canonical_ids(non_empty_docs, "doc_id"))
    prefix_index = _build_prefix_index(
        anti_join_ids(
            signatures, canonical_ids.filter("doc_id != original").select("doc_id")
        )
    )

    components = connected_components(
        join.verified(
            join.survivors(join.first_cells(prefix_index), signatures, best_only=True)
        )
    )
    cross_edges = join.verified(
        join.survivors(
            join.remaining_cells(prefix_index, components), signatures, best_only=False
        )
    )
    if cross_edges.count():
        components = connected_components(components.union(cross_edges))

    labelled = salted_join(
        canonical_ids,
        components.withColumnRenamed("node", "original"),
        "original",
        "doc_id",
        "left",
    )
    empty_docs = signatures.filter("n_shingles = 0").selectExpr(
        "doc_id", "n_shingles", "doc_id AS component_id"
    )
    return labelled.selectExpr(
        "doc_id", "n_shingles", "coalesce(component_id, original) AS component_id"
    ).union(empty_docs)
