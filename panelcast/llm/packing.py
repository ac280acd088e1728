"""Bulk-synchronous best-fit bin packing of documents into training sequences.

Each round range-partitions the pending pieces together with the gaps (free space) of the open sequences, sorted by
descending size. In that order best fit reduces to bracket matching: a gap is an opening bracket, a piece is a closing
one, and each piece gets the smallest fitting gap not taken by a longer piece. Matching brackets have the same nesting
depth, which is a prefix sum, so all ranges are processed in parallel. Planning uses only lengths and keys and does
not shuffle token ids.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.arrays import to_list_array, lengths_to_segment_ids, concat_ranges
from panelcast.llm.rows import deduplicate_by_key
from panelcast.llm.sharing import limit_arrow_batch_size, broadcast_by_value
from panelcast.llm.text import rebatch_by_text_bytes
from panelcast.llm.tokens import CACHE_BYTES, FileTokenizer
from panelcast.sources.folders import materialize_compacted

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>"


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    separator: int = 0,
    cache_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Tokenize each `text` in full, append `separator`, and split the result only if it exceeds `capacity`.

    The first piece holds the remainder and all later pieces are full. `start` is the piece's token offset in the
    document, and `ids_crc32` is the checksum of its ids as little-endian 32-bit integers. A null or empty text yields
    only the separator. Rows with a null `doc_id` are dropped, duplicate ids keep their smallest text, and other
    columns are ignored. `cache_bytes` limits each worker's cache of encoded words and does not affect the result.
    """
    limit_arrow_batch_size(documents.sparkSession)
    tokenizer = broadcast_by_value(
        documents.sparkSession, FileTokenizer(tokenizer_path, cache_bytes)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            encoded = tokenizer.value.encode(batch["text"])
            token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
            token_ids = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(token_counts), separator
            )
            piece_counts = token_counts // capacity + 1
            doc_idx = lengths_to_segment_ids(piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            ends = (token_counts % capacity + 1)[doc_idx] + piece_idx * capacity
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids_crc32": [
                        zlib.crc32(chunk)
                        for chunk in np.split(
                            token_ids.astype("<u4"), np.cumsum(lengths)[:-1]
                        )
                    ],
                    "ids": to_list_array(token_ids, lengths),
                }
            )

    return deduplicate_by_key(documents, "doc_id", "text").mapInArrow(
        tokenize_batches, PIECE_SCHEMA
    )


def _size_histograms(
    pending_df: DataFrame, gaps_df: DataFrame, capacity: int
) -> np.ndarray:
    """Count pieces and gaps by size. The result has shape `(2, capacity + 1)` regardless of corpus size."""
    sizes_df = pending_df.select(F.lit(0).alias("kind"), "size").unionByName(
        gaps_df.select(F.lit(1).alias("kind"), "size")
    )
    histograms = np.zeros((2, capacity + 1), np.int64)
    valid_size = F.when(F.col("size").between(1, capacity), F.col("size"))
    for kind, size, count in sizes_df.groupBy("kind", valid_size).count().collect():
        if size is None:
            raise ValueError(f"Every piece needs a length from 1 to {capacity}")
        histograms[kind, size] = count
    return histograms


def _min_new_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences that any packing needs.

    For each size, the pieces of at least that size must fit both by total length and by count.
    """
    capacity = len(piece_counts) - 1
    surplus = piece_counts - gap_counts
    lower_bound = 0
    for min_size in np.flatnonzero(piece_counts):
        sizes = np.arange(min_size, capacity + 1)
        excess_tokens = surplus[min_size:] @ sizes
        excess_slots = surplus[min_size:] @ (sizes // min_size)
        lower_bound = max(
            lower_bound,
            -(-excess_tokens // capacity),
            -(-excess_slots // (capacity // min_size)),
        )
    return int(lower_bound)


def _split_gaps(gaps_df: DataFrame, piece_counts: np.ndarray) -> DataFrame:
    """Split each gap into slots sized for the longest pending piece that fits, so it can take several per round."""
    sizes = np.arange(len(piece_counts))
    longest_fitting = np.maximum.accumulate(
        np.where(piece_counts > 0, sizes, np.flatnonzero(piece_counts)[0])
    )
    slot_size = F.get(
        F.from_json(F.lit(str(longest_fitting.tolist())), "array<int>"), "size"
    )
    num_slots = F.floor(F.col("size") / slot_size).cast("int")
    slots = F.array_append(
        F.array_repeat(slot_size, num_slots - 1), slot_size + F.col("size") % slot_size
    )
    return gaps_df.filter(num_slots > 0).select(
        "sequence_id", F.posexplode(slots).alias("part", "size")
    )


def _match_pieces_to_gaps(pending_df: DataFrame, gaps_df: DataFrame) -> DataFrame:
    """Run one round of bracket matching.

    Returns each piece with its assigned `sequence_id` (null if unmatched) and each gap with its remaining `size`.
    """
    # Within a size, gaps sort before pieces, and the key order determines which piece gets which gap.
    sort_cols = [
        F.desc("size"),
        F.desc("step"),
        "sequence_id",
        "part",
        "doc_id",
        "piece",
    ]
    events_df = pending_df.withColumn("step", F.lit(-1)).unionByName(
        gaps_df.withColumn("step", F.lit(1)), True
    )
    partitioned_df = materialize_compacted(
        events_df.repartitionByRange(*sort_cols).withColumn(
            "range", F.spark_partition_id()
        )
    )
    preceding_sum = F.sum("net").over(Window.orderBy("range")) - F.col("net")
    # One row per range, so both the window and the broadcast are bounded by the number of partitions.
    range_totals_df = (
        partitioned_df.groupBy("range").agg(F.sum("step").alias("net")).coalesce(1)
    )
    range_offsets_df = range_totals_df.select("range", preceding_sum.alias("carried"))
    is_gap = F.col("step") == 1
    running_window = (
        Window.partitionBy("range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    depth = F.col("carried") + F.sum("step").over(running_window) - is_gap.cast("int")
    # Gaps and pieces alternate at a given depth, so each window partition has at most two rows per size.
    depth_window = Window.partitionBy("depth").orderBy(*sort_cols)
    return materialize_compacted(
        partitioned_df.join(F.broadcast(range_offsets_df), "range")
        .withColumn("depth", depth)
        .select(
            is_gap.alias("is_gap"),
            "doc_id",
            "piece",
            F.when(is_gap, F.col("sequence_id"))
            .otherwise(F.lag("sequence_id").over(depth_window))
            .alias("sequence_id"),
            (
                F.col("size")
                - F.when(is_gap, F.lead("size", 1, 0).over(depth_window)).otherwise(0)
            ).alias("size"),
        )
    )


def pack_best_fit(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each (`doc_id`, `piece`) a `sequence_id` and an `offset` based on its `length`.

    Pieces are laid out contiguously from offset 0. Each round opens only as many sequences as any packing would need,
    and always places the longest pending piece. Ties are broken by key, so the result does not depend on the
    partitioning. Empty input gives empty output. `pieces` is scanned several times, so materialize it first.
    """
    spark = pieces.sparkSession

    def create_empty_sequences(start_id: int, count: int) -> DataFrame:
        return spark.range(start_id, start_id + count).select(
            F.col("id").alias("sequence_id"), F.lit(capacity).alias("size")
        )

    pending_df = pieces.select(
        "doc_id", "piece", F.col("length").cast("int").alias("size")
    )
    assigned_df = pending_df.limit(0).withColumn("sequence_id", F.lit(0).cast("bigint"))
    gaps_df = create_empty_sequences(0, 0)
    num_sequences = 0
    while (histograms := _size_histograms(pending_df, gaps_df, capacity))[0].any():
        num_new = _min_new_sequences(*histograms)
        matches_df = _match_pieces_to_gaps(
            pending_df,
            _split_gaps(
                gaps_df.unionByName(create_empty_sequences(num_sequences, num_new)),
                histograms[0],
            ),
        )
        num_sequences += num_new
        assigned_df = assigned_df.unionByName(
            matches_df.filter("NOT is_gap AND sequence_id IS NOT NULL").drop("is_gap")
        )
        pending_df = matches_df.filter("sequence_id IS NULL").select(
            *pending_df.columns
        )
        gaps_by_sequence = matches_df.filter("is_gap AND size > 0").groupBy(
            "sequence_id"
        )
        gaps_df = materialize_compacted(
            gaps_by_sequence.agg(F.sum("size").cast("int").alias("size"))
        )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("size"), "doc_id", "piece"
    )
    offset = F.sum("size").over(sequence_window) - F.col("size")
    return assigned_df.select("doc_id", "piece", "sequence_id", offset.alias("offset"))


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add or replace `sequence_id` and `offset` on the materialized `pieces` using `pack_best_fit`."""
    return pieces.drop("sequence_id", "offset").join(
        pack_best_fit(pieces, capacity), ["doc_id", "piece"]
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
