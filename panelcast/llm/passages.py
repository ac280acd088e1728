"""Passage-level deduplication with sharded Aho-Corasick automata.

1. Each window of words gets an anchor (a minimizer): the smallest hash of its word n-grams. Equal windows have equal
   anchors and adjacent windows usually share one, so anchors are counted per stretch of windows, not per window.
2. Stretches with a repeated anchor are shuffled by anchor and compared word by word to verify duplicate passages.
3. Documents are hash-partitioned into shards. Each shard builds an automaton from its verified passages and scans
   all its documents with it to locate every occurrence. The total work is linear in the corpus size.

A shard emits at most two samples of a stretch, however many copies it contains, and a verified passage is sent back
as a position within such a sample rather than as text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
    columns_to_numpy,
    combine_hashes,
    find,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    sliding_reduce,
    factorize_windows,
)
from panelcast.llm.rows import hash_uniform, most_frequent
from panelcast.llm.sharing import limit_arrow_batch_size
from panelcast.llm.text import (
    TEXT_BATCH_BYTES,
    Words,
    rebatch_by_text_bytes,
    texts_to_bytes,
    bytes_to_texts,
    word_spans,
)
from panelcast.operators.skew import get_cpu_bound_partition_count

_ANCHOR_WORDS = 6
# Hot anchors (frequent in a sample, capped in number) would skew the shuffle, so their windows are keyed individually.
# Sampling affects only how windows are partitioned, never which duplicates are found.
_SAMPLED_SHARE = 0.02
_CROWDED_IN_SAMPLE = 20
_MAX_CROWDED = 1_000_000
# The automaton scans a state's transitions linearly, so words are mapped to a small alphabet.
_LETTERS = 16
_BYTES_PER_ROW = 64


@dataclass(frozen=True)
class Stretches:
    """Runs of consecutive windows that take their `anchor` from the same n-gram.

    For each run, `owner` is the text index, `first` the index of its first word and `windows` its window count.
    """

    anchor: np.ndarray
    owner: np.ndarray
    first: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(cls, words: Words, word_hashes: np.ndarray, window: int) -> "Stretches":
        starts, window_counts = words.windows(window)
        ngram_size = min(window, _ANCHOR_WORDS)
        ngram_hashes = sliding_reduce(word_hashes, ngram_size)
        anchors = sliding_reduce(ngram_hashes, window - ngram_size + 1, np.minimum)[
            starts
        ]
        text_idx = lengths_to_segment_ids(window_counts)
        is_run_start = run_start_mask(text_idx, anchors)
        # If the anchor n-gram leaves the window but the minimum is unchanged, another occurrence starts a new run.
        is_run_start[1:] |= ngram_hashes[starts[:-1]] == anchors[:-1]
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            anchors[run_starts].view(np.int64),
            text_idx[run_starts],
            starts[run_starts],
            np.diff(run_starts, append=len(starts)),
        )


def _extract_anchors(sharded_df: DataFrame, window: int) -> DataFrame:
    def compute_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            words = Words.of(batch["text"])
            stretches = Stretches.of(words, words.hashes(), window)
            yield pa.record_batch(
                {
                    "anchor": stretches.anchor,
                    "shard": batch["shard"].take(stretches.owner),
                }
            )

    return sharded_df.select("shard", "text").mapInArrow(
        compute_anchors, "anchor bigint, shard bigint"
    )


def _find_hot_anchors(sharded_df: DataFrame, window: int) -> np.ndarray:
    counts_df = (
        _extract_anchors(
            sharded_df.filter(hash_uniform("shard", "text") < _SAMPLED_SHARE), window
        )
        .groupBy("anchor")
        .count()
    )
    hot_anchors_df = most_frequent(
        counts_df.filter(F.col("count") >= _CROWDED_IN_SAMPLE), _MAX_CROWDED
    )
    return np.sort(hot_anchors_df.toArrow()["anchor"].to_numpy())


def _find_candidate_spans(
    shard: pa.Table, singleton_anchors: np.ndarray, crowded: np.ndarray, window: int
) -> pa.Table:
    """Return the shard's candidate duplicate spans, each with a shuffle `key` that co-locates it with its matches."""
    texts = shard.select(["text"]).sort_by("text")["text"]
    words = Words.of(texts)
    word_hashes = words.hashes()
    stretches = Stretches.of(words, word_hashes, window)
    window_hashes = sliding_reduce(word_hashes, window)
    is_hot = find(crowded, stretches.anchor)[0]
    use_anchor = ~is_hot & ~find(np.sort(singleton_anchors), stretches.anchor)[0]
    hot_windows = concat_ranges(stretches.first[is_hot], stretches.windows[is_hot])
    keys = np.append(
        stretches.anchor[use_anchor], window_hashes[hot_windows].view(np.int64)
    )
    first_window = np.append(stretches.first[use_anchor], hot_windows)
    last_window = np.append(
        (stretches.first + stretches.windows - 1)[use_anchor], hot_windows
    )

    fingerprints = combine_hashes(
        window_hashes[first_window] + (last_window - first_window).astype(np.uint64),
        window_hashes[last_window],
    )
    order = np.argsort(fingerprints, kind="stable")
    sample_idx = np.delete(
        order, 2 + np.flatnonzero(fingerprints[order[2:]] == fingerprints[order[:-2]])
    )
    data, offsets = texts_to_bytes(texts)
    (starts, stops), raw_bytes = word_spans(data, offsets), data.tobytes()
    spans = zip(
        starts[first_window[sample_idx]].tolist(),
        stops[last_window[sample_idx] + window - 1].tolist(),
    )
    return pa.table(
        {
            "key": keys[sample_idx],
            "shard": shard["shard"].take(np.zeros(len(sample_idx), np.int64)),
            "first": first_window[sample_idx],
            "text": pa.array(
                [raw_bytes[start:stop] for start, stop in spans], pa.binary()
            ),
        }
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Compare key-sorted candidates word by word and yield the maximal passages whose windows are all duplicated."""
    carryover = []
    for batch in rebatch_by_text_bytes(batches):
        candidates = pa.concat_batches([*carryover, batch])
        keys, shard_ids, first_words = columns_to_numpy(
            candidates, "key", "shard", "first"
        )
        words = Words.of(candidates["text"])
        starts, window_counts = words.windows(window)
        window_codes = factorize_windows(words.codes, starts, window)
        is_duplicate = np.bincount(window_codes)[window_codes] > 1
        row_idx = lengths_to_segment_ids(window_counts)
        run_starts = np.flatnonzero(run_start_mask(row_idx, is_duplicate))
        lengths = np.diff(run_starts, append=len(starts)) + window - 1
        passages = {
            "shard": shard_ids[row_idx[run_starts]],
            "first": concat_ranges(first_words, window_counts)[run_starts],
            "length": lengths,
        }
        yield pa.record_batch(passages).filter(is_duplicate[run_starts])
        # The last key may continue in the next batch. Identical texts are already verified, so carry over one of each.
        last_key_rows = candidates.filter(keys == keys[-1])
        carryover = [
            last_key_rows.take(
                np.unique(
                    last_key_rows["text"].dictionary_encode().indices, return_index=True
                )[1]
            )
        ]


def _mark_passage_words(words: Words, passages: pa.Table) -> np.ndarray:
    """Build an automaton from the passages, scan every text, and return a mask of the words in any occurrence."""
    match_mask = bytearray(len(words.codes))
    if len(passages):
        letters = (
            (words.codes % _LETTERS + ord("a")).astype(np.uint8).tobytes().decode()
        )
        code_bytes = words.codes.tobytes()
        itemsize = words.codes.itemsize
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        verified_passages = set()
        for start, length in zip(
            passages["first"].to_numpy().tolist(),
            passages["length"].to_numpy().tolist(),
        ):
            automaton.add_word(letters[start : start + length])
            verified_passages.add(
                code_bytes[itemsize * start : itemsize * (start + length)]
            )
        automaton.make_automaton()
        text_offsets = lengths_to_offsets(words.counts).tolist()
        for text_start, text_end in zip(text_offsets, text_offsets[1:]):
            for last_idx, length in automaton.iter(letters[text_start:text_end]):
                stop = text_start + last_idx + 1
                # Different words can map to the same letter, so check the word codes to rule out false positives.
                if (
                    code_bytes[itemsize * (stop - length) : itemsize * stop]
                    in verified_passages
                ):
                    match_mask[stop - length : stop] = b"\1" * length
    return np.frombuffer(match_mask, bool)


def _remove_shard_passages(shard: pa.Table, passages: pa.Table) -> pa.Table:
    shard = shard.sort_by("text")
    words, (data, offsets) = Words.of(shard["text"]), texts_to_bytes(shard["text"])
    match_mask = _mark_passage_words(words, passages)
    text_idx = lengths_to_segment_ids(words.counts)
    # Each word is removed together with its trailing whitespace.
    starts = word_spans(data, offsets)[0]
    byte_lengths = (
        np.minimum(np.append(starts[1:], len(data)), offsets[text_idx + 1]) - starts
    )[match_mask]
    removed_bytes = np.bincount(text_idx[match_mask], byte_lengths, len(shard)).astype(
        np.int64
    )
    cleaned_texts = bytes_to_texts(
        np.delete(data, concat_ranges(starts[match_mask], byte_lengths)),
        offsets - lengths_to_offsets(removed_bytes),
    )
    return pa.table(
        {
            "rest": shard["rest"],
            "text": pc.if_else(shard["text"].is_null(), None, cleaned_texts),
            "n_words": words.counts,
            "n_removed": np.bincount(text_idx[match_mask], minlength=len(shard)),
        }
    )


def strip_repeated_passages(
    documents: DataFrame, window: int = 35, shard_bytes: int = TEXT_BATCH_BYTES
) -> DataFrame:
    """Remove every repeated run of `window` words from `text`, and add `n_words` and `n_removed`.

    Duplicates are detected on the original input and all occurrences are removed, including repeats within one
    document. The remaining text keeps its whitespace, so documents without a repeated run are unchanged, as are null
    and empty texts. Each row is a separate document regardless of `doc_id`, so duplicate rows match each other.
    Other columns pass through, except that existing `n_words` and `n_removed` columns are replaced.
    """
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    total_bytes = (
        documents.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _BYTES_PER_ROW)
        ).first()[0]
        or 0
    )
    num_shards = max(
        get_cpu_bound_partition_count(spark), -(-total_bytes // shard_bytes)
    )
    passthrough_cols = [
        "`" + name.replace("`", "``") + "`"
        for name in documents.drop("text", "n_words", "n_removed").columns
    ]

    def build_sharded_df() -> DataFrame:
        """Assign shards. Spark reuses identical exchanges, so texts are shuffled once although two steps group them."""
        shard = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_shards))
        return documents.select(
            shard.alias("shard"),
            F.col("text").alias("text"),
            F.struct(*passthrough_cols).alias("rest"),
        )

    hot_anchors = spark.sparkContext.broadcast(
        _find_hot_anchors(build_sharded_df(), window)
    )
    by_anchor = _extract_anchors(build_sharded_df(), window).groupBy("anchor")
    singletons_df = (
        by_anchor.agg(F.count("*").alias("count"), F.min("shard").alias("shard"))
        .filter("count = 1")
        .drop("count")
    )
    candidates_df = (
        build_sharded_df()
        .groupBy("shard")
        .cogroup(singletons_df.groupBy("shard"))
        .applyInArrow(
            lambda shard, singletons: _find_candidate_spans(
                shard, singletons["anchor"].to_numpy(), hot_anchors.value, window
            ),
            "key bigint, shard bigint, first bigint, text binary",
        )
    )
    sorted_df = candidates_df.repartition("key").sortWithinPartitions("key")
    passages_df = sorted_df.mapInArrow(
        lambda batches: _verify_candidates(batches, window),
        "shard bigint, first bigint, length bigint",
    )
    schema = (
        build_sharded_df()
        .selectExpr("rest", "string(NULL) AS text", "0L AS n_words", "0L AS n_removed")
        .schema
    )
    cleaned_df = (
        build_sharded_df()
        .groupBy("shard")
        .cogroup(passages_df.groupBy("shard"))
        .applyInArrow(_remove_shard_passages, schema)
    )
    return cleaned_df.select("rest.*", "text", "n_words", "n_removed")
