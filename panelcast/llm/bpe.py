"""Byte-level BPE encoding and decoding, implemented as DuckDB queries inside each Spark partition.

Partitions are processed independently, with no shuffle. Each task splits its texts into words and passes the
uncached words to a recursive query, which applies the same byte-pair merges as the `tiktoken` library.
"""

import base64
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
    columns_to_numpy,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    slice_by_size,
)
from panelcast.llm.sharing import limit_arrow_batch_size
from panelcast.llm.text import slice_texts_by_bytes
from panelcast.llm.tokens import SPLIT_PATTERN, ChunkEncoder, concat_lists

# Each row is one token of a word: its byte range from `start` to `stop`, and the next token (`follower`). Each
# iteration joins these pairs to the merge table and merges every word's lowest-ranked pair, the leftmost on a tie:
# the left row is dropped, the right row becomes the merged token, and the preceding row's `follower` is updated.
BPE_MERGE_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, follower, settled) AS (
    SELECT word, start, start + 1, token, follower, false FROM word_bytes
    UNION ALL (
        WITH pairs AS (
            SELECT word, stop, merged::BIGINT << 32 | start AS rank_and_start
            FROM tokens LEFT JOIN merges USING (token, follower)
            WHERE NOT settled
        ), best AS (
            SELECT
                word,
                (min(rank_and_start) >> 32)::INT AS merged,
                (min(rank_and_start) & 2147483647)::INT AS left_start,
                arg_min(stop, rank_and_start) AS right_start
            FROM pairs
            GROUP BY word
        )
        SELECT
            word,
            if(start = right_start, left_start, start),
            stop,
            if(start = right_start, merged, token),
            if(stop = left_start, merged, follower),
            merged IS NULL
        FROM tokens JOIN best USING (word)
        WHERE start IS DISTINCT FROM left_start
    )
)
SELECT word, token FROM tokens WHERE settled ORDER BY word, start
"""

BPE_DECODE_SQL = """
SELECT owner, list(spelling ORDER BY place) AS spellings
FROM text_tokens JOIN vocabulary USING (token)
GROUP BY owner
"""

_BYTES_PER_QUERY = 400_000
_TOKENS_PER_QUERY = 400_000
# Each merge costs one iteration, so words longer than _WINDOW bytes are encoded as a batch of overlapping windows.
_WINDOW = 320
_STRIDE = 192
_WINDOWS_PER_QUERY = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a `.tiktoken` file. Each line has a Base64-encoded token and its rank, which is also its id."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_merge_table(ranks: Mapping[bytes, int]) -> pa.Table:
    """Build a table of all token pairs whose concatenation is also a token."""
    merges = [
        (ranks[token[:split]], ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    return pa.table(
        list(np.array(merges, np.int32).reshape(-1, 3).T),
        ["token", "follower", "merged"],
    )


class BpeCodec:
    """Per-task BPE encoder and decoder, backed by an in-memory database with the merge table and vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int], merges: pa.Table):
        self._ranks = ranks
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._token_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_sizes[list(ranks.values())] = [len(token) for token in ranks]
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._chunks = ChunkEncoder(self._encode_chunks)
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(merges).create("merges")
        vocabulary = pa.table(
            {"token": pa.array(ranks.values(), pa.int32()), "spelling": list(ranks)}
        )
        self._database.from_arrow(vocabulary).create("vocabulary")

    def close(self) -> None:
        self._database.close()
        self._chunks = None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return pa.concat_arrays(
            [
                self._chunks.encode(texts[batch_slice])
                for batch_slice in slice_texts_by_bytes(texts)
            ]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        batch_slices = slice_by_size(
            ids.value_lengths().fill_null(0).to_numpy(), _TOKENS_PER_QUERY
        )
        return pa.concat_arrays(
            [self._decode_step(ids[batch_slice]) for batch_slice in batch_slices]
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _query(
        self, sql: str, view_name: str, columns: Mapping[str, np.ndarray]
    ) -> pa.Table:
        table = pa.table(
            {column: pa.array(values, pa.int32()) for column, values in columns.items()}
        )
        return self._database.register(view_name, table).sql(sql).to_arrow_table()

    def _decode_step(self, ids: pa.ListArray) -> pa.Array:
        tokens = ids.flatten()
        counts = ids.value_lengths().fill_null(0).to_numpy()
        columns = {
            "owner": lengths_to_segment_ids(counts),
            "place": np.arange(len(tokens)),
            "token": tokens,
        }
        result = self._query(BPE_DECODE_SQL, "text_tokens", columns)
        if pc.sum(
            pc.list_value_length(result["spellings"]), min_count=0
        ).as_py() != len(tokens):
            raise ValueError("An id is null or not in the vocabulary")
        texts = pc.binary_join(result["spellings"].combine_chunks(), b"")
        return texts.take(
            pc.index_in(np.arange(len(ids), dtype=np.int32), result["owner"])
        ).fill_null(b"")

    def _encode_chunks(self, chunks: list[bytes]) -> pa.ListArray:
        matches = [self._split(chunk.decode()) for chunk in chunks]
        words = pa.array(chain.from_iterable(matches), pa.binary()).dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        # A word that is in the vocabulary maps directly to its token, even if the merges would give another result.
        is_known_or_long = np.array(
            [word in self._ranks or len(word) > _WINDOW for word in unique_words]
        )
        known_or_long_ids = [
            [self._ranks[word]] if word in self._ranks else self._merge_long(word)
            for word in unique_words[is_known_or_long]
        ]
        ids = pa.concat_arrays(
            [
                self._merge(unique_words[~is_known_or_long]),
                pa.array(known_or_long_ids, pa.list_(pa.int32())),
            ]
        )
        inverse_order = np.argsort(np.argsort(is_known_or_long, kind="stable"))
        return concat_lists(
            ids.take(inverse_order[words.indices]),
            np.fromiter(map(len, matches), np.int64),
        )

    def _merge(self, words: list[bytes] | np.ndarray) -> pa.ListArray:
        all_sizes = np.fromiter(map(len, words), np.int64)
        encoded_batches = [pa.array([], pa.list_(pa.int32()))]
        for batch_slice in slice_by_size(all_sizes, _BYTES_PER_QUERY):
            sizes = all_sizes[batch_slice]
            tokens = self._byte_tokens[
                np.frombuffer(b"".join(words[batch_slice]), np.uint8)
            ]
            next_tokens = np.roll(tokens, -1)
            next_tokens[np.cumsum(sizes) - 1] = -1
            columns = {
                "word": lengths_to_segment_ids(sizes),
                "start": concat_ranges(0, sizes),
                "token": tokens,
                "follower": next_tokens,
            }
            word_indices, ids = columns_to_numpy(
                self._query(BPE_MERGE_SQL, "word_bytes", columns), "word", "token"
            )
            encoded_batches.append(to_list_array(ids, np.bincount(word_indices)))
        return pa.concat_arrays(encoded_batches)

    def _merge_long(self, word: bytes) -> list[int]:
        """Encode a long word in overlapping windows and splice adjacent windows at a token they share.

        A token sequence is a word's encoding if and only if every adjacent pair is the encoding of its own bytes,
        and splicing preserves this invariant. If two windows share no token, backtrack to progressively earlier
        tokens and retry.
        """
        spans, encoded_end, backtrack = [], 0, 2
        while encoded_end < len(word):
            origin = spans[-backtrack][0] if backtrack <= len(spans) else 0
            # Measure strides from a token boundary so that the windows of a repetitive word stay aligned.
            starts = range(
                encoded_end - (encoded_end - origin) % _STRIDE, len(word), _STRIDE
            )[:_WINDOWS_PER_QUERY]
            windows = [
                (origin if start == starts[0] else start, start + _WINDOW)
                for start in starts
            ]
            backtrack *= 2
            for (start, stop), ids in zip(
                windows, self._merge([word[start:stop] for start, stop in windows])
            ):
                tokens = ids.values.to_numpy()
                window_spans = list(
                    zip(
                        (
                            start + lengths_to_offsets(self._token_sizes[tokens])
                        ).tolist(),
                        tokens.tolist(),
                    )
                )
                if start == 0:
                    spans = window_spans
                elif not _splice_spans(spans, window_spans):
                    break
                encoded_end, backtrack = stop, 2
        return [token for _, token in spans]


def _splice_spans(
    spans: list[tuple[int, int]], next_spans: list[tuple[int, int]]
) -> bool:
    """Splice `next_spans` into `spans` in place at their last common (start, token). Return False if there is none."""
    index_by_span = {span: index for index, span in enumerate(next_spans)}
    for i in reversed(range(len(spans))):
        if spans[i] in index_by_span:
            spans[i:] = next_spans[index_by_span[spans[i]] :]
            return True
        if spans[i][0] < next_spans[0][0]:
            break
    return False


def _codec_column(
    df: DataFrame,
    ranks_path: str,
    codec_method: Callable,
    column: str,
    result_type: str,
) -> Column:
    limit_arrow_batch_size(df.sparkSession)
    ranks = read_ranks(ranks_path)
    broadcast_tables = df.sparkSession.sparkContext.broadcast(
        (ranks, build_merge_table(ranks))
    )

    @F.arrow_udf(result_type)
    def apply_codec(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(BpeCodec(*broadcast_tables.value)) as codec:
            yield from (codec_method(codec, batch) for batch in batches)

    return apply_codec(column)


def encode(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Add the token `ids` of the full `text`, using the ranks in a `.tiktoken` file and no special tokens.

    Null or empty text yields no ids, and words may be of any length. Rows are encoded independently, so duplicate
    rows are preserved. Other columns pass through, except that an existing `ids` column is replaced.
    """
    return documents.withColumn(
        "ids",
        _codec_column(documents, ranks_path, BpeCodec.encode, "text", "array<int>"),
    )


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode `ids` into the binary column `decoded`. A null list yields empty bytes; an unknown id fails the job."""
    return encoded_df.withColumn(
        "decoded",
        _codec_column(encoded_df, ranks_path, BpeCodec.decode, "ids", "binary"),
    )


def encode_and_decode(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Apply `encode` and then `decode`, using one Python worker and database per task instead of two."""
    round_trip = _codec_column(
        documents,
        ranks_path,
        BpeCodec.round_trip,
        "text",
        "ids array<int>, decoded binary",
    )
    return documents.withColumns(
        {name: round_trip[name] for name in ("ids", "decoded")}
    )
