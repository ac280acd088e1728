"""Vectorized text processing on flat arrays of bytes and words, avoiding a Python object per word."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from panelcast.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    release_free_memory,
    slice_by_size,
)

# Tasks process this much text at a time, which bounds their memory usage regardless of the Arrow batch size.
TEXT_BATCH_BYTES = 2 << 20


def texts_to_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their offsets. Null texts are treated as empty."""
    combined = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    non_null = combined.cast(pa.large_binary()).fill_null(b"")
    if not len(non_null):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = non_null.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        non_null.offset : non_null.offset + len(non_null) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets; the inverse of `texts_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def slice_texts_by_bytes(
    texts: pa.Array | pa.ChunkedArray, batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of about `batch_bytes` each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), batch_bytes)


def rebatch_by_text_bytes(
    batches: Iterator[pa.RecordBatch], batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches by the size of their `text` column, using `slice_texts_by_bytes`.

    Python workers are reused across tasks, so free memory is released both before and after processing.
    """
    release_free_memory()
    yield from (
        batch[rows]
        for batch in batches
        for rows in slice_texts_by_bytes(batch["text"], batch_bytes)
    )
    release_free_memory()


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order. Words are delimited by ASCII whitespace."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Split `texts` into words. `codes` holds each word's index in `vocabulary`; `counts` the words per text."""
        data, offsets = texts_to_bytes(texts)
        starts, stops = word_spans(data, offsets)
        words = bytes_to_texts(
            data[~is_whitespace(data)], lengths_to_offsets(stops - starts)
        ).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            np.diff(np.searchsorted(starts, offsets)),
        )

    def hashes(self) -> np.ndarray:
        return hash_texts(self.vocabulary)[self.codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every sliding window of `width` words within a text, and the count per text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return (
            concat_ranges(lengths_to_offsets(self.counts)[:-1], window_counts),
            window_counts,
        )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: the space and the control characters from tab to carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) byte offsets of each word."""
    is_space = np.concatenate([[True], is_whitespace(data), [True]])
    is_boundary = is_space[:-1] | is_space[1:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & ~is_space[1:]), np.flatnonzero(
        is_boundary & ~is_space[:-1]
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(texts))
