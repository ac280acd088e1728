"""Batch tokenization that caches token ids so each distinct word is encoded once.

Byte-level BPE tokenizers split a text by `SPLIT_PATTERN` and encode each match independently. A text can therefore
be chunked wherever a match is guaranteed to end, and repeated chunks (nearly all of them) are served from the cache.
"""

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from panelcast.llm.arrays import (
    find,
    to_list_array,
    lengths_to_offsets,
    release_free_memory,
    slice_by_size,
)
from panelcast.llm.text import hash_texts, is_whitespace, texts_to_bytes, bytes_to_texts

# Pre-tokenization regex for byte-level BPE: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CACHE_BYTES = 40 << 20
_BYTES_PER_CALL = 2048


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], filename))


def _chunk_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets at which a `SPLIT_PATTERN` match is guaranteed to end, regardless of context.

    A run of letters ends before any ASCII non-letter, and no match continues from non-whitespace into whitespace.
    """
    is_ascii = data < 128
    is_letter = (data | 32) - np.uint8(97) < 26
    is_space = is_whitespace(data)
    # The only two-byte UTF-8 whitespace characters have the lead byte 0xC2.
    is_non_space = is_ascii & ~is_space
    is_non_space[1:] |= (data[:-1] > 0xC2) & (data[:-1] < 0xE0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_letter[:-1] & is_ascii[1:] & ~is_letter[1:]) | (
        is_non_space[:-1] & is_space[1:]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def concat_lists(lists: pa.ListArray, counts: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups whose sizes are given by `counts`."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(lengths_to_offsets(counts)), lists.values
    )


class ChunkEncoder:
    """Encodes texts with `encode_chunks`, caching chunks in flat arrays that are cleared once over `cache_bytes`."""

    def __init__(
        self,
        encode_chunks: Callable[[list[bytes]], pa.ListArray],
        cache_bytes: int = CACHE_BYTES,
    ):
        self._encode_chunks = encode_chunks
        self._cache_bytes = cache_bytes
        self._forget()

    def _forget(self) -> None:
        self._chunks, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )
        self._sorted_hashes, self._places = np.zeros(0, np.uint64), np.zeros(
            0, np.int32
        )

    def _places_of(self, unique_chunks: pa.Array) -> np.ndarray:
        """Return each chunk's cache index, encoding any misses. Hash matches are verified by comparing bytes."""
        hashes = hash_texts(unique_chunks)
        indices = np.full(len(unique_chunks), -1, np.int32)
        sort_order = np.argsort(hashes)
        found, slots = find(self._sorted_hashes, hashes[sort_order])
        is_hit = pc.equal(
            self._chunks.take(self._places[slots]),
            unique_chunks.take(sort_order[found]),
        )
        indices[sort_order[found]] = np.where(is_hit, self._places[slots], -1)
        if len(misses := sort_order[indices[sort_order] < 0]):
            indices[misses], new_chunks = len(self._chunks) + np.arange(
                len(misses)
            ), unique_chunks.take(misses)
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_chunks(new_chunks.to_numpy(False).tolist())]
            )
            self._chunks = pa.concat_arrays([self._chunks, new_chunks])
            slots = np.searchsorted(self._sorted_hashes, hashes[misses])
            self._sorted_hashes = np.insert(self._sorted_hashes, slots, hashes[misses])
            self._places = np.insert(self._places, slots, indices[misses])
        return indices

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        cache = (self._chunks, self._ids, self._sorted_hashes, self._places)
        if sum(array.nbytes for array in cache) > self._cache_bytes:
            self._forget()
        data, offsets = texts_to_bytes(texts)
        bounds = _chunk_bounds(data, offsets)
        chunks = bytes_to_texts(data, bounds, pa.binary()).dictionary_encode()
        cache_indices = self._places_of(chunks.dictionary)[chunks.indices]
        return concat_lists(
            self._ids.take(cache_indices), np.diff(np.searchsorted(bounds, offsets))
        )


class FileTokenizer:
    """A byte-level BPE tokenizer loaded from a `tokenizers` file. Special tokens are encoded as ordinary text.

    The file is read on the driver. Once broadcast, each Python worker keeps its cache between tasks.
    """

    def __init__(self, path: str, cache_bytes: int = CACHE_BYTES):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._encoder = None
        self._cache_bytes = cache_bytes
        tokenizer = Tokenizer.from_str(self._definition)
        splitter = tokenizer.pre_tokenizer
        is_supported = (
            isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
        )
        added_tokens = [
            token
            for token in tokenizer.get_added_tokens_decoder().values()
            if not token.special
        ]
        if not is_supported or tokenizer.normalizer or added_tokens:
            raise ValueError(
                f"{path} is not a byte-level tokenizer that splits its text by the usual pattern alone"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        self._encoder = self._encoder or ChunkEncoder(self._load(), self._cache_bytes)
        # Parsing the file and reallocating the cache arrays both leave a lot of freed memory to release.
        release_free_memory()
        return self._encoder.encode(texts)

    def _load(self) -> Callable[[list[bytes]], pa.ListArray]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_padding()
        tokenizer.no_truncation()
        token_sizes = np.array(
            [
                len(tokenizer.id_to_token(token_id))
                for token_id in range(tokenizer.get_vocab_size())
            ]
        )

        def encode_chunks(chunks: list[bytes]) -> pa.ListArray:
            """Encode many chunks per call as pre-tokenized words, then split the ids by each chunk's byte length."""
            sizes = np.fromiter(map(len, chunks), np.int64)
            words = [chunk.decode() for chunk in chunks]
            encodings = (
                tokenizer.encode_batch_fast(
                    [words[batch]], is_pretokenized=True, add_special_tokens=False
                )[0].ids
                for batch in slice_by_size(sizes, _BYTES_PER_CALL)
            )
            ids = np.fromiter(chain.from_iterable(encodings), np.int32)
            return to_list_array(
                ids,
                np.diff(
                    np.searchsorted(
                        lengths_to_offsets(token_sizes[ids]), lengths_to_offsets(sizes)
                    )
                ),
            )

        return encode_chunks
