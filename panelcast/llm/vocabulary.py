"""Build a frequency-ranked vocabulary from a corpus and encode texts as n-grams of word ids."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
    columns_to_numpy,
    find,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
)
from panelcast.llm.rows import salted_join
from panelcast.llm.sharing import limit_arrow_batch_size
from panelcast.llm.text import Words, hash_texts, rebatch_by_text_bytes
from panelcast.operators.ranking import with_running_totals
from panelcast.sources.folders import materialize

UNKNOWN_WORD_ID = 0

_BYTES_PER_BATCH = 4 << 20
_WORDS_PER_FLUSH = 2_000_000

# Converts matrices to record batches. Each matrix column holds a doc_id followed by the word ids of one n-gram.
NgramConsumer = Callable[[Iterator[np.ndarray]], Iterator[pa.RecordBatch]]


def _tokenize(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the lowercased words, with an empty end token after each text, and the vocabulary's hash keys.

    Keys are negative, so they never collide with word ids.
    """
    words = Words.of(pc.ascii_lower(texts))
    vocabulary = pa.concat_arrays([words.vocabulary, pa.array([""])])
    codes = np.insert(words.codes, np.cumsum(words.counts), len(words.vocabulary))
    return Words(vocabulary, codes, words.counts + 1), (
        hash_texts(vocabulary) | np.uint64(1 << 63)
    ).view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_buffer() -> list[pa.RecordBatch]:
        by_word = pa.Table.from_batches(buffer).group_by("word", use_threads=False)
        return by_word.aggregate([("count", "sum")]).to_batches()

    buffer = []
    for batch in rebatch_by_text_bytes(batches, _BYTES_PER_BATCH):
        words, keys = _tokenize(batch["text"])
        buffer.append(
            pa.record_batch({"word": keys, "count": np.bincount(words.codes)})
        )
        if sum(map(len, buffer)) > _WORDS_PER_FLUSH:
            yield from aggregate_buffer()
            buffer = []
    if buffer:
        yield from aggregate_buffer()


@dataclass(frozen=True)
class FrequencySpectrum:
    """The number of words with each count, by descending count. N tokens have fewer than sqrt(2N) distinct counts."""

    counts: np.ndarray
    words: np.ndarray

    @property
    def tokens(self) -> int:
        return int(self.counts @ self.words)

    @property
    def size(self) -> int:
        return int(self.words.sum())

    def count_of(self, ids: np.ndarray) -> np.ndarray:
        """Return the count for each word id, or 0 for `UNKNOWN_WORD_ID`. Ids are 1-based ranks by descending count."""
        return np.append(0, self.counts)[
            np.searchsorted(lengths_to_offsets(self.words), ids)
        ]


@dataclass(frozen=True)
class Vocabulary:
    """All words in the training texts. A bounded number of `frequent` words is broadcast; `rare` words are joined."""

    spectrum: FrequencySpectrum
    frequent: Broadcast
    rare: DataFrame | None

    @classmethod
    def of(cls, documents: DataFrame, broadcast_words: int) -> "Vocabulary":
        limit_arrow_batch_size(documents.sparkSession, _BYTES_PER_BATCH)
        partial_counts = documents.select("text").mapInArrow(
            _count_words, "word bigint, count_sum bigint"
        )
        word_counts = partial_counts.groupBy("word").agg(
            F.sum("count_sum").alias("count")
        )
        ranked = with_running_totals(
            word_counts, [], [F.desc("count"), "word"], {"id": F.lit(1)}
        )
        words = materialize(ranked.select("word", "count", "id"))
        spectrum = (
            words.groupBy("count")
            .agg(F.count("*").alias("words"))
            .toArrow()
            .sort_by([("count", "descending")])
        )
        spectrum = FrequencySpectrum(*columns_to_numpy(spectrum, "count", "words"))
        frequent = (
            words.filter(F.col("id") <= broadcast_words)
            .select("word", F.col("id").cast("int"))
            .toArrow()
        )
        lookup = documents.sparkSession.sparkContext.broadcast(
            columns_to_numpy(frequent.sort_by("word"), "word", "id")
        )
        rare = (
            words.filter(F.col("id") > broadcast_words).drop("count")
            if spectrum.size > broadcast_words
            else None
        )
        return cls(spectrum, lookup, rare)

    def map_grams(
        self, documents: DataFrame, order: int, consumer: NgramConsumer, schema: str
    ) -> DataFrame:
        """Apply `consumer` to the n-gram ending at each token. Texts are left-padded with the end token.

        N-grams with a rare word are resolved by a join, so a document's n-grams may be spread over several tasks.
        """
        frequent = self.frequent
        all_broadcast = self.rare is None
        columns = ["doc_id", *(f"word_{position}" for position in range(order))]

        def extract_ngrams(
            batches: Iterator[pa.RecordBatch], resolved: bool
        ) -> Iterator[np.ndarray]:
            known_keys, known_ids = frequent.value
            for batch in rebatch_by_text_bytes(batches, _BYTES_PER_BATCH):
                words, keys = _tokenize(batch["text"])
                ids, sort_order = (
                    np.full(len(keys), UNKNOWN_WORD_ID)
                    if all_broadcast
                    else keys.copy()
                ), np.argsort(keys)
                found, indices = find(known_keys, keys[sort_order])
                ids[sort_order[found]] = known_ids[indices]
                tokens, positions = ids[words.codes], concat_ranges(0, words.counts)
                context = [
                    np.where(positions < lag, ids[-1], np.roll(tokens, lag))
                    for lag in range(order - 1, 0, -1)
                ]
                matrix = np.stack(
                    [
                        batch["doc_id"].to_numpy()[
                            lengths_to_segment_ids(words.counts)
                        ],
                        *context,
                        tokens,
                    ]
                )
                matrix = (
                    matrix
                    if all_broadcast
                    else matrix[:, (matrix[1:] >= 0).all(axis=0) == resolved]
                )
                if matrix.size:
                    yield matrix

        def extract_unresolved(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(list(matrix), columns)
                for matrix in extract_ngrams(batches, resolved=False)
            )

        def consume_joined(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return consumer(
                np.stack(columns_to_numpy(batch, *columns)) for batch in batches
            )

        frequent_df = documents.mapInArrow(
            lambda batches: consumer(extract_ngrams(batches, resolved=True)), schema
        )
        if all_broadcast:
            return frequent_df
        rare_df = materialize(
            documents.mapInArrow(
                extract_unresolved, ", ".join(f"{name} bigint" for name in columns)
            )
        )
        for name in columns[1:]:
            joined = salted_join(
                rare_df,
                self.rare.withColumnRenamed("word", name),
                name,
                "doc_id",
                "left",
            )
            rare_df = joined.withColumn(
                name, F.coalesce("id", F.greatest(name, F.lit(UNKNOWN_WORD_ID)))
            ).select(columns)
        return frequent_df.union(rare_df.mapInArrow(consume_joined, schema))


def unigram_scores(
    documents: DataFrame, vocabulary: Vocabulary, smoothing: float = 0.5
) -> DataFrame:
    """Return `n_tokens`, `n_known` and `base_score` for each `doc_id`.

    `base_score` is the document's log10 probability under a unigram model with additive `smoothing`.
    """
    spectrum = vocabulary.spectrum
    smoothed_total = spectrum.tokens + smoothing * (spectrum.size + 1)

    def sum_by_document(matrices: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for doc_ids, word_ids in matrices:
            counts, starts = spectrum.count_of(word_ids), np.flatnonzero(
                run_start_mask(doc_ids)
            )
            terms = [
                np.ones(len(word_ids), np.int64),
                counts > 0,
                np.log10((counts + smoothing) / smoothed_total),
            ]
            sums = [np.add.reduceat(term, starts) for term in terms]
            yield pa.record_batch(
                [doc_ids[starts], *sums],
                ["doc_id", "n_tokens", "n_known", "base_score"],
            )

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double"
    partial_sums = vocabulary.map_grams(documents, 1, sum_by_document, schema)
    return partial_sums.groupBy("doc_id").agg(
        *[F.sum(name).alias(name) for name in partial_sums.columns[1:]]
    )
