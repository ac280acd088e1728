"""Word n-gram language model with Katz backoff, for scoring documents.

The probability of a seen n-gram is its Good-Turing discounted count divided by its context's total count. An unseen
n-gram gets the context's backoff weight times its lower-order probability. The weight normalises each context's
probabilities to sum to exactly 1 over the vocabulary plus one unknown word. Counts are not pruned.

Tables are partitioned by the last word of the context, so all the orders needed to score a token are co-located.
Frequent contexts are split across several partitions by the following word. N-grams are shuffled and stored as
compressed columns of word ids, a few bytes each.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
    columns_to_numpy,
    combine_hashes,
    find,
    to_list_array,
    run_start_mask,
)
from panelcast.llm.rows import deduplicate_by_key, salted_join
from panelcast.llm.sharing import broadcast_by_value
from panelcast.llm.vectors import to_padded_matrix
from panelcast.llm.vocabulary import (
    UNKNOWN_WORD_ID,
    FrequencySpectrum,
    Vocabulary,
    unigram_scores,
)
from panelcast.operators.skew import (
    get_cpu_bound_partition_count,
    assign_salts,
    find_hot_keys,
    get_salt_limit,
)
from panelcast.sources.folders import materialize

# Counts above this are considered reliable and are not discounted.
_MAX_DISCOUNTED_COUNT = 5
_MIN_PARTITIONS = 32
_SUM_COLUMNS = ("total", "spared", "shorter")
_LOOKUP_RESULT_COLUMNS = ["doc_id", "context", "amount"]


def _compress_matrix(matrix: np.ndarray) -> bytes:
    """Compress rows of 64-bit values one byte plane at a time, since most planes of small values are all zeros."""
    planes = (
        np.ascontiguousarray(matrix)
        .view(np.uint8)
        .reshape(len(matrix), -1, 8)
        .transpose(0, 2, 1)
    )
    compressor = zstandard.ZstdCompressor(1).compressobj(size=planes.size)
    # Flush a block after each plane so that it gets its own entropy coding table.
    blocks = (
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for row in planes
        for plane in row
    )
    return b"".join(blocks) + compressor.flush()


def _decompress_matrix(
    compressed: bytes, num_rows: int, dtype: type = np.int64
) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        num_rows, 8, -1
    )
    return np.stack(list(planes.transpose(1, 0, 2)), axis=2).view(dtype)[:, :, 0]


def _sum_ngram_counts(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the sorted distinct columns of `ngrams`, with their summed counts appended as the last row."""
    keys = ngrams[0]
    for word_ids in ngrams[1:]:
        radix = int(word_ids.max()) + 1
        keys = (
            keys
            if int(keys.max()) * radix < 2**62
            else np.unique(keys, return_inverse=True)[1]
        ) * radix + word_ids
    sort_order = np.argsort(keys)
    starts = np.flatnonzero(run_start_mask(keys[sort_order]))
    return np.vstack(
        [
            ngrams.take(sort_order[starts], axis=1),
            np.add.reduceat(counts[sort_order], starts),
        ]
    )


def good_turing_discounts(frequencies: np.ndarray) -> np.ndarray:
    """Return the amount to subtract from counts 0, 1, 2, ..., given the number of n-grams with counts 1, 2, ...

    Katz's formula needs smooth frequencies. If any discount ratio is not between 0 and 1, retry with a lower count
    cutoff. As a last resort, discount only singletons, by 0.5.
    """
    for cutoff in range(_MAX_DISCOUNTED_COUNT, 1, -1):
        count_of_counts = frequencies[: cutoff + 1]
        counts = np.arange(1, cutoff + 1)
        if (
            count_of_counts.all()
            and (
                correction := (cutoff + 1)
                * count_of_counts[cutoff]
                / count_of_counts[0]
            )
            < 1
        ):
            ratios = (
                (counts + 1) * count_of_counts[1:] / (counts * count_of_counts[:-1])
                - correction
            ) / (1 - correction)
            if ((ratios > 0) & (ratios < 1)).all():
                return np.concatenate([[0], counts * (1 - ratios), [0]])
    return np.array([0, 0.5, 0])


def _count_frequencies(
    counts: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    return np.bincount(
        np.minimum(counts, _MAX_DISCOUNTED_COUNT + 2),
        weights,
        _MAX_DISCOUNTED_COUNT + 3,
    )[1:-1]


@dataclass(frozen=True)
class _Layout:
    """Maps n-grams to partitions. `spread` holds each frequent context's partition count, then 1 for all others."""

    parts: int
    spread: np.ndarray

    @classmethod
    def of(
        cls, spectrum: FrequencySpectrum, tokens_per_part: int, min_partitions: int
    ) -> "_Layout":
        num_partitions = (
            1
            << (
                max(min_partitions, -(-spectrum.tokens // tokens_per_part)) - 1
            ).bit_length()
        )
        fanout = np.minimum(
            np.ceil(spectrum.counts / max(spectrum.tokens, 1) * 4 * num_partitions),
            num_partitions,
        ).astype(np.int64)
        return cls(
            num_partitions,
            np.concatenate(
                [
                    [num_partitions],
                    np.repeat(fanout, np.where(fanout > 1, spectrum.words, 0)),
                    [1],
                ]
            ),
        )

    def spread_of(self, word_ids: np.ndarray) -> np.ndarray:
        return self.spread.take(word_ids, mode="clip")

    def deal(
        self, matrix: np.ndarray, context_ids: np.ndarray, word_ids: np.ndarray
    ) -> pa.RecordBatch:
        """Partition the columns of `matrix`, preserving their order, and return one compressed row per partition."""
        hashes = (
            combine_hashes(context_ids.view(np.uint64), word_ids.view(np.uint64))
            >> np.uint64(1)
        ).view(np.int64)
        partition_ids = (
            context_ids + hashes % self.spread_of(context_ids) * (2 * context_ids + 1)
        ) & (self.parts - 1)
        sort_order = np.argsort(
            partition_ids.astype(np.min_scalar_type(self.parts)), kind="stable"
        )
        starts = np.flatnonzero(run_start_mask(partition_ids[sort_order]))
        compressed = [
            _compress_matrix(matrix.take(indices, axis=1))
            for indices in np.split(sort_order, starts[1:])
        ]
        return pa.record_batch(
            {"part": partition_ids[sort_order[starts]], "grams": compressed}
        )


@dataclass(frozen=True)
class _SmoothingParams:
    """Parameters shared by all partitions: the word counts and the `good_turing_discounts` for each n-gram length."""

    spectrum: FrequencySpectrum
    discounts: Mapping[int, np.ndarray]

    def spared(self, length: int, counts: np.ndarray) -> np.ndarray:
        return self.discounts[length].take(counts, mode="clip")


def _reserve_backoff_mass(
    total: np.ndarray, backoff_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add a pseudocount to contexts with no backoff mass, so that no word has zero probability."""
    return total + (backoff_mass == 0), backoff_mass + (backoff_mass == 0)


class _UnigramModel:
    """Base case of the backoff recursion. The mass freed by discounting goes to the unknown word."""

    length = 1

    def __init__(self, smoothing: _SmoothingParams):
        self.smoothing = smoothing
        backoff_mass = (
            smoothing.spared(1, smoothing.spectrum.counts) @ smoothing.spectrum.words
        )
        self._total, self._unknown = _reserve_backoff_mass(
            smoothing.spectrum.tokens, backoff_mass
        )

    def kept(self, ngrams: np.ndarray) -> np.ndarray:
        counts = self.smoothing.spectrum.count_of(ngrams[0])
        return np.where(
            ngrams[0] == UNKNOWN_WORD_ID,
            self._unknown,
            counts - self.smoothing.spared(1, counts),
        )

    def totals_of(self, contexts: np.ndarray) -> np.ndarray:
        return np.full(contexts.shape[1], self._total)

    def evaluate(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.log10(self.kept(ngrams) / self._total), np.zeros(
            ngrams.shape[1], np.int8
        )


class _Table:
    """One partition's sorted n-grams of a single length. Backs off to the lower-order table, `shorter`."""

    def __init__(self, row: Mapping, lower_order: "_Table | _Unigrams"):
        self.shorter = lower_order
        self.smoothing = lower_order.smoothing
        self.length = row["length"]
        matrix = _decompress_matrix(row["grams"], self.length + 1)
        self._grams = matrix[:-1]
        self._counts = matrix[-1]
        self._kept = self._counts - self.smoothing.spared(self.length, self._counts)
        self._starts = np.flatnonzero(run_start_mask(*self._grams[:-1]))
        self.contexts = self._grams[:-1, self._starts]
        self.weights = (
            _decompress_matrix(row["weights"], 2, np.float64)
            if row.get("weights")
            else None
        )
        # Store the trie as sorted arrays. Each prefix's key combines its parent's position with its last word id.
        self._radix = self.smoothing.spectrum.size + 1
        self._prefixes = []
        positions = 0
        for word_ids in self._grams:
            keys = positions * self._radix + word_ids
            is_first = run_start_mask(keys)
            self._prefixes.append(keys[is_first])
            positions = np.cumsum(is_first) - 1

    def walk(self, ngrams: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each trie level, return the columns of `ngrams` whose prefix matches and those prefixes' positions."""
        columns = np.arange(ngrams.shape[1])
        positions = 0
        matches = []
        for keys, word_ids in zip(self._prefixes, ngrams):
            found, positions = find(keys, positions * self._radix + word_ids[columns])
            columns = columns[found]
            matches.append((columns, positions))
        return matches

    def kept(self, seen_ngrams: np.ndarray) -> np.ndarray:
        return self._kept[self.walk(seen_ngrams)[-1][1]]

    def totals_of(self, seen_contexts: np.ndarray) -> np.ndarray:
        return self.weights[0][self.walk(seen_contexts)[-1][1]]

    def context_sums(self) -> np.ndarray:
        """Sum the counts, discounts and lower-order discounted counts over the words seen after each context."""
        terms = np.stack(
            [
                self._counts,
                self._counts - self._kept,
                self.shorter.kept(self._grams[1:]),
            ]
        )
        return np.add.reduceat(terms, self._starts, axis=1)

    def normalise(self, sums: np.ndarray) -> None:
        """Set each context's total and log10 backoff weight: backoff mass over its unseen words' lower-order mass."""
        total, backoff_mass = _reserve_backoff_mass(sums[0], sums[1])
        lower_order_total = self.shorter.totals_of(self.contexts[1:])
        self.weights = np.stack(
            [
                total,
                np.log10(
                    backoff_mass
                    / total
                    * lower_order_total
                    / (lower_order_total - sums[2])
                ),
            ]
        )

    def evaluate(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each last word's log10 probability and the length of its longest context in this partition."""
        (with_context, context_positions), (seen, ngram_positions) = self.walk(ngrams)[
            -2:
        ]
        (totals, log_probs), context_lengths = np.zeros((2, ngrams.shape[1])), np.zeros(
            ngrams.shape[1], np.int8
        )
        totals[with_context], log_probs[with_context] = self.weights.take(
            context_positions, axis=1
        )
        log_probs[seen] = np.log10(self._kept[ngram_positions] / totals[seen])
        unseen = np.delete(np.arange(len(log_probs)), seen)
        lower_order_log_probs, context_lengths[unseen] = self.shorter.evaluate(
            ngrams[1:, unseen]
        )
        log_probs[unseen] += lower_order_log_probs
        context_lengths[with_context] = self.length - 1
        return log_probs, context_lengths


def _contexts_to_list_array(contexts: np.ndarray) -> pa.ListArray:
    return to_list_array(contexts.T.ravel(), np.full(contexts.shape[1], len(contexts)))


def _iter_ngram_tables(
    partition: pa.Table, smoothing: _SmoothingParams
) -> Iterator[_Table]:
    """Yield a partition's n-gram tables. Its rows must be sorted by length."""
    table = _UnigramModel(smoothing)
    for row in partition.to_pylist():
        yield (table := _Table(row, table))


def _group_by_partition(df: DataFrame) -> GroupedData:
    return df.repartition(
        get_cpu_bound_partition_count(df.sparkSession), "part"
    ).groupBy("part")


def _count_ngrams(
    documents: DataFrame, vocabulary: Vocabulary, layout: _Layout, order: int
) -> DataFrame:
    """Return one row per partition and length, with its `grams` and their counts, and the count-of-counts."""

    def count_batches(matrices: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for matrix in matrices:
            ngram_counts = _sum_ngram_counts(
                matrix[1:], np.ones(matrix.shape[1], np.int64)
            )
            yield layout.deal(ngram_counts, ngram_counts[-3], ngram_counts[-2])

    def merge_counts(partition: pa.Table) -> pa.Table:
        ngram_counts = np.hstack(
            [
                _decompress_matrix(compressed, order + 1)
                for compressed in partition["grams"].to_pylist()
            ]
        )
        rows = []
        for length in range(order, 1, -1):
            ngram_counts = _sum_ngram_counts(
                ngram_counts[-length - 1 : -1], ngram_counts[-1]
            )
            stats = {
                "tokens": ngram_counts[-1].sum(),
                "frequencies": _count_frequencies(ngram_counts[-1]),
            }
            rows.append(
                {
                    "part": partition["part"][0].as_py(),
                    "length": length,
                    "grams": _compress_matrix(ngram_counts),
                    **stats,
                }
            )
        return pa.Table.from_pylist(rows)

    partial_counts = vocabulary.map_grams(
        documents, order, count_batches, "part bigint, grams binary"
    )
    schema = "part bigint, length bigint, grams binary, tokens bigint, frequencies array<bigint>"
    return _group_by_partition(partial_counts).applyInArrow(merge_counts, schema)


def _with_backoff_weights(
    counts: DataFrame, layout: _Layout, smoothing: _SmoothingParams
) -> DataFrame:
    """Add each table's compressed context `weights` and its `split` contexts, which are summed across partitions."""
    smoothing_bc = broadcast_by_value(counts.sparkSession, smoothing)

    def sum_split_contexts(partition: pa.Table) -> pa.Table:
        results = []
        for table in _iter_ngram_tables(
            partition.sort_by("length"), smoothing_bc.value
        ):
            is_split = layout.spread_of(table.contexts[-1]) > 1
            contexts = _contexts_to_list_array(table.contexts[:, is_split])
            columns = [
                np.full(len(contexts), partition["part"][0].as_py()),
                contexts,
                *table.context_sums()[:, is_split],
            ]
            results.append(pa.table(columns, ["part", "context", *_SUM_COLUMNS]))
        return pa.concat_tables(results)

    def compute_weights(partition: pa.Table, global_sums: pa.Table) -> pa.Table:
        partition = partition.sort_by("length")
        weights = []
        split_backoffs = []
        for table in _iter_ngram_tables(partition, smoothing_bc.value):
            sums = table.context_sums()
            split_sums = global_sums.filter(
                global_sums["length"].to_numpy() == table.length
            )
            positions = table.walk(
                to_padded_matrix(split_sums["context"], table.length - 1).T
            )[-1][1]
            sums[:, positions] = columns_to_numpy(split_sums, *_SUM_COLUMNS)
            table.normalise(sums)
            weights.append(_compress_matrix(table.weights))
            backoffs = {
                "context": _contexts_to_list_array(table.contexts[:, positions]),
                "backoff": table.weights[1, positions],
            }
            split_backoffs.append(
                to_list_array(
                    pa.record_batch(backoffs).to_struct_array(), [len(positions)]
                )
            )
        return partition.append_column("weights", [weights]).append_column(
            "split", pa.concat_arrays(split_backoffs)
        )

    tables = counts.select("part", "length", "grams")
    partial_sums = _group_by_partition(tables.toDF(*tables.columns)).applyInArrow(
        sum_split_contexts,
        "part bigint, context array<bigint>, total double, spared double, shorter double",
    )
    # Each context has at most one row per partition.
    global_sums = partial_sums.withColumns(
        {name: F.sum(name).over(Window.partitionBy("context")) for name in _SUM_COLUMNS}
    )
    cogrouped = _group_by_partition(tables).cogroup(
        _group_by_partition(global_sums.withColumn("length", F.size("context") + 1))
    )
    split_field = "split array<struct<context: array<bigint>, backoff: double>>"
    return cogrouped.applyInArrow(
        compute_weights,
        f"part bigint, length bigint, grams binary, weights binary, {split_field}",
    )


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model.

    `tables` has one row per `part` and n-gram `length`, materialized in the shared folder. `busy` lists the hot
    partitions, which are salted across several tasks during scoring.
    """

    order: int
    vocabulary: Vocabulary
    layout: _Layout
    smoothing: _SmoothingParams
    tables: DataFrame
    busy: DataFrame


def fit_katz_model(
    documents: DataFrame,
    order: int = 2,
    tokens_per_part: int = 2_500_000,
    broadcast_words: int = 8_000_000,
) -> KatzModel:
    """Fit a model on all n-grams up to `order`. Each full `text` is ASCII-lowercased and followed by an end token.

    `tokens_per_part` limits the table size per task and `broadcast_words` limits the broadcast, at 12 bytes per word.
    Neither affects the probabilities. Words are identified by 63-bit hashes. Nulls and duplicates are handled as in
    `score_documents`. A model fitted on no documents has an empty vocabulary and gives every text probability 1.
    """
    if order < 2:
        raise ValueError("Backoff needs an order of 2 or more")
    texts = deduplicate_by_key(documents, "doc_id", "text")
    vocabulary = Vocabulary.of(texts, broadcast_words)
    spectrum = vocabulary.spectrum
    layout = _Layout.of(
        spectrum,
        tokens_per_part,
        max(_MIN_PARTITIONS, texts.sparkSession.sparkContext.defaultParallelism),
    )
    counts = materialize(_count_ngrams(texts, vocabulary, layout, order))
    totals = counts.groupBy("length").agg(
        *[F.sum(F.col("frequencies")[i]) for i in range(_MAX_DISCOUNTED_COUNT + 1)]
    )
    frequencies = {
        length: np.array(count_of_counts)
        for length, *count_of_counts in totals.collect()
    }
    frequencies[1] = _count_frequencies(spectrum.counts, spectrum.words)
    smoothing = _SmoothingParams(
        spectrum,
        {
            length: good_turing_discounts(count_of_counts)
            for length, count_of_counts in frequencies.items()
        },
    )
    hot_partitions = materialize(
        find_hot_keys(
            counts.filter("length = 2"), ["part"], 2 * tokens_per_part, F.col("tokens")
        )
    )
    return KatzModel(
        order,
        vocabulary,
        layout,
        smoothing,
        materialize(_with_backoff_weights(counts, layout, smoothing)),
        hot_partitions,
    )


def score_documents(documents: DataFrame, model: KatzModel) -> DataFrame:
    """Return the log10 probability of each document's full text as `score`, along with its `unigram_scores`.

    A null or empty text is scored as just the end token. Rows with a null `doc_id` are dropped, duplicate `doc_id`s
    keep their smallest text, and other columns are ignored.
    """
    texts = deduplicate_by_key(documents, "doc_id", "text")
    spark = documents.sparkSession
    order = model.order
    layout = model.layout
    smoothing_bc = broadcast_by_value(spark, model.smoothing)

    def build_requests(matrices: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        return (layout.deal(matrix, matrix[-2], matrix[-1]) for matrix in matrices)

    def score_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Load each partition's tables, which sort first, then stream its lookup requests against them."""
        current_key = table = None
        for row in (row for batch in batches for row in batch.to_pylist()):
            if current_key != (row["part"], row["_salt"]):
                current_key = (row["part"], row["_salt"])
                table = _UnigramModel(smoothing_bc.value)
            if row["length"]:
                table = _Table(row, table)
                continue
            matrix = _decompress_matrix(row["grams"], order + 1)
            starts, (scores, context_lengths) = np.flatnonzero(
                run_start_mask(matrix[0])
            ), table.evaluate(matrix[-table.length :])
            null_contexts = pa.nulls(len(starts), pa.list_(pa.int64()))
            yield pa.record_batch(
                [matrix[0, starts], null_contexts, np.add.reduceat(scores, starts)],
                _LOOKUP_RESULT_COLUMNS,
            )
            # A split context missing here may exist in another partition, so defer its backoff weight to a later join.
            is_split = (matrix[-2] != UNKNOWN_WORD_ID) & (
                layout.spread_of(matrix[-2]) > 1
            )
            for length in range(1, order):
                if (deferred := matrix[:, is_split & (context_lengths < length)]).size:
                    yield pa.record_batch(
                        [
                            deferred[0],
                            _contexts_to_list_array(deferred[-length - 1 : -1]),
                            np.ones(len(deferred[0])),
                        ],
                        _LOOKUP_RESULT_COLUMNS,
                    )

    requests = model.vocabulary.map_grams(
        texts, order, build_requests, "part bigint, grams binary"
    )
    requests, tables = assign_salts(
        requests,
        model.tables.drop("split"),
        model.busy,
        ["part"],
        get_salt_limit(spark),
    )
    lookup_results = materialize(
        tables.unionByName(requests, allowMissingColumns=True)
        .repartition(get_cpu_bound_partition_count(spark), "part", "_salt")
        .sortWithinPartitions("part", "_salt", F.asc_nulls_last("length"))
        .mapInArrow(
            score_requests, "doc_id bigint, context array<bigint>, amount double"
        )
        .groupBy("doc_id", "context")
        .agg(F.sum("amount").alias("amount"))
    )
    backoffs = (
        model.tables.select(F.inline("split"))
        .groupBy("context")
        .agg(F.min("backoff").alias("backoff"))
    )
    deferred_backoffs = salted_join(
        lookup_results.filter("context IS NOT NULL"), backoffs, "context", "doc_id"
    )
    terms = (
        lookup_results.filter("context IS NULL")
        .drop("context")
        .union(deferred_backoffs.selectExpr("doc_id", "amount * backoff"))
    )
    scores = terms.groupBy("doc_id").agg(F.sum("amount").alias("score"))
    return unigram_scores(texts, model.vocabulary).join(scores, "doc_id")
