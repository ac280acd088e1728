"""Toxicity scoring with FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

The optimizer follows McMahan et al. (2013), "Ad Click Prediction: a View from the Trenches". L1 regularization
keeps the weights sparse, so the hash space can be large enough to avoid collisions even on long texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
    HashIndex,
    combine_hashes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
)
from panelcast.llm.rows import hash_uniform
from panelcast.llm.sampling import fit_on_sample
from panelcast.llm.sharing import limit_arrow_batch_size, broadcast_by_value
from panelcast.llm.text import (
    Words,
    hash_texts,
    texts_to_bytes,
    slice_texts_by_bytes,
    bytes_to_texts,
)

TOXICITY_THRESHOLD = 0.7

# Distances between the words of a pair: 1 gives a bigram, 2 a skip-gram.
_PAIR_DISTANCES = (1, 2)
# Word prefixes serve as stems, so weights learned for one inflection generalize to the others.
_STEM_LENGTHS = (3, 4, 5, 6)
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)
_MIN_FEATURE_SCALE = 0.05
_TRAINING_BATCH_BYTES = 256 << 10


def _normalize_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words on whitespace and punctuation."""
    data, offsets = texts_to_bytes(texts)
    words = Words.of(bytes_to_texts(_PUNCTUATION_TO_SPACE[data], offsets))
    # Non-ASCII punctuation and separators need a regex, which only has to run on the distinct words.
    parts = Words.of(
        pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), r"[\p{P}\p{Z}]", " "
        )
    )
    counts = parts.counts[words.codes]
    codes = parts.codes[
        concat_ranges(lengths_to_offsets(parts.counts)[words.codes], counts)
    ]
    return Words(
        parts.vocabulary,
        codes,
        np.diff(lengths_to_offsets(counts)[lengths_to_offsets(words.counts)]),
    )


def _hash_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, feature hashes) for words, stems, bigrams and skip-grams, in that order."""
    words = _normalize_words(texts)
    text_ids = lengths_to_segment_ids(words.counts)
    hashes = words.hashes()
    yield text_ids, hashes
    for length in _STEM_LENGTHS:
        yield text_ids, (
            hash_texts(pc.utf8_slice_codeunits(words.vocabulary, 0, length)) + length
        )[words.codes]
    for distance in _PAIR_DISTANCES:
        same_text = text_ids[:-distance] == text_ids[distance:]
        yield text_ids[distance:][same_text], combine_hashes(
            hashes[:-distance] + np.uint64(distance), hashes[distance:]
        )[same_text]


def _sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _log_term_frequencies(
    texts: pa.Array, feature_index: HashIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse term frequencies as (text index, feature index, 1 + log(count)) arrays, sorted by text."""
    pairs = []
    for text_ids, hashes in _hash_features(texts):
        found, indices = feature_index.find(hashes)
        pairs.append(text_ids[found] << 32 | indices)
    pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    return pairs >> 32, pairs.astype(np.int32), 1 + np.log(counts, dtype=np.float32)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model. `features` holds the sorted hashes of features with a non-zero weight."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        margins = np.full(len(texts), self.bias)
        feature_index = HashIndex(self.features)
        for batch in slice_texts_by_bytes(texts):
            text_ids, indices, values = _log_term_frequencies(
                texts[batch], feature_index
            )
            margins[batch] += np.bincount(
                text_ids, self.weights[indices] * values, batch.stop - batch.start
            )
        return _sigmoid(margins)


class FtrlOptimizer:
    """Follow-the-regularized-leader, with per-coordinate learning rates that decay as squared gradients accumulate."""

    def __init__(self, l1: np.ndarray, l2: float, alpha: float, beta: float = 1.0):
        self.l1 = l1
        self.l2 = l2
        self.alpha = alpha
        self.beta = beta
        self.pull = np.zeros(len(l1))
        self.squares = np.zeros(len(l1))

    def weights(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.pull[indices]
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1[indices], 0)
        return -thresholded / (
            (self.beta + np.sqrt(self.squares[indices])) / self.alpha + self.l2
        )

    def learn(self, indices: np.ndarray, values: np.ndarray, label: bool) -> None:
        weights = self.weights(indices)
        old_squares = self.squares[indices]
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        new_squares = old_squares + gradient**2
        self.pull[indices] += (
            gradient
            - (np.sqrt(new_squares) - np.sqrt(old_squares)) / self.alpha * weights
        )
        self.squares[indices] = new_squares


def _find_recurring_features(texts: pa.Array) -> np.ndarray:
    """Return the sorted feature hashes that occur more than once; a feature seen once would only overfit."""
    hash_buffer = bytearray()
    for batch in slice_texts_by_bytes(texts, _TRAINING_BATCH_BYTES):
        for _, hashes in _hash_features(texts[batch]):
            unique_hashes, counts = np.unique_counts(hashes)
            hash_buffer += np.repeat(unique_hashes, np.minimum(counts, 2)).data
    hashes = np.frombuffer(hash_buffer, np.uint64)
    hashes.sort()
    duplicates = hashes[~run_start_mask(hashes)]
    return duplicates[run_start_mask(duplicates)]


def _wilson_feature_scores(
    rows: list[tuple], labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Score each feature from 0 to 1 by how strongly it is associated with toxic texts.

    The score measures how far the Wilson lower bound of the feature's toxic rate exceeds the overall base rate.
    """
    doc_freq = np.zeros(num_features)
    toxic_freq = np.zeros(num_features)
    for (indices, _), label in zip(rows, labels):
        doc_freq[indices] += 1
        toxic_freq[indices] += label
    lower_bound = (
        toxic_freq
        + 2
        - 2 * np.sqrt(toxic_freq * (doc_freq - toxic_freq) / doc_freq + 1)
    ) / (doc_freq + 4)
    base_rate = labels.sum() / (len(labels) + 1)
    return np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)


def train_toxicity_model(
    texts: pa.Array,
    labels: np.ndarray,
    l1: float = 1.0,
    l2: float = 0.01,
    alpha: float = 2.0,
    updates: int = 20_000,
    dropout: float = 0.7,
    seed: int = 0,
) -> ToxicityModel:
    """Train on labelled texts for full epochs until at least `updates` examples have been seen.

    Features are scaled by `_wilson_feature_scores`, so predictive words are penalized less and a few dozen toxic
    examples suffice; the scale is folded into the final weights. Insults tend to co-occur, so up to a `dropout`
    fraction of a text's predictive features (never all) is dropped, forcing each to learn its own weight.
    """
    if not len(texts):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    features = _find_recurring_features(texts)
    feature_index, rows = HashIndex(features), []
    for batch in slice_texts_by_bytes(texts, _TRAINING_BATCH_BYTES):
        text_ids, indices, values = _log_term_frequencies(texts[batch], feature_index)
        split_points = np.searchsorted(text_ids, np.arange(1, batch.stop - batch.start))
        rows += zip(np.split(indices, split_points), np.split(values, split_points))
    feature_scores = _wilson_feature_scores(rows, labels, len(features))
    # The last coordinate is the bias, which is always present and has no L1 penalty.
    scale = np.append(_MIN_FEATURE_SCALE + feature_scores, 1)
    optimizer = FtrlOptimizer(np.append(np.full(len(features), l1), 0), l2, alpha)
    rng = np.random.default_rng(seed)
    for _ in range(-(-updates // len(rows))):
        for (indices, values), label in zip(rows, labels):
            drop_scores = feature_scores[indices] * rng.random(len(indices))
            keep_mask = (drop_scores < 1 - dropout) | (
                drop_scores == drop_scores.max(initial=0)
            )
            indices = np.append(indices[keep_mask], len(features))
            optimizer.learn(
                indices, scale[indices] * np.append(values[keep_mask], 1), label
            )
    weights = optimizer.weights() * scale
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(features[nonzero], weights[nonzero], float(weights[-1]))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 16 << 20,
    **settings: float,
) -> ToxicityModel:
    """Train on a stratified sample of the documents whose `toxic` value in `labels` is 0 or 1.

    `max_rows` and `max_bytes` limit the sample (see `collect_stratified_sample`) and therefore the model's size.
    `settings` are passed to `train_toxicity_model`. Null labels and labels of unknown documents are ignored; if
    there are no valid examples, every text scores 0.5.
    """
    # Sample the labels first to bound the broadcast size and avoid shuffling the texts.
    negatives, positives = (
        labels.select("doc_id", "toxic")
        .filter(F.col("toxic") == label)
        .orderBy(hash_uniform("doc_id"))
        .limit(max_rows)
        for label in (0, 1)
    )
    examples = documents.select("doc_id", "text").join(
        F.broadcast(negatives.union(positives)), "doc_id"
    )

    def fit(sample: pa.Table) -> ToxicityModel:
        return train_toxicity_model(
            sample["text"].combine_chunks(), sample["label"].to_numpy() == 1, **settings
        )

    return ToxicityModel(**fit_on_sample(examples, "toxic", max_rows, max_bytes, fit))


def predict_toxicity(
    spark: SparkSession, model: ToxicityModel, text_col: Column | str = "text"
) -> Column:
    """Return the toxicity score of `text_col` as a column; see `with_toxicity`."""
    limit_arrow_batch_size(spark)
    broadcast_model = broadcast_by_value(spark, model)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(texts))

    return toxicity(text_col)


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add a `score` from 0 to 1 for each full `text`, and `predicted` (1 if `score >= threshold`), without a shuffle.

    A null or empty text is scored on the bias alone. Rows are scored independently, so duplicates are preserved.
    Existing `score` and `predicted` columns are replaced; all other columns pass through.
    """
    score = predict_toxicity(documents.sparkSession, model)
    return documents.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )
