"""Language identification with a byte-level convolutional network.

Each text is split into fixed-length windows. Filters of several widths are convolved over each window, their
activations are max-pooled, and a softmax layer converts the pooled features into language probabilities.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from panelcast.llm.sampling import fit_on_sample
from panelcast.llm.sharing import limit_arrow_batch_size, broadcast_by_value
from panelcast.llm.text import texts_to_bytes, slice_texts_by_bytes

UNDETERMINED_LANGUAGE = "und"

_PADDING_BYTE = ord(" ")
# Sized so that a layer's activations fit in the CPU cache.
_WINDOWS_PER_BATCH = 1024
_WINDOWS_PER_UPDATE = 128
_LEARNING_RATE = 0.02


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return a [position, window] matrix of `length` bytes from each start, padded from `ends` onwards."""
    positions = starts + np.arange(length)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), _PADDING_BYTE
    ).astype(np.intp)


@dataclass(frozen=True)
class LanguageModel:
    """Byte-level CNN. `kernel[tap, byte, filter]` is zero beyond each filter's width; `dense` is [filter, language]."""

    languages: Sequence[str]
    window: int
    kernel: np.ndarray
    dense: np.ndarray
    bias: np.ndarray

    @property
    def reach(self) -> int:
        """Number of bytes read per window, including an overlap with the next so that no boundary n-gram is lost."""
        return self.window + len(self.kernel) - 1

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss with respect to `kernel`, `dense` and `bias`."""
        activations = sum(
            tap_weights.take(windows[tap : tap + self.window], axis=0)
            for tap, tap_weights in enumerate(self.kernel)
        )
        max_positions = activations.argmax(axis=0)
        pooled = np.maximum(activations.max(axis=0), 0)
        window_ids, filter_ids = np.indices(pooled.shape)
        one_hot = labels[:, None] == np.arange(len(self.bias))
        logits_grad = (_softmax(pooled @ self.dense + self.bias) - one_hot) / len(
            labels
        )
        # Max pooling backpropagates only to the bytes at each filter's maximum activation.
        pooled_grad = ((logits_grad @ self.dense.T) * (pooled > 0)).ravel()
        flat_indices = [
            windows[max_positions + tap, window_ids] * pooled.shape[1] + filter_ids
            for tap in range(len(self.kernel))
        ]
        kernel_grad = np.stack(
            [
                np.bincount(indices.ravel(), pooled_grad, self.kernel[0].size)
                for indices in flat_indices
            ]
        )
        return [
            kernel_grad.reshape(self.kernel.shape),
            pooled.T @ logits_grad,
            logits_grad.sum(axis=0),
        ]

    def window_logits(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.zeros((windows.shape[1], len(self.dense)), self.kernel.dtype)
        for position in range(self.window):
            activations = self.kernel[0].take(windows[position], axis=0)
            for tap in range(1, len(self.kernel)):
                activations += self.kernel[tap].take(windows[position + tap], axis=0)
            np.maximum(pooled, activations, out=pooled)
        return pooled @ self.dense + self.bias

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the [text, language] softmax of the byte-weighted mean window logits. Texts must be non-empty."""
        data, offsets = texts_to_bytes(texts)
        window_counts = -(-np.diff(offsets) // self.window)
        text_ids = lengths_to_segment_ids(window_counts)
        starts = offsets[text_ids] + concat_ranges(0, window_counts) * self.window
        ends = offsets[text_ids + 1]
        batches = (
            slice(i, i + _WINDOWS_PER_BATCH)
            for i in range(0, len(starts), _WINDOWS_PER_BATCH)
        )
        logits = [
            self.window_logits(
                _extract_windows(data, starts[batch], ends[batch], self.reach)
            )
            for batch in batches
        ]
        weighted_logits = (
            np.concatenate(logits) * np.minimum(ends - starts, self.window)[:, None]
        )
        return _softmax(
            np.add.reduceat(weighted_logits, lengths_to_offsets(window_counts)[:-1])
            / np.diff(offsets)[:, None]
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        language_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            valid_indices = pc.indices_nonzero(
                pc.match_substring_regex(texts, r"\p{L}")
            ).to_numpy()
            valid_texts = texts.take(valid_indices)
            for chunk in slice_texts_by_bytes(valid_texts):
                probabilities = self.probabilities(valid_texts[chunk])
                language_ids[valid_indices[chunk]], scores[valid_indices[chunk]] = (
                    probabilities.argmax(axis=1),
                    probabilities.max(axis=1),
                )
        labels = pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(language_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_model(
    examples: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 16 << 20,
    widths: Sequence[int] = (1, 2, 3, 4),
    filters_per_width: int = 8,
    window: int = 64,
    updates: int = 800,
    seed: int = 0,
) -> LanguageModel:
    """Train the network with Adam on a sample of the `text` and `lang` columns.

    The sample comes from `collect_stratified_sample`, limited by `max_rows` and `max_bytes`. Each update draws
    windows at random offsets in the sampled texts, with equal probability for each language. If there are no
    usable examples, the model has no languages.
    """

    def fit(sample: pa.Table) -> LanguageModel:
        return _train(
            sample.sort_by("label"), widths, filters_per_width, window, updates, seed
        )

    return LanguageModel(**fit_on_sample(examples, "lang", max_rows, max_bytes, fit))


def _train(
    sample: pa.Table,
    widths: Sequence[int],
    filters_per_width: int,
    window: int,
    updates: int,
    seed: int,
) -> LanguageModel:
    """Train a model on `sample`, which must be sorted by label."""
    languages, class_sizes = np.unique(sample["label"].to_numpy(), return_counts=True)
    rng = np.random.default_rng(seed)
    width_mask = (
        np.arange(max(widths))[:, None] < np.repeat(widths, filters_per_width)
    )[:, None, :]
    num_filters = width_mask.shape[2]
    kernel = (rng.normal(0, 0.1, (max(widths), 256, num_filters)) * width_mask).astype(
        np.float32
    )
    weights = [
        kernel,
        rng.normal(0, 0.1, (num_filters, len(languages))),
        np.zeros(len(languages)),
    ]
    model = LanguageModel(languages.tolist(), window, *weights)
    if not model.languages:
        return model

    data, offsets = texts_to_bytes(sample["text"])
    first_moments, second_moments = (
        [np.zeros(param.shape) for param in weights] for _ in range(2)
    )
    for step in range(1, updates + 1):
        labels = rng.integers(len(languages), size=_WINDOWS_PER_UPDATE)
        text_ids = lengths_to_offsets(class_sizes)[labels] + rng.integers(
            class_sizes[labels]
        )
        starts = rng.integers(
            offsets[text_ids],
            np.maximum(offsets[text_ids] + 1, offsets[text_ids + 1] - window // 4),
        )
        # Randomly truncate some windows to mimic short texts at inference time.
        ends = np.minimum(
            offsets[text_ids + 1],
            starts + rng.integers(window // 8, 3 * window, len(starts)),
        )
        gradients = model.gradients(
            _extract_windows(data, starts, ends, model.reach), labels
        )
        gradients[0] *= width_mask
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / updates)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def predict_language(
    spark: SparkSession, model: LanguageModel, text: Column | str = "text"
) -> Column:
    """Return a struct column with `lang_pred` and `score`, as described in `with_language`."""
    limit_arrow_batch_size(spark)
    model_bc = broadcast_by_value(spark, model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return model_bc.value.predict(texts)

    return predict(text)


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its probability `score`, predicted from the full `text` without a shuffle.

    Null texts and texts without letters get `und` and a score of 0, as do all texts if the model has no languages.
    Ties go to the first language in sorted order. Rows are scored independently, so duplicates are preserved.
    Existing `lang_pred` and `score` columns are overwritten, and all other columns pass through.
    """
    prediction = predict_language(documents.sparkSession, model)
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )
