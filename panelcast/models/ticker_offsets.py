"""Quantile regression with shared coefficients and a per-ticker offset (fixed effect).

Given the shared coefficients, a ticker's optimal offset is a quantile of its own residuals. A packed series holds all
of them, so each pass solves the offsets locally within the partition and only the shared gradient is aggregated.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.models.quantile_regression import (
    OUTPUT_LEVELS,
    OUTPUTS,
    LinearQuantileModel,
    Pooling,
    residuals_of,
)
from panelcast.operators.series import Samples, SeriesBatch, to_list_array
from panelcast.sources.folders import materialize


def _quantile_indices(residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the residual at each output's quantile level."""
    output_indices = np.arange(len(OUTPUTS))
    ranks = np.ceil(OUTPUT_LEVELS * len(residuals)).astype(int) - 1
    return (residuals == np.sort(residuals, axis=0)[ranks, output_indices]).argmax(
        axis=0
    ), output_indices


class TickerFixedEffects(Pooling):
    """Pooling strategy that subtracts each ticker's optimal offset from its residuals."""

    def groups(self, batch: pa.RecordBatch) -> Iterator[Samples]:
        return SeriesBatch(batch).samples_by_series()

    def centred(self, values: np.ndarray) -> np.ndarray:
        return values - values.mean(axis=0)

    def shifted(self, residuals: np.ndarray) -> np.ndarray:
        return residuals - residuals[_quantile_indices(residuals)]

    def balanced(
        self, gradients: np.ndarray, shifted_residuals: np.ndarray
    ) -> np.ndarray:
        """Make each output's gradients sum to zero by adjusting the sample that determines the offset."""
        gradients[
            (shifted_residuals == 0).argmax(axis=0), np.arange(len(OUTPUTS))
        ] -= gradients.sum(axis=0)
        return gradients


def solve_offsets(
    series: DataFrame, model: LinearQuantileModel
) -> tuple[LinearQuantileModel, DataFrame]:
    """Return the updated model and each ticker's `samples` count, `offsets` and mean `losses` (in OUTPUTS order).

    The sample-weighted mean offset is absorbed into the model's intercepts, so unseen tickers can use an offset of 0.
    """

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for samples in (
            samples
            for batch in batches
            for samples in SeriesBatch(batch).samples_by_series()
        ):
            residuals = residuals_of(
                model.targets(samples), model.inputs(samples) @ model.coefficients.T
            )
            offsets = residuals[_quantile_indices(residuals)]
            errors = residuals - offsets
            losses = np.maximum(
                OUTPUT_LEVELS * errors, (OUTPUT_LEVELS - 1) * errors
            ).mean(axis=0)
            columns = [
                samples.tickers()[:1],
                [len(samples)],
                to_list_array(offsets[None]),
                to_list_array(losses[None]),
            ]
            yield pa.record_batch(columns, ["ticker", "samples", "offsets", "losses"])

    schema = (
        "ticker string, samples bigint, offsets array<double>, losses array<double>"
    )
    offsets_df = materialize(series.mapInArrow(solve_batches, schema))
    means = [
        F.sum(F.col("samples") * F.col("offsets")[output]) / F.sum("samples")
        for output in range(len(OUTPUTS))
    ]
    means = [mean or 0.0 for mean in offsets_df.agg(*means).first()]
    coefficients = model.coefficients.copy()
    coefficients[:, 0] += means
    centered_offsets = F.zip_with(
        "offsets", F.lit(means), lambda offset, mean: offset - mean
    )
    return model.with_coefficients(coefficients), offsets_df.withColumn(
        "offsets", centered_offsets
    )
