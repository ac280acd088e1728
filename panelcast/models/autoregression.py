"""Per-ticker ridge autoregression of returns, used as a local baseline for the global models."""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numeric import row_sum
from panelcast.operators.calendar import ticker_window, with_bar_return
from panelcast.operators.series import to_list_array, to_matrix

_LAG_COLUMNS = tuple(f"lag_{lag}" for lag in range(5, 0, -1))
_RIDGE_PENALTY = 1e-4
_MIN_TRAIN_EXAMPLES = 30
_MODEL_SCHEMA = (
    "ticker string, train_examples bigint, intercept double, lag_weights array<double>"
)


def build_lagged_returns(bars: DataFrame) -> DataFrame:
    """Return each bar's return with the ticker's five previous returns as lag features, oldest first."""
    lags = {
        name: F.lag("bar_return", len(_LAG_COLUMNS) - i).over(ticker_window())
        for i, name in enumerate(_LAG_COLUMNS)
    }
    examples = (
        with_bar_return(bars)
        .withColumns(lags)
        .filter(F.col(_LAG_COLUMNS[0]).isNotNull())
    )
    return examples.select("ticker", "trade_date", *_LAG_COLUMNS, "bar_return")


def fit_autoregressions(examples: DataFrame, cutoff: date) -> DataFrame:
    """Fit a model for each ticker with enough examples before `cutoff`. Spark aggregates the means and
    covariances; only the 5x5 linear systems are solved in Python."""
    variables = (*_LAG_COLUMNS, "bar_return")
    means_sql = ", ".join(f"avg({name})" for name in variables)
    covariances_sql = ", ".join(
        "covar_pop({}, {})".format(*sorted((a, b)))
        for a in _LAG_COLUMNS
        for b in variables
    )

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = to_matrix(batch["means"])
            scatter = (
                to_matrix(batch["covariances"])
                * batch["train_examples"].to_numpy()[:, None]
            )
            scatter = scatter.reshape(-1, len(_LAG_COLUMNS), len(variables))
            weights = np.linalg.solve(
                scatter[:, :, :-1] + _RIDGE_PENALTY * np.eye(len(_LAG_COLUMNS)),
                scatter[:, :, -1:],
            )[:, :, 0]
            yield (
                batch.select(["ticker", "train_examples"])
                .append_column(
                    "intercept",
                    pa.array(means[:, -1] - np.vecdot(weights, means[:, :-1])),
                )
                .append_column("lag_weights", to_list_array(weights))
            )

    return (
        examples.filter(F.col("trade_date") < cutoff)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("train_examples"),
            F.expr(f"array({means_sql}) AS means"),
            F.expr(f"array({covariances_sql}) AS covariances"),
        )
        .filter(F.col("train_examples") >= _MIN_TRAIN_EXAMPLES)
        .mapInArrow(fit_batches, _MODEL_SCHEMA)
    )


def with_test_errors(models: DataFrame, examples: DataFrame, cutoff: date) -> DataFrame:
    """Add each model's test example count and mean absolute error, using examples on or after `cutoff`."""
    prediction = F.col("intercept") + row_sum(
        [F.col("lag_weights")[i] * F.col(lag) for i, lag in enumerate(_LAG_COLUMNS)]
    )
    errors = (
        examples.filter(F.col("trade_date") >= cutoff)
        .join(models, "ticker")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("test_examples"),
            F.avg(F.abs(F.col("bar_return") - prediction)).alias("test_mae"),
        )
    )
    return models.join(errors, "ticker", "left").na.fill(0, ["test_examples"])
