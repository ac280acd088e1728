"""Per-run ridge regression of the next five returns, with all runs fitted in a single pass.

Tasks reduce their samples to partial Gram matrices, which Spark sums and solves per run.
Turbulence is the only feature that differs between a ticker's watchlists, so runs, models and turbulence are
cogrouped with the ticker's samples. The samples are far larger, and are neither materialized nor replicated per
watchlist or run.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.defaults import CONTEXT_LENGTH, HORIZON, PREDICTION_COLUMNS
from panelcast.models.inputs import (
    COVARIATES,
    FALLBACK_VOLATILITY,
    in_moves,
    level_free,
)
from panelcast.operators.calendar import LONG_SERIES_BARS, recent_bars
from panelcast.operators.series import pack_series, to_list_array, to_matrix
from panelcast.operators.skew import (
    FEATURE_BYTES_PER_TASK,
    repartition_by_size,
    salted_join,
    salt_hot_keys,
)
from panelcast.sources.folders import materialize
from panelcast.sources.tables import PREDICTION_SCHEMA, materialize_as_parquet

_COVARIATES = [name for name in COVARIATES if name not in ("turbulence", "time_idx")]
_RETURN_SPANS = (1, HORIZON)
# The last input is the watchlist's turbulence.
_NUM_INPUTS = len(_RETURN_SPANS) + len(_COVARIATES) + 1
_NUM_TERMS = 1 + _NUM_INPUTS + HORIZON
_TRIU_INDICES = np.triu_indices(_NUM_TERMS)
_RUNS_PER_BATCH = 8
# With about this many samples, a run's model is shrunk halfway toward the random walk.
_RIDGE_PENALTY = 2000.0
MODEL_SCHEMA = (
    "run_id bigint, samples bigint, input_means array<double>, input_scales array<double>, "
    "intercepts array<double>, weights array<array<double>>"
)
FORECAST_SCHEMA = (
    f"run_id bigint, ticker string, time_idx bigint, trade_date date, {PREDICTION_SCHEMA}, "
    "last_close double, close_price double, turbulence double"
)


def _build_ticker_samples(indicators: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one sample per series and forecast origin: `inputs` from the context, the next five returns as `targets`.

    Returns and price levels are scaled by the context window's `volatility`.
    """
    window = Window.partitionBy(*keys).orderBy("trade_date")
    log_close = F.log("close_price")
    sum_squares = F.sum(F.pow("move", 2)).over(
        window.rowsBetween(2 - CONTEXT_LENGTH, 0)
    )
    past_returns = [
        in_moves(log_close - F.lag(log_close, span).over(window))
        for span in _RETURN_SPANS
    ]
    future_returns = [
        in_moves(F.lead(log_close, step).over(window) - log_close)
        for step in range(1, HORIZON + 1)
    ]
    return (
        indicators.withColumn("move", log_close - F.lag(log_close).over(window))
        .withColumn(
            "volatility",
            F.sqrt((sum_squares + FALLBACK_VOLATILITY**2) / CONTEXT_LENGTH),
        )
        .select(
            *keys,
            (F.row_number().over(window) + F.col("dropped_bars"))
            .cast("bigint")
            .alias("time_idx"),
            F.col("trade_date").alias("last_date"),
            *[
                F.lead(name).over(window).alias(name)
                for name in ("trade_date", "close_price")
            ],
            F.lead("trade_date", HORIZON).over(window).alias("end_date"),
            F.col("close_price").alias("last_close"),
            "volatility",
            F.array(
                *past_returns, *[level_free(name, window) for name in _COVARIATES]
            ).alias("inputs"),
            F.array(*future_returns).alias("targets"),
        )
        .where(f"time_idx >= {CONTEXT_LENGTH} AND end_date IS NOT NULL")
    )


def _join_runs_to_members(
    runs: DataFrame, members: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Join each member that has bars to its date range and its watchlist's `runs`, one row per batch (`bundle`)."""
    batch_counts = materialize(
        runs.groupBy("watchlist_id").agg(
            F.ceil(F.count("*") / _RUNS_PER_BATCH).alias("bundles")
        )
    )
    run_batches = (
        salted_join(runs, batch_counts, ["watchlist_id"], spread_by=["run_id"])
        .groupBy(
            "watchlist_id", F.pmod(F.xxhash64("run_id"), "bundles").alias("bundle")
        )
        .agg(F.collect_list(F.struct(*runs.drop("watchlist_id").columns)).alias("runs"))
    )
    date_ranges = indicators.groupBy("ticker").agg(
        F.min("trade_date").alias("first"), F.max("trade_date").alias("last")
    )
    traded_members = salted_join(
        members, date_ranges, ["ticker"], spread_by=["watchlist_id"]
    )
    max_batches = batch_counts.agg(F.max("bundles")).first()[0] or 1
    return salted_join(
        traded_members,
        run_batches,
        ["watchlist_id"],
        spread_by=["ticker"],
        fan_out=max_batches,
        counted_on=members,
    )


def _map_run_samples(
    runs: DataFrame,
    members: DataFrame,
    indicators: DataFrame,
    turbulence: DataFrame,
    map_fn: Callable[[dict, dict[str, np.ndarray]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply `map_fn` to each run and the samples of each of its tickers, and return the columns it yields."""
    member_runs = materialize(_join_runs_to_members(runs, members, indicators))
    packed = pack_series(turbulence, ["turbulence"], ["watchlist_id"])
    first, last = (
        F.array_position("trade_date", F.col(name)).cast("int")
        for name in ("first", "last")
    )
    sliced_columns = [
        F.slice(name, first, last - first + 1).alias(name)
        for name in ("trade_date", "turbulence")
    ]
    run_batches = salted_join(
        member_runs,
        packed,
        ["watchlist_id"],
        spread_by=["ticker", "bundle"],
        fan_out=LONG_SERIES_BARS,
    )
    run_batches = run_batches.select(
        "ticker", "watchlist_id", "bundle", "runs", *sliced_columns
    )
    run_batches, bars, keys = salt_hot_keys(
        run_batches,
        indicators,
        ["ticker"],
        ["watchlist_id", "bundle"],
        LONG_SERIES_BARS,
        counted_on=member_runs,
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_ticker(run_table: pa.Table, sample_table: pa.Table) -> pa.Table:
        results = []
        if run_table.num_rows and sample_table.num_rows:
            columns = {
                name: sample_table[name].to_numpy()
                for name in sample_table.drop_columns(
                    ["inputs", "targets"]
                ).column_names
            }
            inputs, columns["targets"] = to_matrix(sample_table["inputs"]), to_matrix(
                sample_table["targets"]
            )
            for run_batch, dates, scores in zip(
                run_table["runs"], run_table["trade_date"], run_table["turbulence"]
            ):
                dates, scores = (
                    dates.values.to_numpy(zero_copy_only=False),
                    scores.values.to_numpy(),
                )
                last_scores, origin_scores = (
                    scores[dates.searchsorted(columns[name])]
                    for name in ("last_date", "trade_date")
                )
                samples = columns | {
                    "inputs": np.column_stack([inputs, np.log1p(last_scores.clip(0))]),
                    "turbulence": origin_scores,
                }
                results += [
                    pa.record_batch(output, arrow_schema)
                    for run in run_batch.as_py()
                    for output in map_fn(run, samples)
                ]
        return pa.Table.from_batches(results, arrow_schema).combine_chunks()

    samples = _build_ticker_samples(
        repartition_by_size(bars, FEATURE_BYTES_PER_TASK, *keys), keys
    )
    return (
        run_batches.groupBy(*keys)
        .cogroup(samples.groupBy(*keys))
        .applyInArrow(process_ticker, schema)
    )


def _compute_gram_sums(run: dict, samples: dict[str, np.ndarray]) -> Iterator[dict]:
    is_train = samples["end_date"] < np.datetime64(run["cutoff_date"])
    if is_train.any():
        values = np.column_stack(
            [
                np.ones(is_train.sum()),
                samples["inputs"][is_train],
                samples["targets"][is_train],
            ]
        )
        yield {
            "run_id": [run["run_id"]],
            "sums": to_list_array((values.T @ values)[_TRIU_INDICES][None]),
        }


def _solve_ridge(cells: pa.Table) -> pa.Table:
    gram = np.empty((_NUM_TERMS, _NUM_TERMS))
    gram[_TRIU_INDICES] = gram.T[_TRIU_INDICES] = cells.sort_by("cell")[
        "value"
    ].to_numpy()
    num_samples = gram[0, 0]
    means = gram[0, 1:] / gram[0, 0]
    scatter = (gram[1:, 1:] - num_samples * np.outer(means, means))[:_NUM_INPUTS]
    # Add 1 to the variance so an input that is nearly constant before the cutoff is not amplified after it.
    scales = np.sqrt(np.diag(scatter) / num_samples + 1)
    normal_matrix = scatter[:, :_NUM_INPUTS] / np.outer(
        scales, scales
    ) + _RIDGE_PENALTY * np.eye(_NUM_INPUTS)
    model = {
        "input_means": means[:_NUM_INPUTS],
        "input_scales": scales,
        "intercepts": means[_NUM_INPUTS:]
        * num_samples
        / (num_samples + _RIDGE_PENALTY),
        "weights": np.linalg.solve(
            normal_matrix, scatter[:, _NUM_INPUTS:] / scales[:, None]
        ).T,
    }
    arrays = {name: to_list_array(values[None]) for name, values in model.items()}
    return pa.table(
        {"run_id": cells["run_id"][:1], "samples": [int(num_samples)], **arrays}
    )


def fit_run_models(
    runs: DataFrame, members: DataFrame, indicators: DataFrame, turbulence: DataFrame
) -> DataFrame:
    """Fit one MODEL_SCHEMA row per run with samples that end before its cutoff. Weights apply to scaled inputs.

    `indicators` is keyed by ticker and date, and `turbulence` by watchlist and date.
    """
    full_history = indicators.withColumn("dropped_bars", F.lit(0))
    schema = "run_id bigint, sums array<double>"
    partial_sums = _map_run_samples(
        runs, members, full_history, turbulence, _compute_gram_sums, schema
    )
    cells = partial_sums.select(
        "run_id", F.posexplode("sums").alias("cell", "value")
    ).groupBy("run_id", "cell")
    return (
        cells.agg(F.sum("value").alias("value"))
        .groupBy("run_id")
        .applyInArrow(_solve_ridge, MODEL_SCHEMA)
    )


def _predict_run(run: dict, samples: dict[str, np.ndarray]) -> Iterator[dict]:
    is_test = samples["trade_date"] >= np.datetime64(run["cutoff_date"])
    test_samples = {name: values[is_test] for name, values in samples.items()}
    scaled_returns = np.zeros(HORIZON)
    if run["weights"] is not None:
        scaled_inputs = (test_samples["inputs"] - run["input_means"]) / run[
            "input_scales"
        ]
        scaled_returns = (
            scaled_inputs @ np.transpose(run["weights"]) + run["intercepts"]
        )
    prices = test_samples["last_close"][:, None] * np.exp(
        np.tanh(test_samples["volatility"][:, None] * scaled_returns)
    )
    yield test_samples | {
        "run_id": np.full(len(prices), run["run_id"]),
        **dict(zip(PREDICTION_COLUMNS, prices.T)),
    }


def forecast_runs(
    runs: DataFrame,
    members: DataFrame,
    indicators: DataFrame,
    turbulence: DataFrame,
    models: DataFrame,
) -> DataFrame:
    """Return a FORECAST_SCHEMA row per sample on or after a run's cutoff. Runs with no model repeat the last close."""
    min_cutoff = runs.agg(F.min("cutoff_date")).first()[0] or date.max
    runs_with_models = materialize(runs.join(models, "run_id", "left"))
    recent = recent_bars(indicators, min_cutoff, CONTEXT_LENGTH)
    return _map_run_samples(
        runs_with_models,
        members,
        materialize_as_parquet(recent),
        turbulence,
        _predict_run,
        FORECAST_SCHEMA,
    )
