"""Jobs that evaluate point forecasts from previous runs against actual closes.

A forecast's date is the UTC date of its `date_text`. Forecasts with an invalid date, or with no bar for
their ticker on that date, are excluded. Rows are not deduplicated; non-finite predictions are treated as null.
Pass a prediction job's output as `forecast_csv`, where supported, to evaluate it instead of the stored runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.defaults import TOP_TICKERS
from panelcast.operators.evaluation import (
    horizon_pairs,
    join_actuals,
    select_required_actuals,
    rank_by_trend,
    score_same_day,
    score_forecasts,
    summarize_forecasts,
    ticker_accuracy,
    top_by_trend,
)
from panelcast.operators.forecast_reports import (
    error_sketches,
    horizon_skill,
    regime_errors,
    run_consensus,
    sector_rollup,
    rank_hyperparameters,
    trailing_errors,
    trend_backtest,
)
from panelcast.operators.turbulence import compute_turbulence_index
from panelcast.plans.inputs import load_bars, load_point_forecasts
from panelcast.sources.csv_files import write_csv
from panelcast.sources.folders import materialize, resolve_output_folder
from panelcast.sources.tables import read_table

__all__ = [
    "evaluate_forecasts_same_day",
    "evaluate_forecasts_aligned",
    "fetch_actuals",
    "forecast_row_errors",
    "top_trending",
    "accuracy_report",
    "skill_by_horizon",
    "sector_accuracy_rollup",
    "error_by_turbulence_regime",
    "rolling_error_monitor",
    "error_quantiles_approx",
    "settings_leaderboard",
    "top_trend_backtest",
    "consensus_forecast",
]


def _load_forecasts_and_bars(
    spark: SparkSession, data_dir: str, forecast_csv: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized forecasts and the bars from the first forecast date on, pruning earlier years."""
    forecasts = materialize(load_point_forecasts(spark, data_dir, forecast_csv))
    # Use epoch days: a forecast's UTC date can fall in year 0 or 10000, outside Python's date range.
    min_epoch_day = F.lit(
        forecasts.agg(F.unix_date(F.min("trade_date"))).first()[0] or 0
    )
    return forecasts, load_bars(spark, data_dir).filter(
        F.col("trade_date") >= F.date_from_unix_date(min_epoch_day)
    )


def _load_horizon_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return horizon_pairs(*_load_forecasts_and_bars(spark, data_dir))


def _write_summary(scored: DataFrame, folder: str) -> DataFrame:
    ranked = rank_by_trend(summarize_forecasts(scored).drop("forecasts"))
    summary = materialize(ranked.orderBy("run_id", "trend_rank"))
    write_csv(summary, folder, "summary")
    return summary


def evaluate_forecasts_same_day(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forecast_csv: str | None = None,
) -> DataFrame:
    """Rank each run's tickers by predicted trend, scoring all five predictions against the origin date's close.

    Writes the `summary` (sorted by rank), `top_tickers` and `accuracy` CSVs. Each run's last date is excluded.
    """
    folder = resolve_output_folder(spark, output_dir)
    summary = _write_summary(
        score_same_day(*_load_forecasts_and_bars(spark, data_dir, forecast_csv)), folder
    )
    write_csv(summary.filter(F.col("trend_rank") <= TOP_TICKERS), folder, "top_tickers")
    write_csv(
        summary.select(
            "run_id", "ticker", "mae", "mape", "actual_price", "predicted_price"
        ),
        folder,
        "accuracy",
    )
    return summary


def evaluate_forecasts_aligned(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forecast_csv: str | None = None,
) -> DataFrame:
    """Rank each run's tickers by predicted trend, scoring each horizon against its target session's close.

    Writes the `summary` CSV, sorted by rank.
    """
    scored = score_forecasts(
        join_actuals(*_load_forecasts_and_bars(spark, data_dir, forecast_csv))
    )
    return _write_summary(scored, resolve_output_folder(spark, output_dir))


def fetch_actuals(
    spark: SparkSession, data_dir: str, include_last_day: bool = False
) -> DataFrame:
    """Return the actual closes for each run's tickers, from its first forecast date up to its last."""
    return select_required_actuals(
        *_load_forecasts_and_bars(spark, data_dir), include_last_day
    )


def forecast_row_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecast's absolute and percentage errors against the origin date's close."""
    return score_forecasts(
        join_actuals(*_load_forecasts_and_bars(spark, data_dir), aligned=False)
    )


def top_trending(
    spark: SparkSession, data_dir: str, count: int = TOP_TICKERS
) -> DataFrame:
    """Return each run's top `count` tickers by predicted trend over the five-session horizon."""
    return top_by_trend(
        summarize_forecasts(score_same_day(*_load_forecasts_and_bars(spark, data_dir))),
        count,
    )


def accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate same-day forecast errors per ticker across all runs."""
    return ticker_accuracy(score_same_day(*_load_forecasts_and_bars(spark, data_dir)))


def skill_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast skill against a naive last-close baseline and directional hit rate per run and horizon."""
    return horizon_skill(
        horizon_pairs(load_point_forecasts(spark, data_dir), load_bars(spark, data_dir))
    )


def sector_accuracy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up MAPE and bias by sector and month, with subtotals."""
    return sector_rollup(
        _load_horizon_pairs(spark, data_dir), read_table(spark, data_dir, "securities")
    )


def error_by_turbulence_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast errors across quintiles of daily turbulence, from lowest to highest."""
    return regime_errors(
        _load_horizon_pairs(spark, data_dir),
        compute_turbulence_index(load_bars(spark, data_dir)),
    )


def rolling_error_monitor(
    spark: SparkSession, data_dir: str, sessions: int = 20
) -> DataFrame:
    """Compute each ticker's daily and rolling MAPE to monitor model drift."""
    return trailing_errors(_load_horizon_pairs(spark, data_dir), sessions)


def error_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail error quantiles and distinct run counts per ticker and horizon."""
    return error_sketches(_load_horizon_pairs(spark, data_dir))


def settings_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hyperparameter configurations of previous runs by mean MAPE."""
    return rank_hyperparameters(
        _load_horizon_pairs(spark, data_dir), read_table(spark, data_dir, "model_runs")
    )


def top_trend_backtest(
    spark: SparkSession, data_dir: str, count: int = TOP_TICKERS
) -> DataFrame:
    """Backtest the trend ranking by comparing realized returns of each day's top tickers with all forecast tickers."""
    return trend_backtest(*_load_forecasts_and_bars(spark, data_dir), count)


def consensus_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, minimum and maximum prediction per ticker, date and horizon, weighting runs equally."""
    return run_consensus(load_point_forecasts(spark, data_dir))
