"""Brute-force pandas and NumPy reference implementations of calculations that cannot be expressed in SQL."""

from functools import cache

import numpy as np
import pandas as pd

from panelcast.defaults import CONTEXT_LENGTH, HORIZON, LOOKBACK, QUANTILE_LEVELS
from panelcast.plans.features_sql import BUILD_INDICATOR_TABLE
from panelcast.plans.ingestion_sql import COMPACT_PRICE_BARS, MERGE_BAR_UPDATES
from tests.comparison import run_sql


def _run_sorted_query(query: str, data_dir: str) -> pd.DataFrame:
    return (
        run_sql(query, data_dir)
        .to_pandas()
        .sort_values(["ticker", "trade_date"], ignore_index=True)
    )


@cache
def load_reference_bars(data_dir: str) -> pd.DataFrame:
    return _run_sorted_query(COMPACT_PRICE_BARS, data_dir)


def compute_returns(bars: pd.DataFrame) -> pd.DataFrame:
    """Return a date-by-ticker matrix of returns, null up to and including each ticker's first bar."""
    closes = (
        bars.set_index(["trade_date", "ticker"])
        .close_price.unstack()
        .sort_index()
        .ffill()
    )
    return closes / closes.shift() - 1


def compute_turbulence(
    bars: pd.DataFrame, lookback: int = LOOKBACK
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Compute the turbulence index and per-ticker contributions, using a full covariance matrix for each date."""
    returns_df = compute_returns(bars)
    returns = returns_df.to_numpy()
    index = []
    contribution_rows = []
    for position, trade_date in enumerate(returns_df.index):
        history = returns[max(position - lookback, 1) : position]
        is_eligible = ~np.isnan(history).any(axis=0) & (position >= lookback)
        score = 0.0
        if is_eligible.any():
            excess = returns[position, is_eligible] - history[:, is_eligible].mean(
                axis=0
            )
            inverse_cov = np.linalg.pinv(
                np.atleast_2d(np.cov(history[:, is_eligible].T)),
                rtol=1e-12,
                hermitian=True,
            )
            contributions = excess * (inverse_cov @ excess)
            contribution_rows += [
                (trade_date, *row)
                for row in zip(returns_df.columns[is_eligible], excess, contributions)
            ]
            score = contributions.sum()
        index.append((trade_date, is_eligible.sum(), score))
    index = pd.DataFrame(index, columns=["trade_date", "tickers_used", "score"])
    index["turbulence"] = index.score.where(
        (index.score > 0).cumsum().shift() >= 3, 0.0
    )
    return index, pd.DataFrame(
        contribution_rows,
        columns=["trade_date", "ticker", "excess_return", "contribution"],
    )


@cache
def expected_streamed_index(data_dir: str, lookback: int) -> pd.DataFrame:
    merged_bars = run_sql(MERGE_BAR_UPDATES, data_dir).to_pandas()
    ticker_counts = (
        merged_bars.groupby("trade_date")
        .size()
        .rename("tickers_reported")
        .reset_index()
    )
    index = ticker_counts.merge(
        compute_turbulence(merged_bars, lookback)[0].drop(columns="score")
    )
    return index[
        index.trade_date
        > pd.read_parquet(f"{data_dir}/price_bars.parquet").trade_date.max()
    ]


def compute_features(data_dir: str) -> pd.DataFrame:
    indicators = _run_sorted_query(BUILD_INDICATOR_TABLE, data_dir)
    return indicators.join(
        compute_turbulence(indicators)[0].set_index("trade_date").turbulence,
        on="trade_date",
    )


def build_samples(
    bars: pd.DataFrame, column: str = "close_price"
) -> tuple[pd.DataFrame, np.ndarray]:
    """Return each sample's origin bar with its `end_date`, and a matrix of the 35-value sliding windows of `column`."""
    origins, windows = [], []
    for _, ticker_bars in bars.groupby("ticker"):
        if len(ticker_bars) >= CONTEXT_LENGTH + HORIZON:
            end_dates = ticker_bars.trade_date.iloc[
                CONTEXT_LENGTH + HORIZON - 1 :
            ].to_numpy()
            origins.append(
                ticker_bars.iloc[CONTEXT_LENGTH : 1 - HORIZON].assign(
                    end_date=end_dates
                )
            )
            windows.append(
                np.lib.stride_tricks.sliding_window_view(
                    ticker_bars[column].to_numpy(), CONTEXT_LENGTH + HORIZON
                )
            )
    return pd.concat(origins), np.vstack(windows)


def with_scaled_close(bars: pd.DataFrame, fit_mask: pd.Series) -> pd.DataFrame:
    """Add `scaled_close`, fitting per-ticker scalers on the rows in `fit_mask`. Tickers without such rows are dropped."""
    transformed_close = bars.close_price + np.log(-np.expm1(-bars.close_price))
    fit_groups = transformed_close.where(fit_mask).groupby(bars.ticker)
    scale = fit_groups.transform("std").where(fit_groups.transform("nunique") > 1, 1.0)
    return bars.assign(
        scaled_close=(transformed_close - fit_groups.transform("mean")) / scale
    ).dropna(subset="scaled_close")


def mean_pinball_loss(actual: np.ndarray, predictions: np.ndarray) -> float:
    """Return the mean pinball loss. The last axis of `predictions` indexes the quantile levels or has length 1."""
    residuals = actual[..., None] - predictions
    levels = np.array(QUANTILE_LEVELS)
    return float(np.maximum(levels * residuals, (levels - 1) * residuals).mean())


def naive_baseline_loss(windows: np.ndarray) -> float:
    return mean_pinball_loss(
        windows[:, CONTEXT_LENGTH:], windows[:, CONTEXT_LENGTH - 1, None, None]
    )
