"""Jobs that compute individual technical indicators and the signals derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.defaults import HISTORY_END, HISTORY_START, HORIZON
from panelcast.operators.bars import BAR_KEY
from panelcast.operators.calendar import ticker_window
from panelcast.operators.distributions import daily_rank_correlations
from panelcast.operators.indicators import (
    EmaSpec,
    compute_indicators,
    find_signal_crossovers,
    span_to_alpha,
    with_bollinger_bands,
    with_cci,
    with_dx,
    with_emas,
    with_macd,
    with_moving_averages,
    with_rsi,
)
from panelcast.plans.inputs import load_series

__all__ = [
    "moving_averages",
    "bollinger_bands",
    "exponential_means",
    "macd_lines",
    "relative_strength_index",
    "commodity_channel_index",
    "directional_index",
    "indicator_crossings",
    "indicator_rank_correlation",
]


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30- and 60-bar simple moving averages (SMA) of each ticker's close."""
    return with_moving_averages(load_series(spark, data_dir)).select(
        *BAR_KEY, "close_30_sma", "close_60_sma"
    )


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands at two standard deviations around the 20-bar SMA of each ticker's close."""
    return with_bollinger_bands(load_series(spark, data_dir)).select(
        *BAR_KEY, "boll", "boll_ub", "boll_lb"
    )


def exponential_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 9-, 12- and 26-bar EMAs and Wilder's 30-bar smoothed moving average of each ticker's close."""
    close = F.col("close_price")
    ema_specs = {
        f"ema_{span}": EmaSpec(close, span_to_alpha(span)) for span in (9, 12, 26)
    }
    ema_specs["smma_30"] = EmaSpec(close, 1 / 30)
    return with_emas(load_series(spark, data_dir), ema_specs).select(
        *BAR_KEY, *ema_specs
    )


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line, signal line and histogram for each ticker."""
    return with_macd(load_series(spark, data_dir)).select(
        *BAR_KEY, "macd", "macds", "macdh"
    )


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-bar relative strength index (RSI) for each ticker, on a scale of 0 to 100."""
    return with_rsi(load_series(spark, data_dir)).select(*BAR_KEY, "rsi_30")


def commodity_channel_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-bar commodity channel index (CCI) for each ticker."""
    return with_cci(load_series(spark, data_dir)).select(*BAR_KEY, "cci_30")


def directional_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-bar directional movement index (DX) for each ticker."""
    return with_dx(load_series(spark, data_dir)).select(*BAR_KEY, "dx_30")


def indicator_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars with an SMA crossover, a MACD signal line crossover or a close crossing a Bollinger Band."""
    return find_signal_crossovers(load_series(spark, data_dir))


def indicator_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily cross-sectional Spearman correlation between each oscillator and five-bar forward returns."""
    forward_return = (
        F.lead("close_price", HORIZON).over(ticker_window()) / F.col("close_price") - 1
    )
    indicators = compute_indicators(
        load_series(spark, data_dir, HISTORY_START, HISTORY_END)
    )
    with_returns = indicators.withColumn("forward_return", forward_return).filter(
        "forward_return IS NOT NULL"
    )
    return daily_rank_correlations(
        with_returns, ["macd", "rsi_30", "cci_30", "dx_30"], "forward_return"
    )
