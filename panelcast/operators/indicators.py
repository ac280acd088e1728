"""Technical indicators implemented as Spark window functions over each ticker's bars.

Window frames are row-based, end at the current bar and are partial at the start of a series. All
indicators share a single shuffle by ticker and run entirely in the JVM. Undefined values are null.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.operators.bars import OHLCV_COLUMNS
from panelcast.operators.calendar import (
    ticker_window,
    unbounded_ticker_window,
    with_time_index,
)
from panelcast.operators.columns import fill_missing

INDICATORS = (
    "macd",
    "boll_ub",
    "boll_lb",
    "rsi_30",
    "cci_30",
    "dx_30",
    "close_30_sma",
    "close_60_sma",
)
INDICATOR_SCHEMA = ", ".join(f"{name} double" for name in INDICATORS)

_MAX_WINDOW_BARS = 60
# Lambert's constant, which keeps most Commodity Channel Index (CCI) values between -100 and 100.
_CCI_CONSTANT = 0.015
# Relative tolerance: differences below this fraction of the price are treated as floating-point error.
_EPSILON = 1e-9
# Upper bound on the weights within an EMA block, well below double overflow.
_MAX_WEIGHT = 1e100


class EmaSpec(NamedTuple):
    """A non-null EMA input and its smoothing factor. The value at lag k has weight (1 - alpha)^k."""

    value: Column
    alpha: float


def span_to_alpha(span: int) -> float:
    return 2 / (span + 1)


def _trailing_window(size: int) -> WindowSpec:
    return ticker_window().rowsBetween(1 - size, Window.currentRow)


def _lag_diff(column: str) -> Column:
    return F.coalesce(F.col(column) - F.lag(column).over(ticker_window()), F.lit(0.0))


def with_emas(bars: DataFrame, specs: Mapping[str, EmaSpec]) -> DataFrame:
    """Add an exponential moving average (EMA) column per spec, over each ticker's history up to the current bar.

    Weighting bar t by (1 - alpha)^-t turns the EMA recurrence into a cumulative sum. To avoid
    overflow, the weights reset at each block boundary, and the totals of earlier blocks are decayed
    and carried forward. The history is never truncated.
    """
    alphas = sorted({spec.alpha for spec in specs.values()})
    if not 0 < alphas[0] <= alphas[-1] < 1:
        raise ValueError("Every alpha must lie strictly between 0 and 1")
    block_size = min(int(math.log(_MAX_WEIGHT) / -math.log1p(-alphas[-1])), 2**30)
    weight_columns = {alpha: f"_weight_{i}" for i, alpha in enumerate(alphas)}
    position = F.col("_position")
    block = F.col("_block")
    offset = F.col("_step")
    values = {name: spec.value for name, spec in specs.items()}
    # Both windows need the same sort order.
    block_window = (
        Window.partitionBy("ticker", block)
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    history_window = (
        Window.partitionBy("ticker")
        .orderBy(block, "trade_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def compute_ema(name: str, alpha: float) -> Column:
        block_decay = (1 - alpha) ** block_size
        carryover = F.aggregate(
            "_closed",
            F.lit(0.0),
            lambda acc, totals: (acc + totals[name]) * block_decay,
        )
        weight_sum = (
            F.col(weight_columns[alpha]) - (1 - alpha) * F.pow(block_decay, block)
        ) / (1 - (1 - alpha))
        return ((F.col(name) + carryover) / weight_sum).alias(name)

    return (
        bars.withColumns(
            {"_position": F.row_number().over(ticker_window()) - 1, **values}
        )
        .withColumns(
            {"_block": F.floor(position / block_size), "_step": position % block_size}
        )
        .withColumns(
            {name: F.pow(1 - alpha, -offset) for alpha, name in weight_columns.items()}
        )
        .withColumns(
            {
                name: F.sum(F.col(name) * F.col(weight_columns[spec.alpha])).over(
                    block_window
                )
                for name, spec in specs.items()
            }
        )
        .withColumn(
            "_closed",
            F.collect_list(F.when(offset == block_size - 1, F.struct(*specs))).over(
                history_window
            ),
        )
        .select(
            *bars.columns,
            *[compute_ema(name, spec.alpha) for name, spec in specs.items()],
        )
    )


def with_moving_averages(
    bars: DataFrame, periods: Sequence[int] = (30, 60)
) -> DataFrame:
    """Add the simple moving average `close_<n>_sma` for each period."""
    return bars.withColumns(
        {
            f"close_{n}_sma": F.avg("close_price").over(_trailing_window(n))
            for n in periods
        }
    )


def with_bollinger_bands(
    bars: DataFrame, period: int = 20, deviations: float = 2.0
) -> DataFrame:
    """Add the middle band `boll`, with `boll_ub` and `boll_lb` at `deviations` sample standard deviations from it."""
    window = _trailing_window(period)
    middle_band = F.col("boll")
    half_width = deviations * F.col("_deviation")
    return (
        bars.withColumns(
            {
                "boll": F.avg("close_price").over(window),
                "_deviation": F.stddev("close_price").over(window),
            }
        )
        .withColumns(
            {"boll_ub": middle_band + half_width, "boll_lb": middle_band - half_width}
        )
        .drop("_deviation")
    )


def with_cci(bars: DataFrame, period: int = 30) -> DataFrame:
    """Add `cci_<period>`: the typical price's deviation from its mean, scaled by its mean absolute deviation."""
    typical_price, window_prices, mean, deviation = (
        F.col(name) for name in ("_typical", "_frame", "_mean", "_deviation")
    )
    # Unroll the sum so it uses codegen; a higher-order array function would be interpreted.
    abs_deviation_sum = F.expr(
        " + ".join(f"coalesce(abs(get(_frame, {i}) - _mean), 0)" for i in range(period))
    )
    cci = F.when(
        deviation >= _EPSILON * mean,
        F.try_divide(typical_price - mean, _CCI_CONSTANT * deviation),
    )
    window = _trailing_window(period)
    return (
        bars.withColumn(
            "_typical",
            (F.col("high_price") + F.col("low_price") + F.col("close_price")) / 3,
        )
        .withColumns(
            {
                "_frame": F.collect_list(typical_price).over(window),
                "_mean": F.avg(typical_price).over(window),
            }
        )
        .withColumn("_deviation", abs_deviation_sum / F.size(window_prices))
        .select(*bars.columns, cci.alias(f"cci_{period}"))
    )


class _Oscillator(NamedTuple):
    """An indicator derived from EMAs. Multiple oscillators can share one smoothing pass."""

    name: str
    means: Mapping[str, EmaSpec]
    value: Column


def _with_oscillators(bars: DataFrame, *oscillators: _Oscillator) -> DataFrame:
    specs = {
        name: spec
        for oscillator in oscillators
        for name, spec in oscillator.means.items()
    }
    values = [oscillator.value.alias(oscillator.name) for oscillator in oscillators]
    return with_emas(bars, specs).select(*bars.columns, *values)


def _macd_oscillator(fast: int = 12, slow: int = 26) -> _Oscillator:
    # Subtracting the first close cancels out in the EMA difference and makes MACD exactly 0 for a constant series.
    rebased_close = F.col("close_price") - F.first("close_price").over(ticker_window())
    specs = {
        "_fast": EmaSpec(rebased_close, span_to_alpha(fast)),
        "_slow": EmaSpec(rebased_close, span_to_alpha(slow)),
    }
    return _Oscillator("macd", specs, F.col("_fast") - F.col("_slow"))


def _rsi_oscillator(period: int = 30) -> _Oscillator:
    change = _lag_diff("close_price")
    zero = F.lit(0.0)
    specs = {
        "_gain": EmaSpec(F.greatest(change, zero), 1 / period),
        "_loss": EmaSpec(F.greatest(-change, zero), 1 / period),
    }
    return _Oscillator(
        f"rsi_{period}",
        specs,
        100 * F.try_divide("_gain", F.col("_gain") + F.col("_loss")),
    )


def _dx_oscillator(period: int = 30) -> _Oscillator:
    up_move = _lag_diff("high_price")
    down_move = -_lag_diff("low_price")
    specs = {
        "_plus": EmaSpec(
            F.when((up_move > 0) & (up_move > down_move), up_move).otherwise(0.0),
            1 / period,
        ),
        "_minus": EmaSpec(
            F.when((down_move > 0) & (down_move > up_move), down_move).otherwise(0.0),
            1 / period,
        ),
    }
    plus_dm = F.col("_plus")
    minus_dm = F.col("_minus")
    return _Oscillator(
        f"dx_{period}",
        specs,
        100 * F.try_divide(F.abs(plus_dm - minus_dm), plus_dm + minus_dm),
    )


def with_macd(
    bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Add the MACD line `macd`, the signal line `macds` and the histogram `macdh` (their difference)."""
    macd_lines = _with_oscillators(bars, _macd_oscillator(fast, slow))
    macd_lines = with_emas(
        macd_lines, {"macds": EmaSpec(F.col("macd"), span_to_alpha(signal))}
    )
    return macd_lines.withColumn("macdh", F.col("macd") - F.col("macds"))


def with_rsi(bars: DataFrame, period: int = 30) -> DataFrame:
    """Add the Relative Strength Index `rsi_<period>`: smoothed gains as a percentage of smoothed gains plus losses."""
    return _with_oscillators(bars, _rsi_oscillator(period))


def with_dx(bars: DataFrame, period: int = 30) -> DataFrame:
    """Add the Directional Movement Index `dx_<period>`: the imbalance between smoothed +DM and -DM, from 0 to 100."""
    return _with_oscillators(bars, _dx_oscillator(period))


def _with_ema_indicators(bars: DataFrame) -> DataFrame:
    return _with_oscillators(
        bars, _macd_oscillator(), _rsi_oscillator(), _dx_oscillator()
    )


def _with_rolling_indicators(bars: DataFrame) -> DataFrame:
    return (
        bars.transform(with_moving_averages)
        .transform(with_bollinger_bands)
        .transform(with_cci)
    )


def compute_indicators(bars: DataFrame) -> DataFrame:
    """Return each bar's OHLCV values and the eight model indicators, filling undefined and missing values with 0."""
    columns = ("trade_date", *OHLCV_COLUMNS, "ticker")
    indicators = _with_ema_indicators(_with_rolling_indicators(bars.select(*columns)))
    return fill_missing(
        indicators.select(*columns, *INDICATORS), [*OHLCV_COLUMNS, *INDICATORS]
    )


def latest_indicators(bars: DataFrame) -> DataFrame:
    """Return each ticker's bar count (`bars`) and latest indicator values, matching `compute_indicators`.

    Rolling indicators are computed over only the most recent bars.
    """
    indexed_bars = with_time_index(bars).withColumn(
        "bars", F.count("*").over(unbounded_ticker_window())
    )
    recent_bars = _with_ema_indicators(indexed_bars).filter(
        F.col("bars") - F.col("time_idx") <= _MAX_WINDOW_BARS
    )
    latest_bars = _with_rolling_indicators(recent_bars).filter("time_idx = bars - 1")
    return fill_missing(
        latest_bars.select("ticker", "bars", "trade_date", "close_price", *INDICATORS),
        INDICATORS,
    )


def find_signal_crossovers(
    bars: DataFrame, warm_up: int = _MAX_WINDOW_BARS
) -> DataFrame:
    """Return one row per SMA, MACD or Bollinger Band crossover, skipping each ticker's first `warm_up` bars."""
    spreads = {
        "sma": F.col("close_30_sma") - F.col("close_60_sma"),
        "macd": F.col("macdh"),
        "upper_band": F.col("close_price") - F.col("boll_ub"),
        "lower_band": F.col("boll_lb") - F.col("close_price"),
    }
    signal_states = (
        bars.select("ticker", "trade_date", "close_price")
        .transform(with_time_index)
        .transform(with_moving_averages)
        .transform(with_bollinger_bands)
        .transform(with_macd)
        .withColumns(
            {
                signal: spread > _EPSILON * F.col("close_price")
                for signal, spread in spreads.items()
            }
        )
    )
    crossovers = {
        signal: F.nullif(F.col(signal), F.lag(signal).over(ticker_window()))
        for signal in spreads
    }
    return (
        signal_states.withColumns(crossovers)
        .filter(F.col("time_idx") >= warm_up)
        .unpivot(
            ["ticker", "trade_date", "close_price"], list(spreads), "signal", "is_on"
        )
        .filter("is_on IS NOT NULL")
        .select("ticker", "trade_date", "signal", "is_on", "close_price")
    )
