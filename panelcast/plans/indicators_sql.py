"""DuckDB SQL reference implementations of the indicator jobs. EMAs are recomputed from scratch at every bar."""

from panelcast.plans.inputs_sql import BARS, HISTORY_BARS, SERIES_WINDOW


def _ewma_sql(value_expr: str, alpha: str) -> str:
    weighted_sum = f"list_reduce(list({value_expr}) OVER ({SERIES_WINDOW}), lambda total, x: total * (1 - {alpha}) + x)"
    return f"({weighted_sum} * {alpha} / (1 - pow(1 - {alpha}, time_idx + 1)))"


def _trailing_window_sql(window_size: int) -> str:
    return f"OVER ({SERIES_WINDOW} ROWS {window_size - 1} PRECEDING)"


INDICATORS = f"""moves AS (
    SELECT *, (high_price + low_price + close_price) / 3 AS typical,
           coalesce(close_price - lag(close_price) OVER ({SERIES_WINDOW}), 0) AS change,
           coalesce(high_price - lag(high_price) OVER ({SERIES_WINDOW}), 0) AS up,
           coalesce(lag(low_price) OVER ({SERIES_WINDOW}) - low_price, 0) AS down
    FROM bars
),
frames AS (
    SELECT *, avg(close_price) {_trailing_window_sql(30)} AS close_30_sma, avg(close_price) {_trailing_window_sql(60)} AS close_60_sma,
           avg(close_price) {_trailing_window_sql(20)} AS boll, stddev_samp(close_price) {_trailing_window_sql(20)} AS deviation,
           avg(typical) {_trailing_window_sql(30)} AS mean_typical, list(typical) {_trailing_window_sql(30)} AS typicals,
           {_ewma_sql("close_price", "2 / 13")} - {_ewma_sql("close_price", "2 / 27")} AS macd,
           {_ewma_sql("greatest(change, 0)", "1 / 30")} AS gain,
           {_ewma_sql("greatest(-change, 0)", "1 / 30")} AS loss,
           {_ewma_sql("if(up > greatest(down, 0), up, 0)", "1 / 30")} AS plus,
           {_ewma_sql("if(down > greatest(up, 0), down, 0)", "1 / 30")} AS minus
    FROM moves
),
indicators AS (
    SELECT *, boll + 2 * deviation AS boll_ub, boll - 2 * deviation AS boll_lb,
           {_ewma_sql("macd", "2 / 10")} AS macds,
           100 * gain / nullif(gain + loss, 0) AS rsi_30,
           100 * abs(plus - minus) / nullif(plus + minus, 0) AS dx_30,
           list_avg(list_transform(typicals, lambda x: abs(x - mean_typical))) AS distance,
           if(distance < 1e-9 * mean_typical, NULL, (typical - mean_typical) / (0.015 * distance)) AS cci_30
    FROM frames
)"""

FILLED_INDICATORS = ", ".join(
    f"coalesce({name}, 0) AS {name}"
    for name in (
        "macd",
        "boll_ub",
        "boll_lb",
        "rsi_30",
        "cci_30",
        "dx_30",
        "close_30_sma",
        "close_60_sma",
    )
)


def _build_indicator_query(columns: str) -> str:
    return f"WITH {BARS}, {INDICATORS} SELECT ticker, trade_date, {columns} FROM indicators"


MOVING_AVERAGES = _build_indicator_query("close_30_sma, close_60_sma")
BOLLINGER_BANDS = _build_indicator_query("boll, boll_ub, boll_lb")
MACD_LINES = _build_indicator_query("macd, macds, macd - macds AS macdh")
RELATIVE_STRENGTH_INDEX = _build_indicator_query("rsi_30")
COMMODITY_CHANNEL_INDEX = _build_indicator_query("cci_30")
DIRECTIONAL_INDEX = _build_indicator_query("dx_30")

EXPONENTIAL_MEANS = f"""
WITH {BARS}
SELECT ticker, trade_date,
       {_ewma_sql("close_price", "2 / 10")} AS ema_9, {_ewma_sql("close_price", "2 / 13")} AS ema_12,
       {_ewma_sql("close_price", "2 / 27")} AS ema_26, {_ewma_sql("close_price", "1 / 30")} AS smma_30
FROM bars"""

INDICATOR_CROSSINGS = f"""
WITH {BARS}, {INDICATORS},
states AS (
    SELECT ticker, trade_date, time_idx, close_price, unnest(['sma', 'macd', 'upper_band', 'lower_band']) AS signal,
           unnest([close_30_sma - close_60_sma, macd - macds, close_price - boll_ub, boll_lb - close_price])
               > 1e-9 * close_price AS is_on
    FROM indicators
)
SELECT ticker, trade_date, signal, is_on, close_price FROM states
QUALIFY time_idx >= 60 AND is_on <> lag(is_on) OVER (PARTITION BY ticker, signal ORDER BY trade_date)"""

INDICATOR_RANK_CORRELATION = f"""
WITH {HISTORY_BARS}, {INDICATORS},
ahead AS (SELECT *, lead(close_price, 5) OVER ({SERIES_WINDOW}) / close_price - 1 AS forward_return FROM indicators),
points AS (
    SELECT trade_date, unnest(['macd', 'rsi_30', 'cci_30', 'dx_30']) AS indicator,
           unnest(list_transform([macd, rsi_30, cci_30, dx_30], lambda value: round(coalesce(value, 0), 8))) AS x,
           round(forward_return, 8) AS y
    FROM ahead WHERE forward_return IS NOT NULL
),
ranks AS (
    SELECT *, rank() OVER (day ORDER BY x) - rank() OVER (day ORDER BY x DESC) AS x_rank,
           rank() OVER (day ORDER BY y) - rank() OVER (day ORDER BY y DESC) AS y_rank
    FROM points WINDOW day AS (PARTITION BY trade_date, indicator)
)
SELECT trade_date, indicator, count(*) AS tickers,
       if(tickers >= 3 AND min(x) < max(x) AND min(y) < max(y), corr(x_rank, y_rank), NULL) AS rank_correlation
FROM ranks GROUP BY trade_date, indicator"""
