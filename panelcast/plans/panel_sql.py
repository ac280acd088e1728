"""DuckDB SQL equivalents of the panel jobs."""

from panelcast.plans.inputs_sql import (
    BARS,
    CALENDAR,
    CUTOFF,
    DAILY_RETURNS,
    HISTORY_BARS,
    MEMBERS,
    QUOTE_COLUMNS,
    NORMALIZED_SECTOR,
    SERIES_WINDOW,
)

TRADING_CALENDAR = f"""
WITH {BARS}, {CALENDAR}
SELECT trade_date, date_idx, count(*) AS tickers, count(*) FILTER (time_idx = 0) AS first_bars,
       count(*) FILTER (next_date IS NULL) AS last_bars
FROM (SELECT *, lead(trade_date) OVER ({SERIES_WINDOW}) AS next_date FROM bars) JOIN calendar USING (trade_date)
GROUP BY ALL"""

SERIES_TIME_INDEX = f"""
WITH {BARS}, {CALENDAR}
SELECT ticker, trade_date, time_idx, date_idx FROM bars JOIN calendar USING (trade_date)"""

INDEX_DATE_PAIRS = f"""
WITH {BARS}
SELECT time_idx, trade_date, count(*) AS tickers, count(*) OVER (PARTITION BY time_idx) AS dates_for_index
FROM bars GROUP BY time_idx, trade_date"""

CALENDAR_RETURNS = f"""
WITH {BARS}, {DAILY_RETURNS}
SELECT ticker, trade_date, carried_close AS close_price, is_filled, daily_return FROM daily"""

SERIES_GAPS = f"""
WITH {BARS}, {CALENDAR},
steps AS (
    SELECT ticker, trade_date AS date_before, lead(trade_date) OVER ({SERIES_WINDOW}) AS date_after,
           close_price AS close_before, lead(close_price) OVER ({SERIES_WINDOW}) AS close_after
    FROM bars
)
SELECT ticker, min(trade_date) AS first_missing, max(trade_date) AS last_missing, count(*) AS missing_sessions,
       close_before, close_after
FROM steps JOIN calendar ON trade_date > date_before AND trade_date < date_after
GROUP BY ticker, date_before, close_before, close_after"""

CUTOFF_BOUNDARIES = f"""
WITH {BARS}
SELECT ticker, min(time_idx) FILTER (trade_date >= {CUTOFF}) AS boundary_idx,
       min(trade_date) FILTER (trade_date >= {CUTOFF}) AS boundary_date,
       bool_or(trade_date = {CUTOFF}) AS has_cutoff_bar,
       count(*) FILTER (trade_date >= {CUTOFF} AND time_idx >= 30 AND time_idx + 4 < bar_count) AS origins
FROM (SELECT *, count(*) OVER (PARTITION BY ticker) AS bar_count FROM bars) GROUP BY ticker"""

CHECK_RUN_CUTOFFS = f"""
WITH {BARS}, {MEMBERS},
checked AS (
    SELECT run_id, members.ticker, time_idx,
           first_value(time_idx IGNORE NULLS) OVER (
               PARTITION BY run_id ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
           ) AS shared_idx
    FROM model_runs
    LEFT JOIN members USING (watchlist_id)
    LEFT JOIN bars ON bars.ticker = members.ticker AND trade_date = cutoff_date
)
SELECT run_id, count(ticker) AS members, count(time_idx) AS on_cutoff, on_cutoff > 0 AS is_valid, shared_idx,
       count(*) FILTER (time_idx <> shared_idx) AS shifted
FROM checked GROUP BY run_id, shared_idx"""

SCAN_WATCHLIST_HISTORY = f"""
WITH {HISTORY_BARS}, {MEMBERS}
SELECT watchlist_id, ticker, trade_date, slot, {QUOTE_COLUMNS} FROM members JOIN bars USING (ticker)"""

PIVOT_WATCHLIST_CLOSES = f"""
WITH {BARS}, {MEMBERS}
SELECT watchlist_id, trade_date, list(close_price ORDER BY ticker) AS closes, count(close_price)::INT AS present
FROM (SELECT watchlist_id, ticker FROM members SEMI JOIN bars USING (ticker))
JOIN (SELECT DISTINCT watchlist_id, trade_date FROM members JOIN bars USING (ticker)) USING (watchlist_id)
LEFT JOIN bars USING (ticker, trade_date)
GROUP BY ALL"""

ENCODE_TICKERS = f"""
WITH {BARS}
SELECT ticker, (row_number() OVER (ORDER BY ticker) - 1)::INT AS series_code,
       sector, (dense_rank() OVER (ORDER BY sector) - 1)::INT AS sector_code
FROM (SELECT DISTINCT ticker, {NORMALIZED_SECTOR} AS sector FROM bars LEFT JOIN securities USING (ticker))"""
