"""DuckDB SQL equivalents of the trailing-year moment jobs."""

from panelcast.plans.inputs_sql import BARS, DAILY_RETURNS, MEMBERS, SERIES_WINDOW

TRAILING_RETURN_MOMENTS = f"""
WITH {BARS}, {DAILY_RETURNS}
SELECT trade_date, ticker, (count(daily_return) OVER history)::INT AS observations,
       avg(daily_return) OVER history AS mean_return, var_samp(daily_return) OVER history AS return_variance
FROM daily
WINDOW history AS ({SERIES_WINDOW} ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING)
QUALIFY date_idx >= 252 AND observations = least(252, date_idx - 1)"""

ROLLING_COVARIANCE = f"""
WITH {BARS}, {MEMBERS},
calendars AS (
    SELECT watchlist_id, trade_date, row_number() OVER (PARTITION BY watchlist_id ORDER BY trade_date) - 1 AS date_idx
    FROM members JOIN bars USING (ticker) GROUP BY watchlist_id, trade_date
),
carried AS (
    SELECT watchlist_id, ticker, trade_date, date_idx,
           last_value(close_price IGNORE NULLS) OVER (PARTITION BY watchlist_id, ticker ORDER BY trade_date) AS price
    FROM members JOIN calendars USING (watchlist_id) LEFT JOIN bars USING (ticker, trade_date)
),
daily AS (
    SELECT *, price / lag(price) OVER (PARTITION BY watchlist_id, ticker ORDER BY trade_date) - 1 AS daily_return
    FROM carried QUALIFY daily_return IS NOT NULL
)
SELECT watchlist_id, trade_date, a.ticker AS ticker_a, b.ticker AS ticker_b,
       covar_samp(a.daily_return, b.daily_return) OVER history AS covariance
FROM daily a JOIN daily b USING (watchlist_id, trade_date, date_idx)
WHERE a.ticker <= b.ticker
WINDOW history AS (
    PARTITION BY watchlist_id, a.ticker, b.ticker ORDER BY trade_date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING
)
QUALIFY date_idx >= 252 AND count(*) OVER history = least(252, date_idx - 1)"""
