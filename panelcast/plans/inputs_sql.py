"""DuckDB SQL common table expressions (CTEs) for the cleaned job inputs."""

IS_USABLE_BAR = """coalesce(isfinite(high_price) AND high_price > 0 AND isfinite(low_price) AND low_price > 0
    AND isfinite(close_price) AND close_price > 0, false)"""
QUOTE_COLUMNS = "open_price, high_price, low_price, close_price, volume"
SERIES_WINDOW = "PARTITION BY ticker ORDER BY trade_date"
CUTOFF = "DATE '2023-01-03'"
QUANTILE_LEVELS = "[0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98]::DOUBLE[]"

DEDUPLICATED_BARS = f"""stored AS (
    SELECT * FROM price_bars WHERE {IS_USABLE_BAR}
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY bar_id DESC) = 1
)"""

DEDUPLICATED_UPDATES = f"""updates AS (
    SELECT * FROM bar_updates WHERE {IS_USABLE_BAR}
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY update_id DESC) = 1
)"""

BARS = f"""{DEDUPLICATED_BARS},
bars AS (SELECT *, row_number() OVER ({SERIES_WINDOW}) - 1 AS time_idx FROM stored)"""

HISTORY_BARS = f"""{DEDUPLICATED_BARS},
bars AS (
    SELECT *, row_number() OVER ({SERIES_WINDOW}) - 1 AS time_idx
    FROM stored WHERE trade_date >= DATE '2010-01-01' AND trade_date < DATE '2023-12-29'
)"""

MERGED_BARS = f"""{DEDUPLICATED_BARS}, {DEDUPLICATED_UPDATES},
bars AS (
    SELECT *, row_number() OVER ({SERIES_WINDOW}) - 1 AS time_idx
    FROM (
        SELECT ticker, trade_date, {QUOTE_COLUMNS} FROM stored ANTI JOIN updates USING (ticker, trade_date)
        UNION ALL
        SELECT ticker, trade_date, {QUOTE_COLUMNS} FROM updates
    )
)"""

CALENDAR = """calendar AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) - 1 AS date_idx FROM bars GROUP BY trade_date
)"""

DAILY_RETURNS = f"""{CALENDAR},
carried AS (
    SELECT ticker, trade_date, date_idx, close_price IS NULL AS is_filled,
           last_value(close_price IGNORE NULLS) OVER ({SERIES_WINDOW}) AS carried_close
    FROM (SELECT ticker, min(trade_date) AS first_date FROM bars GROUP BY ticker)
    JOIN calendar ON trade_date >= first_date
    LEFT JOIN bars USING (ticker, trade_date)
),
daily AS (SELECT *, carried_close / lag(carried_close) OVER ({SERIES_WINDOW}) - 1 AS daily_return FROM carried)"""

MEMBERS = """members AS (
    SELECT watchlist_id, ticker, min(slot) AS slot FROM watchlists WHERE ticker IS NOT NULL GROUP BY ALL
)"""

NORMALIZED_SECTOR = "coalesce(nullif(lower(trim(sector, ' ')), ''), 'unknown')"
INVERSE_SOFTPLUS_CLOSE = "(close_price + ln(1 - exp(-close_price)))"


def utc_timestamp_sql(column: str) -> str:
    """Return SQL that parses a yyyy-MM-dd HH:mm:ss[+-]HH:MM string column to a UTC timestamp, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-]((0\d|1[0-7]):[0-5]\d|18:00)"
    offset = f"if({column}[20] = '-', -1, 1) * (try_cast({column}[21:22] AS INT) * 60 + try_cast({column}[24:25] AS INT))"
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}')
        THEN try_cast({column}[1:19] AS TIMESTAMP) - to_minutes({offset}) END"""


def build_scaled_bars_cte(fit_source: str = "bars") -> str:
    """Build the `scaled` CTE, which adds `scaled_close` to the bars using per-ticker scalers fitted on `fit_source`."""
    return f"""scalers AS (
    SELECT ticker, avg({INVERSE_SOFTPLUS_CLOSE}) AS target_center,
           if(min(close_price) = max(close_price), 1, stddev_samp({INVERSE_SOFTPLUS_CLOSE})) AS target_scale
    FROM {fit_source} GROUP BY ticker
),
scaled AS (
    SELECT *, ({INVERSE_SOFTPLUS_CLOSE} - target_center) / target_scale AS scaled_close FROM bars JOIN scalers USING (ticker)
)"""


def build_samples_cte(source: str, value_column: str) -> str:
    """Build the `samples` CTE, with one row per forecast origin in `source`.

    The `known` and `ahead` lists hold `value_column` over the context window and the forecast horizon.
    """
    return f"""samples AS (
    SELECT *, list({value_column}) OVER ({SERIES_WINDOW} ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS known,
           list({value_column}) OVER next_five AS ahead,
           list(close_price) OVER next_five AS actuals,
           list(trade_date) OVER next_five AS target_dates
    FROM {source}
    WINDOW next_five AS ({SERIES_WINDOW} ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY len(known) = 30 AND len(ahead) = 5
)"""
