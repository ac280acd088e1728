"""DuckDB SQL equivalents of the quantile forecast jobs."""

from panelcast.plans.inputs_sql import BARS, QUANTILE_LEVELS

_VALID_FORECASTS = """valid_rows AS (
    SELECT DISTINCT run_id, epoch_no, ticker, time_idx, horizon, quantile_prices::DOUBLE[] AS prices
    FROM quantile_forecasts
    WHERE len(quantile_prices) = 7 AND len(list_filter(quantile_prices, lambda price: isfinite(price))) = 7
)"""

_MATCHED = f"""{BARS}, {_VALID_FORECASTS},
matched AS (
    SELECT f.*, close_price AS actual, trade_date
    FROM valid_rows f JOIN bars ON bars.ticker = f.ticker AND bars.time_idx = f.time_idx + horizon
)"""

_LOSS_BY_LEVEL = f"""{_MATCHED},
by_level AS (
    SELECT *, greatest(quantile_level * (actual - price), (quantile_level - 1) * (actual - price)) AS pinball
    FROM (SELECT *, unnest({QUANTILE_LEVELS}) AS quantile_level, unnest(prices) AS price FROM matched)
)"""

_MEDIAN_COLUMNS = ", ".join(
    f"max(prices[4]) FILTER (horizon = {h}) AS pred_{h}" for h in range(5)
)

REPAIR_QUANTILE_CROSSING = f"""
WITH {_VALID_FORECASTS}
SELECT * EXCLUDE prices, list_sort(prices) AS quantile_prices,
       len(list_filter(range(1, 7), lambda i: prices[i + 1] < prices[i]))::INT AS crossings
FROM valid_rows"""

MEDIAN_FORECAST_TABLE = f"""
WITH {BARS}, {_VALID_FORECASTS}
SELECT run_id, epoch_no, ticker, time_idx, trade_date, {_MEDIAN_COLUMNS}
FROM valid_rows LEFT JOIN bars USING (ticker, time_idx) WHERE horizon BETWEEN 0 AND 4 GROUP BY ALL"""

QUANTILE_LOSS = f"""
WITH {_LOSS_BY_LEVEL}
SELECT run_id, epoch_no, horizon, quantile_level, count(*) AS forecasts, avg(pinball) AS loss
FROM by_level GROUP BY ALL"""

POINT_METRICS = f"""
WITH {_MATCHED}
SELECT run_id, epoch_no, ticker, count(*) AS forecasts, avg(abs(actual - prices[4])) AS mae,
       avg(abs(actual - prices[4]) / actual) AS mape
FROM matched GROUP BY ALL"""

SELECT_BEST_CHECKPOINT = f"""
WITH {_LOSS_BY_LEVEL}
SELECT run_id, count(*) AS epochs, first(epoch_no ORDER BY loss, epoch_no) AS best_epoch, min(loss) AS best_loss,
       max(epoch_no) AS last_epoch, last(loss ORDER BY epoch_no) AS last_loss
FROM (SELECT run_id, epoch_no, avg(pinball) AS loss FROM by_level GROUP BY ALL) GROUP BY run_id"""

QUANTILE_CALIBRATION = f"""
WITH {_LOSS_BY_LEVEL}
SELECT run_id, epoch_no, quantile_level, count(*) AS forecasts, count(*) FILTER (actual <= price) AS covered,
       covered / forecasts AS coverage
FROM by_level GROUP BY run_id, epoch_no, quantile_level"""

CONFORMAL_INTERVALS = f"""
WITH {_MATCHED},
misses AS (
    SELECT run_id, epoch_no, horizon, greatest(prices[2] - actual, actual - prices[6]) / prices[4] AS miss,
           dense_rank() OVER (band ORDER BY trade_date) > count(DISTINCT trade_date) OVER band // 2 AS is_test
    FROM matched WHERE prices[4] > 0 WINDOW band AS (PARTITION BY run_id, epoch_no, horizon)
),
margins AS (
    SELECT run_id, epoch_no, horizon, count(*) FILTER (NOT is_test) AS calibration_rows,
           (list(miss ORDER BY miss) FILTER (NOT is_test))[(4 * (calibration_rows + 1) + 4) // 5] AS margin
    FROM misses GROUP BY run_id, epoch_no, horizon
)
SELECT run_id, epoch_no, horizon, calibration_rows, count(*) AS test_rows, margin,
       avg((miss <= 0)::INT) AS raw_coverage, avg((miss <= margin)::INT) AS adjusted_coverage
FROM misses JOIN margins USING (run_id, epoch_no, horizon) WHERE is_test GROUP BY ALL"""
