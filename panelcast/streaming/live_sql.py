"""DuckDB reference queries that compute the final tables of the live streams from the full input."""

from panelcast.plans.evaluation_sql import MATCHED
from panelcast.plans.indicators_sql import FILLED_INDICATORS, INDICATORS
from panelcast.plans.inputs_sql import MERGED_BARS, build_scaled_bars_cte
from panelcast.plans.prediction_sql import (
    IS_LAST_EPOCH,
    LATEST_CONTEXT,
    MEDIAN_COLUMNS,
    predictions,
)

STREAM_INDICATORS = f"""
WITH {MERGED_BARS}, {INDICATORS}
SELECT ticker, time_idx + 1 AS bars, trade_date, close_price, {FILLED_INDICATORS}
FROM indicators SEMI JOIN updates USING (ticker)
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)"""

STREAM_NEXT_FORECAST = f"""
WITH {MERGED_BARS}, {build_scaled_bars_cte("stored")}, {LATEST_CONTEXT}, {predictions("latest", IS_LAST_EPOCH)}
SELECT ticker, last_date, {MEDIAN_COLUMNS} FROM predictions SEMI JOIN updates USING (ticker) GROUP BY ALL"""

STREAM_FORECAST_ERRORS = f"""
WITH {MATCHED}
SELECT run_id, ticker, count(*) AS forecasts, max(trade_date) AS last_day, avg(abs(preds[1] - close_price)) AS mae,
       avg(100 * abs(preds[1] - close_price) / close_price) AS mape
FROM matched WHERE preds[1] IS NOT NULL GROUP BY run_id, ticker"""
