"""DuckDB SQL equivalents of the prediction jobs."""

from panelcast.plans.inputs_sql import (
    BARS,
    CUTOFF,
    HISTORY_BARS,
    build_samples_cte,
    build_scaled_bars_cte,
    utc_timestamp_sql,
)

IS_LAST_EPOCH = "epoch_no = (SELECT max(epoch_no) FROM model_checkpoints)"
MEDIAN_COLUMNS = ", ".join(
    f"max(price) FILTER (horizon = {h} AND quantile_level = 0.5) AS pred_{h}"
    for h in range(5)
)

LATEST_CONTEXT = """latest AS (
    SELECT ticker, target_center, target_scale, max(trade_date) AS last_date,
           arg_max(close_price, trade_date) AS last_close, list(scaled_close ORDER BY trade_date)[-30:] AS known
    FROM scaled GROUP BY ALL HAVING count(*) >= 30
)"""

_SCALED_SAMPLES = (
    f"{build_scaled_bars_cte()}, {build_samples_cte('scaled', 'scaled_close')}"
)
_VALIDATION_FILTER = f"{IS_LAST_EPOCH} AND trade_date >= {CUTOFF}"
_DRIFT_COLUMNS = ", ".join(
    f"list_avg(known) + {h + 1} * (known[30] - known[1]) / 29 AS pred_{h}"
    for h in range(5)
)


def predictions(source: str, join_condition: str) -> str:
    """Build the `predictions` CTE, where each checkpoint row predicts a `price` from the `known` closes in `source`."""
    return f"""predictions AS (
    SELECT *, target_center + target_scale * (intercept + list_dot_product(lag_weights, known)) AS unbounded,
           greatest(unbounded, 0) + ln(1 + exp(-abs(unbounded))) AS price
    FROM {source} JOIN model_checkpoints ON {join_condition}
)"""


PREDICT_FROM_CHECKPOINT = f"""
WITH {HISTORY_BARS}, {_SCALED_SAMPLES}, {predictions("samples", _VALIDATION_FILTER)}
SELECT {MEDIAN_COLUMNS}, ticker, time_idx, trade_date FROM predictions GROUP BY ALL"""

SCORE_CHECKPOINT_QUANTILES = f"""
WITH {BARS}, {_SCALED_SAMPLES}, {predictions("samples", _VALIDATION_FILTER)}
SELECT ticker, time_idx, horizon, target_dates[horizon + 1] AS target_date, list_sort(list(price)) AS quantile_prices
FROM predictions GROUP BY ALL"""

FORECAST_NEXT_SESSIONS = f"""
WITH {BARS}, {build_scaled_bars_cte()}, {LATEST_CONTEXT}, {predictions("latest", IS_LAST_EPOCH)}
SELECT ticker, horizon, last_date, last_close, max(price) FILTER (quantile_level = 0.1) AS lower_price,
       max(price) FILTER (quantile_level = 0.5) AS median_price, max(price) FILTER (quantile_level = 0.9) AS upper_price
FROM predictions GROUP BY ALL"""

CHECKPOINT_METRIC_HISTORY = f"""
WITH {BARS}, {_SCALED_SAMPLES}, {predictions("samples", "true")},
errors AS (
    SELECT epoch_no, quantile_level AS q, actuals[horizon + 1] AS actual, actual - price AS e,
           unnest(if(trade_date >= {CUTOFF}, ['train', 'validation'], ['train'])) AS split
    FROM predictions
),
history AS (
    SELECT epoch_no, split, count(*) // 35 AS samples, avg(greatest(q * e, (q - 1) * e)) AS loss,
           avg(abs(e)) FILTER (q = 0.5) AS mae, avg(abs(e) / actual) FILTER (q = 0.5) AS mape
    FROM errors GROUP BY ALL
)
SELECT *, epoch_no IN (SELECT epoch_no FROM history WHERE split = 'validation' ORDER BY loss, epoch_no LIMIT 1)
    AS is_best
FROM history"""

DRIFT_BASELINE_FORECAST = f"""
WITH {BARS}, {build_samples_cte("bars", "close_price")}
SELECT ticker, time_idx, trade_date, {_DRIFT_COLUMNS} FROM samples WHERE trade_date >= {CUTOFF}"""

EXCHANGE_FORECAST_CSV = f"""
SELECT run_id, ticker, time_idx, {utc_timestamp_sql("date_text")} AS date_utc, pred_0, pred_1, pred_2, pred_3, pred_4
FROM point_forecasts"""
