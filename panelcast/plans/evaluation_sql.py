"""DuckDB SQL reference implementations of the point forecast evaluation jobs."""

from panelcast.plans.inputs_sql import (
    BARS,
    NORMALIZED_SECTOR,
    SERIES_WINDOW,
    utc_timestamp_sql,
)

FORECASTS = f"""forecasts AS (
    SELECT run_id, ticker, time_idx, ({utc_timestamp_sql("date_text")})::DATE AS trade_date,
           list_transform([pred_0, pred_1, pred_2, pred_3, pred_4], lambda p: if(isfinite(p), p, NULL)) AS preds
    FROM point_forecasts
)"""

MATCHED = f"""{BARS}, {FORECASTS},
matched AS (
    SELECT * FROM (SELECT *, max(trade_date) OVER (PARTITION BY run_id) AS last_day FROM forecasts)
    JOIN (
        SELECT ticker, trade_date, close_price, lag(close_price) OVER ({SERIES_WINDOW}) AS base,
               list(close_price) OVER next_five AS actuals, list(trade_date) OVER next_five AS target_dates
        FROM bars WINDOW next_five AS ({SERIES_WINDOW} ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    ) USING (ticker, trade_date)
)"""

PAIRS = f"""{MATCHED},
pairs AS (
    SELECT *, preds[horizon + 1] AS prediction, actuals[horizon + 1] AS actual,
           target_dates[horizon + 1] AS target_date, 100 * abs(prediction - actual) / actual AS error
    FROM (SELECT *, unnest(range(5))::INT AS horizon FROM matched)
    WHERE error IS NOT NULL
)"""


def _build_scored_cte(actual_expr: str, condition: str = "true") -> str:
    return f"""{MATCHED},
scored AS (
    SELECT *, list_transform(preds, lambda p, h: abs(p - {actual_expr})) AS maes,
           list_transform(preds, lambda p, h: 100 * abs(p - {actual_expr}) / {actual_expr}) AS mapes
    FROM matched WHERE {condition}
)"""


_SAME_DAY = _build_scored_cte("close_price", "trade_date < last_day")
_ACCURACY = """avg(list_avg(maes)) AS mae, avg(list_avg(mapes)) AS mape, avg(close_price) AS actual_price,
       avg(list_avg(preds)) AS predicted_price"""
_SUMMARY = f"""
SELECT run_id, ticker, avg(list_avg(preds)) AS average_predicted_price, avg(preds[5] - preds[1]) AS predicted_trend,
       {_ACCURACY},
       row_number() OVER (PARTITION BY run_id ORDER BY round(predicted_trend, 9) DESC NULLS LAST, ticker)::INT
           AS trend_rank
FROM scored GROUP BY run_id, ticker"""
_HORIZON_ERRORS = ", ".join(
    f"maes[{h + 1}] AS mae_{h}, mapes[{h + 1}] AS mape_{h}" for h in range(5)
)

EVALUATE_FORECASTS_SAME_DAY = f"WITH {_SAME_DAY} {_SUMMARY}"

EVALUATE_FORECASTS_ALIGNED = f"WITH {_build_scored_cte('actuals[h]')} {_SUMMARY}"

TOP_TRENDING = f"""
SELECT run_id, trend_rank, ticker, predicted_trend FROM ({EVALUATE_FORECASTS_SAME_DAY}) WHERE trend_rank <= 10"""

ACCURACY_REPORT = f"""
WITH {_SAME_DAY}
SELECT ticker, count(DISTINCT run_id) AS runs, count(*) AS forecasts, {_ACCURACY} FROM scored GROUP BY ticker"""

FORECAST_ROW_ERRORS = f"""
WITH {_build_scored_cte("close_price")}
SELECT run_id, ticker, time_idx, trade_date, close_price AS close_actual, {_HORIZON_ERRORS},
       list_avg(maes) AS mae, list_avg(mapes) AS mape, list_avg(preds) AS average_predicted_price,
       preds[5] - preds[1] AS predicted_trend
FROM scored"""

FETCH_ACTUALS = f"""
WITH {BARS}, {FORECASTS}
SELECT run_id, ticker, trade_date, close_price, first_day, last_day
FROM (SELECT DISTINCT run_id, ticker FROM forecasts)
JOIN (SELECT run_id, min(trade_date) AS first_day, max(trade_date) AS last_day FROM forecasts GROUP BY run_id)
    USING (run_id)
JOIN bars USING (ticker)
WHERE trade_date >= first_day AND trade_date < last_day"""

SKILL_BY_HORIZON = f"""
WITH {PAIRS}
SELECT run_id, horizon, count(*) AS pairs, avg(error) AS mape, avg(100 * abs(base - actual) / actual) AS naive_mape,
       1 - mape / nullif(naive_mape, 0) AS skill, avg((sign(prediction - base) = sign(actual - base))::INT) AS hit_rate
FROM pairs WHERE base IS NOT NULL GROUP BY run_id, horizon"""

SECTOR_ACCURACY_ROLLUP = f"""
WITH {PAIRS},
labelled AS (
    SELECT {NORMALIZED_SECTOR} AS trade, strftime(trade_date, '%Y-%m') AS period, 100 * (prediction - actual) / actual AS p
    FROM pairs LEFT JOIN securities USING (ticker)
)
SELECT coalesce(trade, 'ALL') AS sector, coalesce(period, 'ALL') AS forecast_month, count(*) AS pairs,
       avg(abs(p)) AS mape, avg(p) AS bias
FROM labelled GROUP BY ROLLUP (trade, period) HAVING count(*) > 0"""

ROLLING_ERROR_MONITOR = f"""
WITH {PAIRS}
SELECT ticker, target_date, count(*) AS pairs, avg(error) AS mape,
       sum(sum(error)) OVER recent / sum(count(*)) OVER recent AS trailing_mape
FROM pairs GROUP BY ticker, target_date
WINDOW recent AS (PARTITION BY ticker ORDER BY target_date ROWS 19 PRECEDING)"""

SETTINGS_LEADERBOARD = f"""
WITH {PAIRS},
run_errors AS (
    SELECT run_id, run_error, unnest(hyperparams)
    FROM (SELECT run_id, avg(error) AS run_error FROM pairs GROUP BY run_id) JOIN model_runs USING (run_id)
)
SELECT hidden_size, attention_heads, dropout, learning_rate, count(*) AS runs, avg(run_error) AS mean_mape,
       first(run_id ORDER BY run_error, run_id) AS best_run_id,
       row_number() OVER (ORDER BY mean_mape, best_run_id)::INT AS setting_rank
FROM run_errors GROUP BY hidden_size, attention_heads, dropout, learning_rate"""

TOP_TREND_BACKTEST = f"""
WITH {MATCHED},
candidates AS (
    SELECT ticker, trade_date, avg(preds[5] - preds[1]) AS trend, max(actuals[5] / close_price - 1) AS realised,
           row_number() OVER (PARTITION BY trade_date ORDER BY round(trend, 9) DESC, ticker) AS place
    FROM matched GROUP BY ticker, trade_date HAVING trend IS NOT NULL AND realised IS NOT NULL
)
SELECT trade_date, count(*) AS candidates, list(ticker ORDER BY place) FILTER (place <= 10) AS picks,
       avg(realised) FILTER (place <= 10) AS picked_return, avg(realised) AS all_return
FROM candidates GROUP BY trade_date"""

CONSENSUS_FORECAST = f"""
WITH {FORECASTS},
votes AS (
    SELECT run_id, ticker, trade_date, horizon, avg(prediction) AS price
    FROM (SELECT *, unnest(preds) AS prediction, unnest(range(5))::INT AS horizon FROM forecasts)
    WHERE trade_date IS NOT NULL AND prediction IS NOT NULL GROUP BY ALL
)
SELECT ticker, trade_date, horizon, count(*) AS runs, median(price) AS median_price, min(price) AS lowest_price,
       max(price) AS highest_price
FROM votes GROUP BY ALL"""

# Exact row-level errors underlying the approximate quantile and turbulence regime reports.
PAIR_ERRORS = (
    f"WITH {PAIRS} SELECT run_id, ticker, trade_date, horizon, error FROM pairs"
)
