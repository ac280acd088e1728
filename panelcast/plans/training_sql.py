"""DuckDB SQL equivalent of the closed-form model fit."""

from panelcast.plans.inputs_sql import (
    BARS,
    CUTOFF,
    QUANTILE_LEVELS,
    build_samples_cte,
    build_scaled_bars_cte,
)

FIT_CLOSED_FORM_FORECASTER = f"""
WITH {BARS}, {build_scaled_bars_cte(f"bars WHERE trade_date < {CUTOFF}")}, {build_samples_cte("scaled", "scaled_close")},
points AS (
    SELECT list_avg(known) AS x, unnest(ahead) AS y, unnest(range(5))::INT AS horizon
    FROM samples WHERE target_dates[5] < {CUTOFF}
),
lines AS (
    SELECT horizon, if(min(x) = max(x), 0, regr_slope(y, x)) AS slope, avg(y) - slope * avg(x) AS level
    FROM points GROUP BY horizon
)
SELECT horizon, unnest({QUANTILE_LEVELS}) AS quantile_level, count(*) AS samples, slope,
       level + unnest(quantile_cont(y - level - slope * x, {QUANTILE_LEVELS})) AS intercept
FROM points JOIN lines USING (horizon) GROUP BY horizon, slope, level"""
