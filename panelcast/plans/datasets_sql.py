"""DuckDB SQL reference implementations of the scaling and sampling jobs."""

from panelcast.plans.inputs_sql import (
    BARS,
    CUTOFF,
    SERIES_WINDOW,
    build_samples_cte,
    build_scaled_bars_cte,
)

NORMALIZE_TARGET = f"""
WITH {BARS}, {build_scaled_bars_cte()}
SELECT ticker, trade_date, target_center, target_scale, scaled_close, close_price AS restored_close FROM scaled"""

SLIDING_SAMPLES = f"""
WITH {BARS},
quoted AS (
    SELECT *, list(list_transform([open_price, high_price, low_price, volume], lambda x: if(isfinite(x), x, 0)))
        OVER ({SERIES_WINDOW} ROWS BETWEEN 30 PRECEDING AND 4 FOLLOWING) AS known_reals
    FROM bars
),
{build_samples_cte("quoted", "close_price")}
SELECT ticker, time_idx, trade_date, known AS encoder_target, ahead AS decoder_target, known_reals,
       list_transform(range(-30, 5), lambda step: step / 30) AS relative_time_idx
FROM samples"""

SPLIT_SAMPLES = f"""
WITH {BARS}, {build_samples_cte("bars", "close_price")}
SELECT ticker, time_idx, trade_date, target_dates[5] AS end_date,
       CASE WHEN end_date < {CUTOFF} THEN 'train' WHEN trade_date >= {CUTOFF} THEN 'validation' ELSE 'straddle' END
           AS split
FROM samples"""
