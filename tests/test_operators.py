"""Unit tests for operators and column expressions, using inputs small enough to verify by hand."""

from datetime import date, datetime, timedelta
from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.functions.errors import absolute_percentage_error, pinball_loss
from panelcast.functions.timestamps import (
    format_local_midnight,
    parse_offset_timestamp,
    to_naive_utc,
    utc_date,
)
from panelcast.operators import indicators
from panelcast.operators.calendar import (
    with_trade_date,
    time_index_dates,
    series_boundaries,
)
from panelcast.operators.columns import drop_columns, fill_missing
from panelcast.operators.evaluation import (
    join_actuals,
    select_required_actuals,
    score_same_day,
    score_forecasts,
    summarize_forecasts,
)
from panelcast.operators.scaling import (
    CovariateScaler,
    inverse_scale_price,
    with_scaled_close,
)
from panelcast.operators.universes import close_matrix
from panelcast.sources.tables import PREDICTION_SCHEMA

DAYS = [date(1990, 1, 1) + timedelta(days) for days in range(12_000)]
CLOSES_SCHEMA = "ticker string, trade_date date, close_price double"


def series(spark, closes, ticker="A", first=0):
    return spark.createDataFrame(
        [(ticker, day, float(close)) for day, close in zip(DAYS[first:], closes)],
        CLOSES_SCHEMA,
    )


def test_indicators_match_hand_computed_values(spark):
    quotes = [
        (11.0, 9.0, 10.0),
        (13.0, 10.0, 12.0),
        (12.0, 8.0, 11.0),
        (16.0, 12.0, 15.0),
        (15.0, 13.0, 14.0),
    ]
    columns = ["ticker", "trade_date", "high_price", "low_price", "close_price"]
    actual = (
        spark.createDataFrame(
            [("A", day, *quote) for day, quote in zip(DAYS, quotes)], columns
        )
        .transform(indicators.with_moving_averages, [3])
        .transform(indicators.with_bollinger_bands, 3)
        .transform(indicators.with_macd)
        .transform(indicators.with_rsi, 3)
        .transform(indicators.with_cci, 3)
        .transform(indicators.with_dx, 3)
        .orderBy("trade_date")
        .toPandas()
    )
    expected = {
        "close_3_sma": [10, 11, 11, 12.666667, 13.333333],
        "boll_ub": [nan, 13.828427, 13, 16.829999, 17.496665],
        "macd": [0, 0.044872, 0.026166, 0.161435, 0.191747],
        "rsi_3": [nan, 100, 57.142857, 88, 69.291339],
        "cci_3": [nan, 66.666667, -33.333333, 100, 43.478261],
        "dx_3": [nan, 100, 20, 57.142857, 57.142857],
    }
    np.testing.assert_allclose(
        actual[list(expected)], pd.DataFrame(expected), atol=1e-6
    )


def test_emas_match_pandas_across_many_blocks(spark):
    closes = pd.Series(
        50 * np.exp(np.random.default_rng(0).normal(0, 0.02, len(DAYS)).cumsum())
    )
    specs = {
        f"mean_{i}": indicators.EmaSpec(F.col("close_price"), alpha)
        for i, alpha in enumerate((0.99, 0.2, 1e-4))
    }
    actual = (
        indicators.with_emas(series(spark, closes), specs)
        .orderBy("trade_date")
        .toPandas()
    )
    for name, spec in specs.items():
        np.testing.assert_allclose(
            actual[name], closes.ewm(alpha=spec.alpha).mean(), rtol=1e-11
        )


def test_rsi_is_stable_over_long_constant_price_period(spark):
    actual = indicators.with_rsi(series(spark, [10, 13, 12] + [12] * 11_000)).orderBy(
        "trade_date"
    )
    np.testing.assert_allclose(actual.toPandas().rsi_30[2:], 100 * 2.9 / 3.9)


def test_constant_series_has_zero_macd_and_bollinger_width(spark):
    actual = indicators.with_bollinger_bands(
        indicators.with_macd(series(spark, [4321.09] * 3000))
    ).toPandas()
    assert (actual[["macd", "macds", "macdh"]] == 0).all(axis=None)
    assert (actual.boll_ub == actual.boll).sum() == 2999


def test_time_index_maps_to_trade_date_per_ticker(spark):
    bars = series(spark, [1] * 4).union(series(spark, [1] * 2, "B", first=2))
    forecasts = spark.createDataFrame(
        [("A", 1), ("B", 9)], "ticker string, time_idx bigint"
    )
    actual = with_trade_date(forecasts, bars).select("ticker", "trade_date")
    assert sorted(actual.collect()) == [("A", DAYS[1]), ("B", None)]
    assert time_index_dates(bars).count() == 6
    assert sorted(
        series_boundaries(bars, DAYS[2]).select("ticker", "boundary_idx").collect()
    ) == [("A", 2), ("B", 0)]


def test_target_scaling_round_trip(spark):
    scaled = (
        with_scaled_close(series(spark, [1, 2, 3])).orderBy("trade_date").toPandas()
    )
    np.testing.assert_allclose(
        scaled.scaled_close, [-1.028892, 0.060535, 0.968357], atol=1e-6
    )
    closes = [1e-9, 0.01, 800, 1e6]
    restored = with_scaled_close(series(spark, closes)).select(
        inverse_scale_price(F.col("scaled_close"))
    )
    np.testing.assert_allclose(
        sorted(row[0] for row in restored.collect()), closes, rtol=1e-9
    )


def test_constant_covariate_scales_to_zero(spark):
    df = series(spark, [0.1] * 77)
    assert CovariateScaler.fit(df, ["close_price"]).apply(df).select(
        "close_price"
    ).distinct().collect() == [(0,)]


def test_evaluation_matches_hand_computed_values(spark):
    bars = series(spark, [10, 20, 25]).union(series(spark, [50], "B"))
    rows = [
        ("A", 0, 10, 11, 12, 13, 14),
        ("A", 1, *[20] * 4, 22),
        ("A", 2, *[30] * 5),
        ("B", 0, 50, 49, 48, 47, 46),
    ]
    forecasts = spark.createDataFrame(
        [
            (1, ticker, day, DAYS[day], *map(float, predictions))
            for ticker, day, *predictions in rows
        ],
        f"run_id bigint, ticker string, time_idx bigint, trade_date date, {PREDICTION_SCHEMA}",
    )
    same_day, aligned = (
        summarize_forecasts(scored)
        .orderBy("ticker")
        .toPandas()
        .loc[:, "average_predicted_price":"actual_price"]
        for scored in (
            score_same_day(forecasts, bars),
            score_forecasts(join_actuals(forecasts, bars)),
        )
    )
    assert [
        select_required_actuals(forecasts, bars, include_last_day).count()
        for include_last_day in (False, True)
    ] == [3, 4]
    np.testing.assert_allclose(same_day, [[16.2, 3, 1.2, 11, 15], [48, -4, 2, 4, 50]])
    np.testing.assert_allclose(
        aligned,
        [[20.8, 2, 4.944444, 20.777778, 18.333333], [48, -4, 0, 0, 50]],
        atol=1e-6,
    )


def test_error_expressions(spark):
    losses = [
        pinball_loss(F.lit(prediction), F.lit(10.0), 0.9) for prediction in (8.0, 12.0)
    ]
    actual = (
        spark.range(1)
        .select(*losses, absolute_percentage_error(F.lit(1.0), F.lit(0.0)))
        .first()
    )
    assert list(actual) == [pytest.approx(1.8), pytest.approx(0.2), None]


@pytest.mark.parametrize(
    ("text", "utc"),
    [
        ("2023-01-03 00:00:00-05:00", datetime(2023, 1, 3, 5)),
        ("2023-03-12 02:30:00+00:00", datetime(2023, 3, 12, 2, 30)),
        ("1970-01-01 00:00:00+05:45", datetime(1969, 12, 31, 18, 15)),
        ("2023-01-03 00:00:00-05:00\n", None),
        ("2023-02-29 00:00:00-05:00", None),
        ("0000-01-03 00:00:00-05:00", None),
    ],
)
def test_parse_offset_timestamp(spark, text, utc):
    timestamp = parse_offset_timestamp(F.lit(text))
    assert spark.range(1).select(
        to_naive_utc(timestamp), utc_date(timestamp)
    ).first() == (utc, utc and utc.date())


def test_format_local_midnight_across_time_zones(spark):
    formatted_cols = [
        format_local_midnight(F.lit(date(2023, 7, 3)), zone)
        for zone in ("UTC", "Asia/Kolkata", "America/St_Johns")
    ]
    assert [text[10:] for text in spark.range(1).select(*formatted_cols).first()] == [
        " 00:00:00+00:00",
        " 00:00:00+05:30",
        " 00:00:00-02:30",
    ]


def test_drop_columns_and_fill_missing(spark):
    closes = [None, nan, inf, -inf, 1.5]
    panel = spark.createDataFrame(
        [(close, 2.0) for close in closes], "close_price double, `stock splits` double"
    )
    cleaned = fill_missing(drop_columns(panel, ["stock splits"]), ["close_price"])
    assert cleaned.collect() == [(0,), (0,), (0,), (-inf,), (1.5,)]
    with pytest.raises(ValueError, match="dividends"):
        drop_columns(panel, ["dividends"])


def test_close_matrix_rejects_duplicate_bars(spark):
    ticker_order = spark.createDataFrame(
        [(1, 0, "A", 1)],
        "watchlist_id bigint, position int, ticker string, members int",
    )
    with pytest.raises(Exception, match="two bars on one date"):
        close_matrix(
            ticker_order, series(spark, [1]).union(series(spark, [2]))
        ).collect()
