"""Tests that run jobs on small synthetic inputs and check hand-computed results. Each example covers a tie and a null."""

from datetime import date, timedelta
from math import nan, sqrt

import pandas as pd
import pyarrow as pa
import pytest

from panelcast.catalog import JOBS
from panelcast.defaults import QUANTILE_LEVELS
from tests.comparison import assert_same_rows
from tests.made_up_tables import BASE_TIMESTAMP, make_clean_bars, write_tables

# D[0] and D[1] are the last two trading sessions of January.
D = list(pd.bdate_range("2022-01-28", periods=70).date)


@pytest.fixture
def gives(spark, tmp_path):
    def assert_job_output(
        job: str, expected: list[tuple], **tables: list[tuple]
    ) -> None:
        actual = JOBS[job](spark, write_tables(tmp_path, **tables)).toArrow()
        expected_rows = [
            dict(zip(actual.column_names, row, strict=True)) for row in expected
        ]
        assert_same_rows(actual, pa.Table.from_pylist(expected_rows, actual.schema))

    return assert_job_output


def bars(**closes: list[float | None]) -> list[tuple]:
    """Build price bar rows from each ticker's closes, starting at D[0]. None produces an invalid bar with a null close."""
    rows = make_clean_bars(
        {
            ticker: {day: close or 1.0 for day, close in zip(D, series)}
            for ticker, series in closes.items()
        }
    )
    return [(*row[:6], closes[row[1]][D.index(row[2])], *row[7:]) for row in rows]


def forecast(
    run_id: int, ticker: str, day: date | None, *predictions: float | None
) -> tuple:
    return (
        run_id,
        ticker,
        0,
        day and f"{day} 00:00:00-05:00",
        *predictions,
        *[None] * (5 - len(predictions)),
    )


def make_quantile_row(
    time_idx: int,
    prices: list | None,
    epoch_no: int = 0,
    horizon: int = 0,
    run_id: int = 1,
) -> tuple:
    return run_id, epoch_no, "A", time_idx, horizon, prices


def test_series_gaps(gives):
    # No ticker trades on D[3], so it does not count as a missing session.
    price_bars = bars(
        A=[5.0, None, None, None, 5.0, 6.0], B=[None, 1.0, 2.0, None, None, 3.0]
    )
    gives(
        "series_gaps",
        [("A", D[1], D[2], 2, 5.0, 5.0), ("B", D[4], D[4], 1, 2.0, 3.0)],
        price_bars=price_bars,
    )


def test_bar_revisions(gives):
    versions = [
        (D[0], 5.0),
        (D[0], 6.0),
        (D[0], None),
        (D[0], 5.0),
        (D[0], 5.0),
        (D[1], 7.0),
        (D[1], 7.0),
        (D[1], nan),
    ]
    rows = [
        (i, "A", day, 1.0, 9.0, 1.0, close, 1, 0.0, 0.0, BASE_TIMESTAMP + timedelta(i))
        for i, (day, close) in enumerate(versions)
    ]
    gives(
        "bar_revisions",
        [("A", D[0], 4, 2, 5.0, 5.0, BASE_TIMESTAMP + timedelta(3))],
        price_bars=rows,
    )


def test_check_run_cutoffs(gives):
    members = [
        (7, position, ticker)
        for position, ticker in enumerate([None, "gone", "B", "A", "C", "B"])
    ]
    runs = [
        (1, 7, D[2], BASE_TIMESTAMP, None),
        (2, 7, None, BASE_TIMESTAMP, None),
        (3, 8, D[2], BASE_TIMESTAMP, None),
        (4, 7, D[0], BASE_TIMESTAMP, None),
    ]
    price_bars = bars(A=[1.0] * 3, B=[None, 1.0, 1.0], C=[1.0] * 3)
    expected = [
        (1, 4, 3, True, 1, 2),
        (2, 4, 0, False, None, 0),
        (3, 0, 0, False, None, 0),
        (4, 4, 2, True, 0, 0),
    ]
    gives(
        "check_run_cutoffs",
        expected,
        price_bars=price_bars,
        watchlists=members,
        model_runs=runs,
    )


def test_indicator_crossings(gives):
    # While the price is flat, every spread is exactly 0, so all signals are off. 20 is above the Bollinger band
    # 10.5 ± 4.5, and 1 is below 10.05 ± 6.2. The two deviations from 10 sum to +1, so the short SMA stays
    # above the long SMA.
    price_bars = bars(A=[10.0] * 60 + [None, 20.0, 1.0], EARLY=[10.0] * 59 + [20.0])
    expected = [
        ("A", D[61], signal, True, 20.0) for signal in ("sma", "macd", "upper_band")
    ]
    expected += [
        ("A", D[62], signal, signal == "lower_band", 1.0)
        for signal in ("macd", "upper_band", "lower_band")
    ]
    gives("indicator_crossings", expected, price_bars=price_bars)


def test_indicator_rank_correlation(gives):
    # On D[1] the forward returns of A, B, C and E rank 1, 2, 4, 3. MACD follows the first price changes and ranks
    # 4, 3, 2, 1; RSI and CCI reflect only their direction and rank 3.5, 3.5, 1.5, 1.5; DX is 100 for every ticker.
    price_paths = {
        "A": (12.0, 6.0),
        "B": (11.0, 11.0),
        "C": (9.0, 27.0),
        "E": (8.0, 16.0),
    }
    price_bars = bars(
        **{
            ticker: [10.0, *[second] * 5, last]
            for ticker, (second, last) in price_paths.items()
        }
    )
    second_day_corrs = {
        "macd": -0.8,
        "rsi_30": -2 / sqrt(5),
        "cci_30": -2 / sqrt(5),
        "dx_30": None,
    }
    expected = [(D[0], name, 4, None) for name in second_day_corrs] + [
        (D[1], name, 4, corr) for name, corr in second_day_corrs.items()
    ]
    gives("indicator_rank_correlation", expected, price_bars=price_bars)


def test_consensus_forecast(gives):
    rows = [
        forecast(1, "A", D[0], 10.0, 1.0),
        forecast(1, "A", D[0], 20.0, None),
        forecast(2, "A", D[0], 15.0, 4.0),
    ]
    rows += [forecast(3, "A", D[0], 99.0, nan), forecast(4, "A", None, 1.0)]
    expected = [("A", D[0], 0, 3, 15.0, 15.0, 99.0), ("A", D[0], 1, 2, 2.5, 1.0, 4.0)]
    gives("consensus_forecast", expected, point_forecasts=rows)


def test_settings_leaderboard(gives):
    small_model = {
        "hidden_size": 50,
        "attention_heads": 2,
        "dropout": None,
        "learning_rate": 0.5,
    }
    runs = [
        (run_id, 0, None, BASE_TIMESTAMP, settings)
        for run_id, settings in enumerate(
            [small_model, None, {}, small_model, small_model], 1
        )
    ]
    # MAPE is 50 for run 1, 0 for run 4 and 25 for runs 2 and 3. Run 5 has no prediction; run 6 is not in model_runs.
    prices = [150.0, 125.0, 75.0, 100.0, None, 1.0]
    rows = [
        forecast(run_id, "A", D[0], price) for run_id, price in enumerate(prices, 1)
    ]
    expected = [
        (None, None, None, None, 2, 25.0, 2, 1),
        (50, 2, None, 0.5, 2, 25.0, 4, 2),
    ]
    gives(
        "settings_leaderboard",
        expected,
        price_bars=bars(A=[100.0]),
        point_forecasts=rows,
        model_runs=runs,
    )


def test_top_trend_backtest(gives):
    # L ranks first and the other eleven tie, so J and K fall outside the top ten. M is excluded because it has no
    # predicted trend, and N because it has no close four bars later.
    flat_closes = dict.fromkeys("ABCDEFGHIJM", [10.0] * 5)
    price_bars = bars(
        **flat_closes, K=[10.0] * 4 + [30.0], L=[10.0] * 4 + [20.0], N=[10.0] * 4
    )
    last_predictions = dict.fromkeys("ABCDEFGHIJKN", 11.0) | {"L": 12.0, "M": None}
    rows = [
        forecast(1, ticker, D[0], 10.0, None, None, None, price)
        for ticker, price in last_predictions.items()
    ]
    gives(
        "top_trend_backtest",
        [(D[0], 12, list("LABCDEFGHI"), 0.1, 0.25)],
        price_bars=price_bars,
        point_forecasts=rows,
    )


def test_sector_accuracy_rollup(gives):
    rows = [
        forecast(1, "A", D[1], 110.0, None, 90.0),
        forecast(2, "B", D[2], 140.0),
        forecast(1, "C", D[2], 80.0),
    ]
    expected = [
        ("food", "2022-01", 2, 10.0, 0.0),
        ("food", "2022-02", 1, 40.0, 40.0),
        ("food", "ALL", 3, 20.0, 40 / 3),
        ("unknown", "2022-02", 1, 20.0, -20.0),
        ("unknown", "ALL", 1, 20.0, -20.0),
        ("ALL", "ALL", 4, 20.0, 5.0),
    ]
    securities = [("A", None, " Food "), ("B", None, "FOOD"), ("C", None, None)]
    price_bars = bars(**dict.fromkeys("ABC", [100.0] * 4))
    gives(
        "sector_accuracy_rollup",
        expected,
        price_bars=price_bars,
        point_forecasts=rows,
        securities=securities,
    )


def test_skill_by_horizon(gives):
    # The baseline price is 100. The close at the first horizon is unchanged, so only a prediction of exactly 100 has
    # the correct direction.
    rows = [
        forecast(1, "A", D[1], 100.0, 150.0, 1.0),
        forecast(1, "A", D[1], 110.0, 90.0),
        forecast(1, "A", D[0], 5.0),
    ]
    expected = [(1, 0, 2, 5.0, 0.0, None, 0.5), (1, 1, 2, 40.0, 50.0, 0.2, 0.5)]
    gives(
        "skill_by_horizon",
        expected,
        price_bars=bars(A=[100.0, 100.0, 200.0]),
        point_forecasts=rows,
    )


def test_rolling_error_monitor(gives):
    # The first day has two forecast/actual pairs, each with a 21% error. It drops out of the rolling window on day 21.
    rows = [forecast(1, "A", D[0], 121.0, None)] * 2 + [
        forecast(2, "A", day, 100.0) for day in D[1:21]
    ]
    decreasing_error_rows = [("A", D[n], 1, 0.0, 42 / (n + 2)) for n in range(1, 20)]
    expected = [
        ("A", D[0], 2, 21.0, 21.0),
        *decreasing_error_rows,
        ("A", D[20], 1, 0.0, 0.0),
    ]
    gives(
        "rolling_error_monitor",
        expected,
        price_bars=bars(A=[100.0] * 21),
        point_forecasts=rows,
    )


QUANTILE_PRICES = [5.0, 8.0, 9.0, 10.0, 11.0, 12.0, 15.0]


def test_quantile_calibration(gives):
    rows = [make_quantile_row(0, QUANTILE_PRICES)] * 2 + [
        make_quantile_row(0, QUANTILE_PRICES, horizon=1),
        make_quantile_row(1, None),
        make_quantile_row(2, QUANTILE_PRICES),
    ]
    expected = [
        (1, 0, level, 2, count, count / 2)
        for level, count in zip(QUANTILE_LEVELS, [0, 0, 1, 1, 1, 1, 2])
    ]
    gives(
        "quantile_calibration",
        expected,
        price_bars=bars(A=[9.0, 13.0]),
        quantile_forecasts=rows,
    )


def test_point_metrics(gives):
    rows = [
        make_quantile_row(0, QUANTILE_PRICES),
        make_quantile_row(0, QUANTILE_PRICES),
        make_quantile_row(0, QUANTILE_PRICES, horizon=1),
        make_quantile_row(1, [None, *QUANTILE_PRICES[1:]]),
    ]
    gives(
        "point_metrics",
        [(1, 0, "A", 2, 6.0, 0.375)],
        price_bars=bars(A=[8.0, None, 20.0]),
        quantile_forecasts=rows,
    )


def test_select_best_checkpoint(gives):
    # The quantile levels average 0.5, so with the same price at every level the pinball loss is half the absolute error.
    prices = [16.0, 12.0, 12.0, 14.0, None]
    rows = [
        make_quantile_row(0, price and [price] * 7, epoch_no)
        for epoch_no, price in enumerate(prices)
    ]
    gives(
        "select_best_checkpoint",
        [(1, 4, 1, 1.0, 3, 2.0)],
        price_bars=bars(A=[10.0]),
        quantile_forecasts=rows,
    )


def test_conformal_intervals(gives):
    # The calibration nonconformity scores are -0.2, 0.1, 0.2 and 0.2, and the fourth smallest is the margin. The test
    # scores are 0, 0.2, 0.3, -0.1 and 0.2. The second run has only one calibration row, too few to compute a margin.
    price_bars = bars(A=[10.0, 13.0, 14.0, 6.0, 12.0, 14.0, 15.0, 9.0, 6.0])
    rows = [make_quantile_row(time_idx, QUANTILE_PRICES) for time_idx in range(9)] + [
        make_quantile_row(time_idx, QUANTILE_PRICES, run_id=2) for time_idx in range(2)
    ]
    expected = [(1, 0, 0, 4, 5, 0.2, 0.4, 0.8), (2, 0, 0, 1, 1, None, 0.0, None)]
    gives(
        "conformal_intervals", expected, price_bars=price_bars, quantile_forecasts=rows
    )
