"""Tests for the turbulence index and downstream jobs, checked against a pseudo-inverse of the full covariance matrix."""

import math

import numpy as np
import pandas as pd
import pytest

from panelcast.operators.returns import compute_rolling_covariances
from panelcast.operators.turbulence import (
    compute_score_contributions,
    compute_turbulence_index,
    find_turbulent_episodes,
)
from panelcast.plans import evaluation, market
from panelcast.plans.evaluation_sql import PAIR_ERRORS
from panelcast.plans.inputs import load_bars, load_members
from panelcast.plans.market_sql import ROLLING_COVARIANCE
from panelcast.streaming.live import stream_turbulence
from tests.brute_force import (
    load_reference_bars,
    expected_streamed_index,
    compute_turbulence,
)
from tests.comparison import assert_same_rows, run_sql
from tests.made_up_tables import (
    BASE_TIMESTAMP,
    SESSIONS,
    make_clean_bars,
    random_walk,
    write_tables,
)

EXAMPLE_CLOSES = dict(
    zip(SESSIONS, (100.0, 110.0, 99.0, 118.8, 118.8, 130.68, 117.612, 152.8956))
)


def make_panel(closes: dict) -> pd.DataFrame:
    rows = [
        (ticker, day, close)
        for ticker, series in closes.items()
        for day, close in series.items()
    ]
    return pd.DataFrame(rows, columns=["ticker", "trade_date", "close_price"])


def expected_watchlist_indexes(data_dir: str) -> pd.DataFrame:
    bars, indexes = load_reference_bars(data_dir), {}
    for watchlist_id, members in pd.read_parquet(
        f"{data_dir}/watchlists.parquet"
    ).groupby("watchlist_id"):
        if (is_member := bars.ticker.isin(members.ticker)).any():
            indexes[watchlist_id] = compute_turbulence(bars[is_member])[0].drop(
                columns="score"
            )
    return (
        pd.concat(indexes, names=["watchlist_id"]).reset_index(0).reset_index(drop=True)
    )


@pytest.mark.parametrize(
    "other",
    [
        {},
        {day: 2 * close for day, close in EXAMPLE_CLOSES.items()},
        {day: 2 * close for day, close in EXAMPLE_CLOSES.items() if day != SESSIONS[4]},
        dict(zip(SESSIONS[4:], (5.0, 9.0, 2.0, 7.0))),
    ],
    ids=[
        "alone",
        "with a double",
        "with a double that misses a session",
        "with a late starter",
    ],
)
def test_index_matches_hand_computed_values(spark, other):
    bars_df = spark.createDataFrame(make_panel({"A": EXAMPLE_CLOSES, "B": other}))
    index = (
        compute_turbulence_index(bars_df, lookback=3).orderBy("trade_date").toPandas()
    )
    assert index.score.tolist() == pytest.approx([0, 0, 0, 2, 4 / 21, 4 / 21, 4, 9])
    assert index.turbulence.tolist() == pytest.approx([0, 0, 0, 0, 0, 0, 4, 9])


def test_market_index_and_contributions(spark, data_dir):
    expected_index, expected_contributions = compute_turbulence(
        load_reference_bars(data_dir)
    )
    assert_same_rows(market.market_turbulence(spark, data_dir), expected_index)
    assert_same_rows(
        market.turbulence_contributions(spark, data_dir), expected_contributions
    )


@pytest.mark.parametrize(
    "merged", [False, True], ids=["in one step", "merged level by level"]
)
def test_ticker_count_far_exceeds_lookback(spark, request, merged):
    if merged:
        request.getfixturevalue("tiny_tasks")
    rng = np.random.default_rng(1)
    closes = {
        f"T{i}": random_walk(rng, SESSIONS[max(0, rng.integers(-90, 90)) : 100])
        for i in range(400)
    }
    closes |= {f"COPY{i}": closes["T0"] for i in range(200)}
    expected_index, expected_contributions = compute_turbulence(
        make_panel(closes), lookback=12
    )
    bars_df = spark.createDataFrame(make_panel(closes))
    assert_same_rows(compute_turbulence_index(bars_df, lookback=12), expected_index)
    assert_same_rows(
        compute_score_contributions(bars_df, lookback=12), expected_contributions
    )


def test_watchlist_indexes_and_episodes(spark, data_dir):
    expected_indexes = expected_watchlist_indexes(data_dir)
    expected_episodes = []
    for watchlist_id, index in expected_indexes.groupby("watchlist_id"):
        if positive_values := sorted(index.turbulence[index.turbulence > 0]):
            is_turbulent = (
                index.turbulence
                > positive_values[math.ceil(9 * len(positive_values) / 10) - 1]
            )
            for _, episode in index[is_turbulent].groupby((~is_turbulent).cumsum()):
                dates = episode.trade_date
                peak_idx = episode.turbulence.idxmax()
                expected_episodes.append(
                    (
                        watchlist_id,
                        dates.min(),
                        dates.max(),
                        len(episode),
                        episode.turbulence[peak_idx],
                        dates[peak_idx],
                    )
                )
    assert_same_rows(market.watchlist_turbulence(spark, data_dir), expected_indexes)
    episodes_df = market.turbulence_episodes(spark, data_dir)
    assert_same_rows(
        episodes_df, pd.DataFrame(expected_episodes, columns=episodes_df.columns)
    )


def test_episode_threshold_is_exclusive_and_peak_ties_use_earliest_date(spark):
    values = [0.0] * 5 + [1.0] * 26 + [5.0, 9.0, 9.0, 5.0]
    rows = [(1, day, value) for day, value in zip(SESSIONS, values)]
    index_df = spark.createDataFrame(
        rows, "list int, trade_date date, turbulence double"
    )
    assert find_turbulent_episodes(index_df, "list").collect() == [
        (1, SESSIONS[32], SESSIONS[33], 2, 9.0, SESSIONS[32])
    ]


def test_covariance_is_independent_of_tile_size(spark, made_up_dir):
    tiled_df = compute_rolling_covariances(
        load_bars(spark, made_up_dir), load_members(spark, made_up_dir), tile_tickers=3
    )
    assert_same_rows(tiled_df, run_sql(ROLLING_COVARIANCE, made_up_dir), atol=1e-14)


def test_error_by_turbulence_regime(spark, data_dir):
    pair_errors = run_sql(PAIR_ERRORS, data_dir).to_pandas()
    index = compute_turbulence(load_reference_bars(data_dir))[0]
    ranked_days = index[index.trade_date.isin(pair_errors.trade_date)].sort_values(
        ["turbulence", "trade_date"]
    )
    errors_with_regime = pair_errors.merge(
        ranked_days.assign(
            regime=5 * np.arange(len(ranked_days)) // len(ranked_days) + 1
        )
    )
    expected = (
        errors_with_regime.groupby(["regime", "horizon"])
        .error.agg(pairs="size", mape="mean")
        .reset_index()
    )
    assert_same_rows(evaluation.error_by_turbulence_regime(spark, data_dir), expected)


def test_stream_matches_batch_index_of_merged_bars(spark, data_dir):
    assert_same_rows(
        stream_turbulence(spark, data_dir), expected_streamed_index(data_dir, 252)
    )


@pytest.mark.parametrize(
    "stored_closes", [[9.0, 7.0, 8.0] * 4 + [8.0] * 20, [8.0] * 32, [9.0, 7.0, 8.0]]
)
def test_stream_when_warm_up_cannot_be_inferred_from_trailing_window(
    spark, tmp_path, stored_closes
):
    feed_closes = random_walk(np.random.default_rng(2), SESSIONS[40:50], 8.0)
    updates = [
        (i, "A", day, close, close, close, close, 1, BASE_TIMESTAMP)
        for i, (day, close) in enumerate(feed_closes.items())
    ]
    stored_bars = make_clean_bars({"A": dict(zip(SESSIONS, stored_closes))})
    data_dir = write_tables(tmp_path, price_bars=stored_bars, bar_updates=updates[::-1])
    assert_same_rows(
        stream_turbulence(spark, data_dir, lookback=5),
        expected_streamed_index(data_dir, 5),
    )
