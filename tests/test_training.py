"""Tests for model training: accuracy on held-out samples, validity of reported metrics and crash recovery."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from panelcast.defaults import CONTEXT_LENGTH, CUTOFF
from panelcast.plans import end_to_end, evaluation
from panelcast.plans.inputs import load_bars
from tests.brute_force import (
    load_reference_bars,
    compute_features,
    naive_baseline_loss,
    mean_pinball_loss,
    build_samples,
)
from tests.comparison import assert_same_rows
from tests.stops import SimulatedCrash, get_file_mtimes, crash_on_call


def compute_forecast_loss(forecasts: pd.DataFrame) -> float:
    return mean_pinball_loss(
        forecasts.actual.to_numpy(), np.stack(forecasts.quantile_prices)
    )


def assert_beats_naive_baseline(history: pd.DataFrame, data_dir: str) -> None:
    origins, windows = build_samples(compute_features(data_dir))
    for split, split_windows in (
        ("train", windows),
        ("validation", windows[origins.trade_date >= CUTOFF]),
    ):
        split_history = history[history.split == split].sort_values("epoch_no")
        assert split_history.epoch_no.tolist() == list(range(len(split_history)))
        assert set(split_history.samples) == {len(split_windows)}
        assert split_history.loss.iloc[-1] <= 0.8 * naive_baseline_loss(split_windows)


def optimal_quantile_loss(
    features: np.ndarray, target: np.ndarray, quantile: float
) -> float:
    """Return the minimum pinball loss of a linear quantile regression, fitted by iteratively reweighted least squares."""
    residuals = np.ones_like(target)
    for _ in range(300):
        weights = 1 / (np.abs(residuals) + 1e-8)
        coefficients = np.linalg.solve(
            (features.T * weights) @ features,
            features.T @ (weights * target + 2 * quantile - 1),
        )
        residuals = target - features @ coefficients
    return np.maximum(quantile * residuals, (quantile - 1) * residuals).mean()


def test_forecast_and_rank_end_to_end(spark, data_dir, tmp_path):
    origins, windows = build_samples(compute_features(data_dir))
    origins["naive_mape"] = 100 * np.abs(
        windows[:, CONTEXT_LENGTH - 1] / windows[:, CONTEXT_LENGTH] - 1
    )
    holdout_by_ticker = origins[
        (origins.trade_date >= CUTOFF) & (origins.trade_date < origins.trade_date.max())
    ].groupby("ticker")
    ranking = (
        end_to_end.forecast_and_rank(spark, data_dir, tmp_path)
        .toPandas()
        .sort_values("trend_rank")
    )
    expected = holdout_by_ticker.close_price.agg(
        forecasts="size", actual_price="mean"
    ).reset_index()
    assert_same_rows(ranking[["ticker", "forecasts", "actual_price"]], expected)
    assert ranking.trend_rank.tolist() == list(range(1, len(ranking) + 1))
    assert ranking.predicted_trend.is_monotonic_decreasing
    assert (
        ranking.mae >= (ranking.predicted_price - ranking.actual_price).abs() - 1e-9
    ).all()
    assert ranking.mape.mean() <= 1.5 * holdout_by_ticker.naive_mape.mean().mean()
    for report_name, expected_rows in (
        ("summary", ranking),
        ("top_tickers", ranking.head(10)),
    ):
        (file,) = (tmp_path / "evaluation" / report_name).glob("*.csv")
        assert pd.read_csv(file).ticker.tolist() == expected_rows.ticker.tolist()


def test_restart_skips_completed_stages_and_reruns_failed_stage(
    spark, small_dir, tmp_path
):
    with crash_on_call(end_to_end, "write_report_csv", 2), pytest.raises(
        SimulatedCrash
    ):
        end_to_end.forecast_and_rank(spark, small_dir, tmp_path)
    stages = ("features", "model", "prediction", "evaluation")
    mtimes_before = {stage: get_file_mtimes(tmp_path / stage) for stage in stages}
    ranking = end_to_end.forecast_and_rank(spark, small_dir, tmp_path).toPandas()
    assert [
        stage
        for stage in stages
        if get_file_mtimes(tmp_path / stage) != mtimes_before[stage]
    ] == ["evaluation"]
    assert sorted(ranking.ticker) == sorted(set(load_reference_bars(small_dir).ticker))
    with pytest.raises(ValueError, match="use a new folder"):
        end_to_end.forecast_and_rank(
            spark, small_dir, tmp_path, cutoff=date(2023, 2, 1)
        )
