"""Check that sketches, factors, clusters and peers stay within their error bounds relative to exact results."""

import numpy as np
import pandas as pd
import pytest

from panelcast.defaults import LOOKBACK, QUANTILE_LEVELS
from panelcast.operators.comovement import (
    cluster_vectors,
    find_nearest_peers,
    principal_factors,
    unit_vectors,
)
from panelcast.plans import evaluation, market
from panelcast.plans.evaluation_sql import PAIR_ERRORS
from tests.brute_force import load_reference_bars, compute_returns
from tests.comparison import run_sql


def assert_near_quantiles(
    values: pd.Series, estimates: list[float], levels: tuple[float, ...]
) -> None:
    assert estimates == sorted(estimates)
    for estimate, level in zip(estimates, levels, strict=True):
        ranks = 1 + np.flatnonzero(
            np.isclose(np.sort(values), estimate, rtol=1e-12, atol=0)
        )
        assert np.abs(ranks - level * len(values)).min() <= 0.01 * len(values) + 1


def load_last_year_returns(data_dir: str) -> pd.DataFrame:
    returns = (
        compute_returns(load_reference_bars(data_dir)).tail(LOOKBACK).dropna(axis=1)
    )
    return returns.loc[:, returns.nunique() > 1]


def to_returns_df(spark, returns: pd.DataFrame):
    rows = [(ticker, returns[ticker].tolist()) for ticker in returns]
    return spark.createDataFrame(rows, "ticker string, returns array<double>")


def make_sector_returns(
    num_tickers: int, num_sectors: int, copies: int = 0
) -> pd.DataFrame:
    rng = np.random.default_rng(4)
    sector_factors = rng.normal(size=(LOOKBACK, num_sectors))[
        :, np.arange(num_tickers) % num_sectors
    ]
    returns = pd.DataFrame(
        0.01 * (sector_factors + rng.normal(size=(LOOKBACK, num_tickers)))
    ).add_prefix("T")
    return returns.join(pd.DataFrame({f"COPY{i}": returns.T0 for i in range(copies)}))


def assert_peer_accuracy(actual: pd.DataFrame, returns: pd.DataFrame) -> None:
    exact_corr, within_tolerance = returns.corr(), []
    assert set(actual.ticker) == set(returns)
    for ticker, peers in actual.sort_values("peer_rank").groupby("ticker"):
        candidate_corr = exact_corr[ticker].drop(ticker)
        assert peers.peer_rank.tolist() == list(
            range(1, min(5, len(candidate_corr)) + 1)
        )
        assert peers.peer.is_unique and peers.correlation.is_monotonic_decreasing
        np.testing.assert_allclose(
            peers.correlation, candidate_corr[peers.peer], atol=1e-8
        )
        within_tolerance += list(
            peers.correlation.to_numpy() >= candidate_corr.nlargest(5).to_numpy() - 0.05
        )
    assert np.mean(within_tolerance) >= 0.95


def assert_clusters_converged(actual: pd.DataFrame, returns: pd.DataFrame) -> None:
    centred = returns - returns.mean()
    vectors = (
        (centred / np.linalg.norm(centred, axis=0)).T.loc[actual.ticker].to_numpy()
    )
    unique_vectors, vector_ids = np.unique(
        vectors.round(9), axis=0, return_inverse=True
    )
    assert sorted(actual.ticker) == sorted(returns)
    assert set(actual.cluster_id) == set(range(min(8, len(unique_vectors))))
    assert (actual.cluster_id.groupby(vector_ids).nunique() == 1).all()
    centroids = pd.DataFrame(vectors).groupby(actual.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        actual.distance, distances[np.arange(len(actual)), actual.cluster_id], atol=1e-8
    )
    assert np.mean(distances.argmin(axis=1) == actual.cluster_id) >= 0.98


def test_return_quantiles(spark, data_dir):
    bars = load_reference_bars(data_dir)
    returns = (
        (bars.close_price / bars.groupby("ticker").close_price.shift() - 1)
        .dropna()
        .groupby(bars.trade_date)
    )
    actual = (
        market.return_quantiles_approx(spark, data_dir)
        .toPandas()
        .sort_values("quantile_level")
    )
    for (day, values), (actual_day, rows) in zip(
        returns, actual.groupby("trade_date"), strict=True
    ):
        assert (day, {len(values)}) == (actual_day, set(rows.tickers))
        assert_near_quantiles(values, rows.return_value.tolist(), QUANTILE_LEVELS)


def test_error_quantiles(spark, data_dir):
    groups = run_sql(PAIR_ERRORS, data_dir).to_pandas().groupby(["ticker", "horizon"])
    actual = sorted(evaluation.error_quantiles_approx(spark, data_dir).collect())
    for (key, pairs), row in zip(groups, actual, strict=True):
        assert (*key, len(pairs)) == (row.ticker, row.horizon, row.pairs)
        assert_near_quantiles(
            pairs.error, [row.error_p50, row.error_p90, row.error_p98], (0.5, 0.9, 0.98)
        )
        assert (
            abs(row.runs - pairs.run_id.nunique()) <= 0.1 * pairs.run_id.nunique() + 1
        )


def test_factors(spark, data_dir):
    covariance = load_last_year_returns(data_dir).cov()
    actual = market.return_factors(spark, data_dir).toPandas()
    loadings = (
        actual.pivot(index="ticker", columns="component", values="loading")
        .loc[covariance.index]
        .to_numpy()
    )
    eigenvalues = np.linalg.eigvalsh(covariance)[::-1][:5]
    components = actual.groupby("component").first()
    np.testing.assert_allclose(components.eigenvalue, eigenvalues)
    np.testing.assert_allclose(
        components.explained_share, eigenvalues / np.trace(covariance)
    )
    np.testing.assert_allclose(
        covariance @ loadings, loadings * eigenvalues, atol=1e-12
    )
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(5), atol=1e-10)
    assert (loadings.sum(axis=0) >= 0).all()


def test_duplicate_series_add_no_factors(spark):
    actual = principal_factors(
        to_returns_df(spark, make_sector_returns(2, 2, copies=4))
    ).toPandas()
    assert actual.component.value_counts().to_dict() == {1: 6, 2: 6}


def test_clusters(spark, data_dir, tmp_path):
    actual = market.cluster_tickers(spark, data_dir, tmp_path).toPandas()
    assert_clusters_converged(actual, load_last_year_returns(data_dir))
    assert set(pd.read_parquet(tmp_path / "cluster_means").cluster_id) == set(
        actual.cluster_id
    )


@pytest.mark.parametrize(
    ("tickers", "copies"), [(1, 0), (3, 50), (8, 500), (9, 500), (400, 200)]
)
def test_clusters_with_many_duplicate_series(spark, tickers, copies):
    returns = make_sector_returns(tickers, 3, copies)
    assert_clusters_converged(
        cluster_vectors(unit_vectors(to_returns_df(spark, returns)))[0].toPandas(),
        returns,
    )


def test_clustering_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="did not converge in 1 passes"):
        cluster_vectors(
            unit_vectors(to_returns_df(spark, make_sector_returns(400, 400, 0))),
            max_passes=1,
        )


def test_peers(spark, data_dir):
    assert_peer_accuracy(
        market.correlated_peers_approx(spark, data_dir).toPandas(),
        load_last_year_returns(data_dir),
    )


def test_peers_and_clusters_on_large_dataset(spark, large_dir):
    assert_peer_accuracy(
        market.correlated_peers_approx(spark, large_dir).toPandas(),
        load_last_year_returns(large_dir),
    )
    assert_clusters_converged(
        market.cluster_tickers(spark, large_dir).toPandas(),
        load_last_year_returns(large_dir),
    )


@pytest.mark.parametrize(
    ("tickers", "sectors", "copies"),
    [(2, 1, 0), (1, 1, 6), (2400, 60, 1200), (1500, 1500, 0)],
    ids=["a pair", "only copies", "sectors and a third copies", "no structure"],
)
def test_peer_accuracy_across_correlation_structures(spark, tickers, sectors, copies):
    returns = make_sector_returns(tickers, sectors, copies)
    assert_peer_accuracy(
        find_nearest_peers(unit_vectors(to_returns_df(spark, returns))).toPandas(),
        returns,
    )
