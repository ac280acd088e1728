"""Market-wide jobs: return moments, turbulence, common factors and ticker correlation."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.defaults import LOOKBACK
from panelcast.operators.calendar import with_bar_return
from panelcast.operators.comovement import (
    cluster_vectors,
    find_nearest_peers,
    principal_factors,
    unit_vectors,
)
from panelcast.operators.distributions import daily_quantile_sketches
from panelcast.operators.returns import (
    get_recent_returns,
    compute_rolling_covariances,
    compute_trailing_moments,
)
from panelcast.operators.turbulence import (
    compute_score_contributions,
    compute_turbulence_index,
    find_turbulent_episodes,
)
from panelcast.plans.inputs import load_bars, load_members
from panelcast.sources.folders import resolve_output_folder
from panelcast.sources.tables import write_table

__all__ = [
    "trailing_return_moments",
    "rolling_covariance",
    "market_turbulence",
    "watchlist_turbulence",
    "turbulence_contributions",
    "turbulence_episodes",
    "return_quantiles_approx",
    "return_factors",
    "cluster_tickers",
    "correlated_peers_approx",
]


def trailing_return_moments(
    spark: SparkSession, data_dir: str, lookback: int = LOOKBACK
) -> DataFrame:
    """Compute the trailing-year mean and variance of returns for each date and ticker with a full year of history."""
    return compute_trailing_moments(load_bars(spark, data_dir), lookback)


def rolling_covariance(
    spark: SparkSession, data_dir: str, lookback: int = LOOKBACK
) -> DataFrame:
    """Compute the trailing-year covariance matrix of returns for each watchlist and date."""
    return compute_rolling_covariances(
        load_bars(spark, data_dir), load_members(spark, data_dir), lookback
    )


def market_turbulence(
    spark: SparkSession, data_dir: str, lookback: int = LOOKBACK
) -> DataFrame:
    """Compute the daily turbulence index: how unusual the joint returns of all tickers are versus the trailing year."""
    return compute_turbulence_index(load_bars(spark, data_dir), lookback=lookback)


def watchlist_turbulence(
    spark: SparkSession, data_dir: str, lookback: int = LOOKBACK
) -> DataFrame:
    """Compute the turbulence index for each watchlist, using its own members and trading calendar."""
    return compute_turbulence_index(
        load_bars(spark, data_dir), load_members(spark, data_dir), lookback
    ).drop("score")


def turbulence_contributions(
    spark: SparkSession, data_dir: str, lookback: int = LOOKBACK
) -> DataFrame:
    """Attribute each day's market turbulence score to individual tickers to help explain spikes."""
    return compute_score_contributions(load_bars(spark, data_dir), lookback)


def turbulence_episodes(
    spark: SparkSession, data_dir: str, lookback: int = LOOKBACK
) -> DataFrame:
    """Find runs of consecutive trading days in each watchlist's top decile of turbulence."""
    return find_turbulent_episodes(
        watchlist_turbulence(spark, data_dir, lookback), "watchlist_id"
    )


def return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each day's cross-sectional return quantiles at the seven forecast quantile levels."""
    sketches = daily_quantile_sketches(
        with_bar_return(load_bars(spark, data_dir)), "bar_return"
    )
    return sketches.selectExpr(
        "trade_date", "quantile_level", "tickers", "quantile AS return_value"
    )


def return_factors(
    spark: SparkSession, data_dir: str, components: int = 5
) -> DataFrame:
    """Extract the top principal components of the last year's returns, with each ticker's loadings."""
    return principal_factors(get_recent_returns(load_bars(spark, data_dir)), components)


def cluster_tickers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, clusters: int = 8
) -> DataFrame:
    """Cluster tickers by the correlation of their last year's returns and write the centroids to `cluster_means`."""
    assignments, centroids = cluster_vectors(
        unit_vectors(get_recent_returns(load_bars(spark, data_dir))), clusters
    )
    write_table(centroids, resolve_output_folder(spark, output_dir), "cluster_means")
    return assignments


def correlated_peers_approx(
    spark: SparkSession, data_dir: str, peers: int = 5
) -> DataFrame:
    """Find each ticker's most correlated peers, such as share classes that make a covariance matrix singular."""
    return find_nearest_peers(
        unit_vectors(get_recent_returns(load_bars(spark, data_dir))), peers
    )
