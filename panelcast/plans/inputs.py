"""Loaders for the cleaned input tables that jobs read."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.bars import newest_bars, filter_history
from panelcast.operators.evaluation import parse_forecasts
from panelcast.operators.skew import (
    BAR_BYTES_PER_TASK,
    estimate_hot_keys,
    repartition_by_size,
    get_rows_per_task,
)
from panelcast.operators.universes import get_watchlist_members
from panelcast.session import limit_file_splits
from panelcast.sources.csv_files import read_forecast_csv
from panelcast.sources.tables import read_table, get_table_path

# A task that shuffles to hundreds of partitions buffers every row it scans, at several times the on-disk size.
_BAR_BYTES_PER_SCAN = 32 << 20


def load_bars(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Load the latest valid row for each ticker and trade date with start <= trade_date < end."""
    return newest_bars(
        filter_history(read_table(spark, data_dir, "price_bars"), start, end, tickers)
    )


def load_series(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Load the same rows as `load_bars` for per-ticker processing, in partitions that do not grow with the table.

    Deduplication reuses this partitioning, which saves a shuffle. Only hot tickers, whose raw rows do not fit in one
    task, are deduplicated before repartitioning, so scan tasks hold deduplication state for those few tickers only.
    For a large table, this also lowers the Spark session's file split size unless it is already configured.
    """
    raw_bars = filter_history(
        read_table(spark, data_dir, "price_bars"), start, end, tickers
    )
    repartitioned = repartition_by_size(raw_bars, BAR_BYTES_PER_TASK, "ticker")
    if repartitioned is raw_bars:
        return newest_bars(raw_bars)
    limit_file_splits(spark, _BAR_BYTES_PER_SCAN)
    if (
        hot_keys := estimate_hot_keys(raw_bars, ["ticker"], get_rows_per_task(spark))
    ) is not None:
        is_hot = F.isnull("ticker") | F.col("ticker").isin(
            [row.ticker for row in hot_keys.dropna().collect()]
        )
        partially_deduplicated = raw_bars.filter(~is_hot).unionByName(
            newest_bars(raw_bars.filter(is_hot))
        )
        repartitioned = repartition_by_size(
            partially_deduplicated, BAR_BYTES_PER_TASK, "ticker", source=raw_bars
        )
    return newest_bars(repartitioned)


def load_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_watchlist_members(read_table(spark, data_dir, "watchlists"))


def load_point_forecasts(
    spark: SparkSession, data_dir: str, forecast_csv: str | None = None
) -> DataFrame:
    """Load the parsed forecasts of all stored runs, or a prediction job's `forecast_csv` output as run 0."""
    if forecast_csv is None:
        return parse_forecasts(read_table(spark, data_dir, "point_forecasts"))
    return parse_forecasts(read_forecast_csv(spark, forecast_csv)).withColumn(
        "run_id", F.lit(0).cast("bigint")
    )


def get_bars_path(data_dir: str) -> str:
    return get_table_path(data_dir, "price_bars")


def resolve_checkpoint_path(data_dir: str, checkpoint: str | None) -> str:
    """Return `checkpoint` if given, otherwise the path of the `model_checkpoints` input table."""
    return checkpoint or get_table_path(data_dir, "model_checkpoints")
