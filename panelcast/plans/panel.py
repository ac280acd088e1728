"""Panel structure jobs: trading calendar, series indexes, ticker universes and cutoff boundaries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelcast.defaults import CUTOFF, HISTORY_END, HISTORY_START
from panelcast.operators.bars import (
    BAR_KEY,
    OHLCV_COLUMNS,
    is_valid_bar,
    require_session,
)
from panelcast.operators.calendar import (
    calendar_activity,
    forward_filled_returns,
    time_index_dates,
    missing_sessions,
    series_boundaries,
    with_date_index,
    with_time_index,
)
from panelcast.operators.returns import get_closes_and_calendar
from panelcast.operators.universes import (
    build_category_codes,
    close_matrix,
    validate_run_cutoffs,
    join_member_bars,
    member_order,
    members_without_bars,
)
from panelcast.plans.inputs import load_bars, load_members
from panelcast.sources.folders import materialize, resolve_output_folder
from panelcast.sources.tables import read_table, write_table

__all__ = [
    "trading_calendar",
    "series_time_index",
    "index_date_pairs",
    "calendar_returns",
    "series_gaps",
    "cutoff_boundaries",
    "check_run_cutoffs",
    "scan_watchlist_history",
    "pivot_watchlist_closes",
    "encode_tickers",
]


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the trading days and count the tickers that have a bar, their first bar or their last bar on each."""
    return calendar_activity(load_bars(spark, data_dir))


def series_time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each bar within its own series (`time_idx`) and on the shared calendar (`date_idx`)."""
    closes, calendar = get_closes_and_calendar(load_bars(spark, data_dir))
    return with_date_index(with_time_index(closes), calendar).select(
        *BAR_KEY, "time_idx", "date_idx"
    )


def index_date_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trade dates for each `time_idx`; an index with several dates cannot identify a forecast's date."""
    return time_index_dates(load_bars(spark, data_dir))


def calendar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's daily returns on the shared calendar, forward-filling missing closes."""
    return forward_filled_returns(
        *get_closes_and_calendar(load_bars(spark, data_dir))
    ).drop("date_idx")


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps of missing trading days in each series, which row-based window frames silently skip."""
    return missing_sessions(*get_closes_and_calendar(load_bars(spark, data_dir)))


def cutoff_boundaries(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Find each ticker's first bar of the forecast period and count its forecast origins."""
    return series_boundaries(
        require_session(load_bars(spark, data_dir), cutoff), cutoff
    )


def check_run_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run's cutoff is a trading day, and count the tickers that a shared start index would misalign."""
    runs = read_table(spark, data_dir, "model_runs")
    return validate_run_cutoffs(
        runs, load_members(spark, data_dir), load_bars(spark, data_dir)
    )


def scan_watchlist_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
) -> DataFrame:
    """Extract the bars of every watchlist's members from `start` (inclusive) to `end` (exclusive).

    Members with no bars, often mistyped symbols, are written to `members_without_bars`.
    """
    members = materialize(load_members(spark, data_dir))
    bars = materialize(
        load_bars(spark, data_dir, start, end).select(*BAR_KEY, *OHLCV_COLUMNS)
    )
    write_table(
        members_without_bars(members, bars),
        resolve_output_folder(spark, output_dir),
        "members_without_bars",
    )
    return join_member_bars(members, bars).select(
        "watchlist_id", *BAR_KEY, "slot", *OHLCV_COLUMNS
    )


def pivot_watchlist_closes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot each watchlist's closes into the date-by-ticker `close_matrix`, with its column order in `member_order`."""
    folder = resolve_output_folder(spark, output_dir)
    closes = materialize(load_bars(spark, data_dir).select(*BAR_KEY, "close_price"))
    column_order = write_table(
        member_order(load_members(spark, data_dir), closes), folder, "member_order"
    )
    return write_table(close_matrix(column_order, closes), folder, "close_matrix")


def encode_tickers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode tickers and sectors as static categorical features and write them to `ticker_codes`."""
    valid_bars = read_table(spark, data_dir, "price_bars").filter(is_valid_bar())
    codes = build_category_codes(valid_bars, read_table(spark, data_dir, "securities"))
    return write_table(codes, resolve_output_folder(spark, output_dir), "ticker_codes")
