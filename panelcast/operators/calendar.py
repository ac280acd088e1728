"""Time indexing: `time_idx` within a ticker's own series, `date_idx` on a shared trading calendar.

A calendar has one row per day regardless of the number of tickers, so it is small enough to index
in a single partition and broadcast.
"""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.defaults import CONTEXT_LENGTH, HORIZON
from panelcast.functions.timestamps import date_literal
from panelcast.operators.skew import salted_join
from panelcast.sources.folders import materialize

# Approximate bar count of a long series, used to size joins that fan out to one row per bar.
LONG_SERIES_BARS = 4000


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def unbounded_ticker_window() -> WindowSpec:
    return ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def with_time_index(bars: DataFrame) -> DataFrame:
    """Add `time_idx`, which numbers each ticker's bars consecutively from 0, ignoring missing sessions."""
    return bars.withColumn(
        "time_idx", (F.row_number().over(ticker_window()) - 1).cast("bigint")
    )


def recent_bars(bars: DataFrame, start: date, lookback: int) -> DataFrame:
    """Keep each ticker's bars from `start` on and at least `lookback` earlier ones; `dropped_bars` counts the rest.

    All bars on or after `start` tie for rank 1, and Spark applies the rank limit before the shuffle.
    """
    newest_first = Window.partitionBy("ticker").orderBy(
        F.least("trade_date", date_literal(start)).desc()
    )
    recent = bars.withColumn("_age", F.dense_rank().over(newest_first)).filter(
        F.col("_age") <= lookback + 1
    )
    bar_counts = bars.groupBy("ticker").agg(F.count("*").alias("_bars"))
    dropped_count = F.col("_bars") - F.count("*").over(unbounded_ticker_window())
    return recent.join(bar_counts, "ticker").select(
        *bars.columns, dropped_count.alias("dropped_bars")
    )


def with_bar_return(bars: DataFrame) -> DataFrame:
    """Add `bar_return`, the simple return since the ticker's previous close; null on its first bar."""
    return bars.withColumn(
        "bar_return",
        F.col("close_price") / F.lag("close_price").over(ticker_window()) - 1,
    )


def index_sessions(sessions: DataFrame) -> DataFrame:
    """Add `date_idx` to a table with one row per date."""
    return sessions.withColumn(
        "date_idx",
        (F.row_number().over(Window.orderBy("trade_date")) - 1).cast("bigint"),
    )


def session_calendar(bars: DataFrame) -> DataFrame:
    """Return the distinct trade dates with their `date_idx` and the total number of `sessions`."""
    sessions = index_sessions(bars.select("trade_date").distinct())
    return materialize(
        sessions.withColumn("sessions", F.count("*").over(Window.partitionBy()))
    )


def with_date_index(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the columns of `session_calendar`."""
    return bars.join(F.broadcast(calendar), "trade_date")


def with_session_date(
    rows: DataFrame, calendar: DataFrame, position: str, name: str
) -> DataFrame:
    """Look up the calendar date for the index in column `position` and add it as column `name`."""
    dates = calendar.select(
        F.col("date_idx").alias(position), F.col("trade_date").alias(name)
    )
    return rows.join(F.broadcast(dates), position)


def calendar_activity(bars: DataFrame) -> DataFrame:
    """Return the indexed calendar with the number of tickers that trade, start and end on each date."""
    trade_date = F.col("trade_date")
    boundary_flags = bars.select(
        trade_date,
        (trade_date == F.min(trade_date).over(unbounded_ticker_window())).alias(
            "is_first"
        ),
        (trade_date == F.max(trade_date).over(unbounded_ticker_window())).alias(
            "is_last"
        ),
    )
    sessions = boundary_flags.groupBy(trade_date).agg(
        F.count("*").alias("tickers"),
        F.count_if("is_first").alias("first_bars"),
        F.count_if("is_last").alias("last_bars"),
    )
    return index_sessions(sessions).select(
        "trade_date", "date_idx", "tickers", "first_bars", "last_bars"
    )


def forward_filled_returns(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute daily returns from each ticker's first bar to the end of the calendar, forward-filling the close.

    Each bar is exploded over the sessions until the ticker's next bar, which avoids a ticker-by-date cross join.
    """
    spans = with_bar_return(with_date_index(bars, calendar)).select(
        "ticker",
        "close_price",
        "bar_return",
        F.col("date_idx").alias("bar_idx"),
        F.coalesce(F.lead("date_idx").over(ticker_window()), "sessions").alias(
            "next_idx"
        ),
    )
    daily_bars = spans.withColumn(
        "date_idx", F.explode(F.sequence("bar_idx", F.col("next_idx") - 1))
    )
    is_filled = F.col("date_idx") > F.col("bar_idx")
    return with_session_date(daily_bars, calendar, "date_idx", "trade_date").select(
        "ticker",
        "trade_date",
        "date_idx",
        "close_price",
        is_filled.alias("is_filled"),
        F.when(is_filled, 0.0).otherwise(F.col("bar_return")).alias("daily_return"),
    )


def missing_sessions(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per gap of missing sessions between two consecutive bars of a ticker."""
    gaps = (
        with_date_index(bars, calendar)
        .select(
            "ticker",
            (F.col("date_idx") + 1).alias("first_idx"),
            (F.lead("date_idx").over(ticker_window()) - 1).alias("last_idx"),
            F.col("close_price").alias("close_before"),
            F.lead("close_price").over(ticker_window()).alias("close_after"),
        )
        .filter("last_idx >= first_idx")
        .transform(with_session_date, calendar, "first_idx", "first_missing")
        .transform(with_session_date, calendar, "last_idx", "last_missing")
    )
    gap_length = (F.col("last_idx") - F.col("first_idx") + 1).alias("missing_sessions")
    return gaps.select(
        "ticker",
        "first_missing",
        "last_missing",
        gap_length,
        "close_before",
        "close_after",
    )


def time_index_dates(bars: DataFrame) -> DataFrame:
    """Count the tickers for each (`time_idx`, date) pair and the distinct dates for each `time_idx`."""
    pairs = (
        with_time_index(bars)
        .groupBy("time_idx", "trade_date")
        .agg(F.count("*").alias("tickers"))
    )
    return pairs.withColumn(
        "dates_for_index", F.count("*").over(Window.partitionBy("time_idx"))
    )


def with_trade_date(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Add each forecast's `trade_date` by joining to `bars` on ticker and `time_idx`; null if no bar matches."""
    dates = with_time_index(bars).select("ticker", "time_idx", "trade_date")
    return salted_join(
        forecasts, dates, ["ticker", "time_idx"], "left", spread_by=forecasts.columns
    )


def series_boundaries(bars: DataFrame, cutoff: date) -> DataFrame:
    """Return each ticker's first bar on or after `cutoff` and the number of forecast origins from that bar on."""
    is_test = F.col("trade_date") >= cutoff
    has_horizon = F.lead("trade_date", HORIZON - 1).over(ticker_window()).isNotNull()
    return (
        with_time_index(bars)
        .withColumn(
            "is_origin", is_test & (F.col("time_idx") >= CONTEXT_LENGTH) & has_horizon
        )
        .groupBy("ticker")
        .agg(
            F.min(F.when(is_test, F.col("time_idx"))).alias("boundary_idx"),
            F.min(F.when(is_test, F.col("trade_date"))).alias("boundary_date"),
            F.bool_or(F.col("trade_date") == cutoff).alias("has_cutoff_bar"),
            F.count_if("is_origin").alias("origins"),
        )
    )
