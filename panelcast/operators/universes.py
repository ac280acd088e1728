"""Ticker universes (watchlists) and static ticker attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.calendar import LONG_SERIES_BARS, with_time_index
from panelcast.operators.ranking import with_running_totals, with_row_number
from panelcast.operators.skew import salted_join
from panelcast.sources.folders import materialize

UNKNOWN_SECTOR = "unknown"


def get_watchlist_members(watchlists: DataFrame) -> DataFrame:
    """Return each watchlist's distinct non-null tickers with their minimum `slot`."""
    valid_entries = watchlists.filter("ticker IS NOT NULL")
    return valid_entries.groupBy("watchlist_id", "ticker").agg(
        F.min("slot").alias("slot")
    )


def join_member_bars(
    members: DataFrame, bars: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join watchlist members to their bars, salting tickers that appear in many watchlists to avoid skew."""
    return salted_join(
        members,
        bars,
        ["ticker"],
        how,
        spread_by=["watchlist_id"],
        fan_out=LONG_SERIES_BARS,
    )


def members_without_bars(members: DataFrame, bars: DataFrame) -> DataFrame:
    return salted_join(
        members,
        bars.select("ticker").distinct(),
        ["ticker"],
        "left_anti",
        spread_by=["watchlist_id"],
    )


def member_order(members: DataFrame, bars: DataFrame) -> DataFrame:
    """Return members that have bars, with a zero-based `position` by ticker and a per-watchlist `members` count."""
    matched_members = salted_join(
        members,
        bars.select("ticker").distinct(),
        ["ticker"],
        spread_by=["watchlist_id"],
    )
    return with_running_totals(
        matched_members, ["watchlist_id"], ["ticker"], {"place": F.lit(1)}
    ).select(
        "watchlist_id",
        (F.col("place") - 1).cast("int").alias("position"),
        "ticker",
        F.col("place_total").cast("int").alias("members"),
    )


def close_matrix(member_positions: DataFrame, bars: DataFrame) -> DataFrame:
    """Collect closes into one array per watchlist and date, in `member_order`, with nulls for missing bars."""
    cells = F.col("cells")
    sparse_rows = (
        join_member_bars(member_positions, bars)
        .groupBy("watchlist_id", "members", "trade_date")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "close_price"))).alias(
                "cells"
            )
        )
    )

    def null_array(size: Column) -> Column:
        return F.array_repeat(F.lit(None).cast("double"), size)

    def left_pad_with_nulls(cell: Column, index: Column) -> Column:
        gap_size = (
            cell["position"]
            - F.coalesce(F.get(cells, index - 1)["position"], F.lit(-1))
            - 1
        )
        padded = F.array_append(null_array(gap_size), cell["close_price"])
        return F.when(gap_size >= 0, padded).otherwise(
            F.raise_error("A ticker has two bars on one date")
        )

    trailing_nulls = F.col("members") - F.element_at(cells, -1)["position"] - 1
    closes = F.concat(
        F.flatten(F.transform(cells, left_pad_with_nulls)), null_array(trailing_nulls)
    )
    return sparse_rows.select(
        "watchlist_id",
        "trade_date",
        closes.alias("closes"),
        F.size(cells).alias("present"),
    )


def validate_run_cutoffs(
    runs: DataFrame, members: DataFrame, bars: DataFrame
) -> DataFrame:
    """Check that each run's cutoff is a trading session of its universe and count misaligned members.

    Among members with a bar on the cutoff date, `shared_idx` is the `time_idx` of the one in the lowest slot
    and `shifted` counts those with a different `time_idx`. Each distinct watchlist and cutoff is checked once.
    """
    cutoff_keys = ["watchlist_id", "cutoff_date"]
    members = materialize(members)
    cutoffs = runs.select(*cutoff_keys).dropna().distinct()
    member_cutoffs = salted_join(
        members, cutoffs, ["watchlist_id"], spread_by=["ticker"]
    )
    time_indices = with_time_index(bars).select(
        "ticker", F.col("trade_date").alias("cutoff_date"), "time_idx"
    )
    cutoff_stats = (
        salted_join(
            member_cutoffs,
            time_indices,
            ["ticker", "cutoff_date"],
            spread_by=["watchlist_id"],
        )
        .groupBy(*cutoff_keys, "time_idx")
        .agg(F.count("*").alias("tickers"), F.min("slot").alias("slot"))
        .groupBy(*cutoff_keys)
        .agg(
            F.sum("tickers").alias("on_cutoff"),
            F.min_by("time_idx", "slot").alias("shared_idx"),
            (F.sum("tickers") - F.min_by("tickers", "slot")).alias("shifted"),
        )
    )
    member_counts = members.groupBy("watchlist_id").agg(F.count("*").alias("members"))
    runs_with_counts = salted_join(
        runs, member_counts, ["watchlist_id"], "left", spread_by=["run_id"]
    )
    return (
        salted_join(
            runs_with_counts, cutoff_stats, cutoff_keys, "left", spread_by=["run_id"]
        )
        .na.fill(0, ["members", "on_cutoff", "shifted"])
        .select(
            "run_id",
            "members",
            "on_cutoff",
            (F.col("on_cutoff") > 0).alias("is_valid"),
            "shared_idx",
            "shifted",
        )
    )


def with_sector(df: DataFrame, securities: DataFrame) -> DataFrame:
    """Add each ticker's trimmed, lowercased `sector`. The join is unsalted, so `df` must have few rows per ticker."""
    sectors = securities.select(
        "ticker", F.nullif(F.lower(F.trim("sector")), F.lit("")).alias("sector")
    )
    return df.join(sectors, "ticker", "left").na.fill(UNKNOWN_SECTOR, ["sector"])


def build_category_codes(bars: DataFrame, securities: DataFrame) -> DataFrame:
    """Label-encode tickers and sectors as zero-based integers, each in code point order."""
    tickers = with_sector(bars.select("ticker").distinct(), securities)
    ticker_codes = with_row_number(tickers, [], ["ticker"], "series_code", first=0)
    sector_codes = with_row_number(
        ticker_codes.select("sector").distinct(), [], ["sector"], "sector_code", first=0
    )
    category_codes = salted_join(
        ticker_codes, sector_codes, ["sector"], spread_by=["ticker"]
    )
    return category_codes.select("ticker", "series_code", "sector", "sector_code")
