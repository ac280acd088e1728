"""Join point forecasts to actual closes, then score, summarize and rank them.

Forecasts can be heavily skewed by run, by ticker or by duplicate rows. They are therefore joined
to bars with salted joins and aggregated before any sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.defaults import HORIZON, PREDICTION_COLUMNS, TOP_TICKERS
from panelcast.functions.errors import (
    absolute_error,
    absolute_percentage_error,
    predicted_trend,
)
from panelcast.functions.numeric import finite_or_null, row_mean
from panelcast.functions.timestamps import parse_offset_timestamp, utc_date
from panelcast.operators.bars import BAR_KEY
from panelcast.operators.calendar import LONG_SERIES_BARS, ticker_window
from panelcast.operators.ranking import top_n_per_group, with_row_number
from panelcast.operators.skew import salted_join
from panelcast.sources.folders import materialize

_ACTUAL_COLUMNS = tuple(f"actual_{horizon}" for horizon in range(HORIZON))


def parse_forecasts(forecasts: DataFrame) -> DataFrame:
    """Parse `date_text` into a UTC `trade_date` (null if invalid) and set non-finite predictions to null."""
    trade_date = utc_date(parse_offset_timestamp(F.col("date_text")))
    predictions = {name: finite_or_null(F.col(name)) for name in PREDICTION_COLUMNS}
    return forecasts.withColumns({"trade_date": trade_date, **predictions}).drop(
        "date_text"
    )


def date_bounds(forecasts: DataFrame, group_by: Sequence[str]) -> DataFrame:
    return forecasts.groupBy(*group_by).agg(
        F.min("trade_date").alias("first_day"), F.max("trade_date").alias("last_day")
    )


def drop_last_day(forecasts: DataFrame) -> DataFrame:
    """Drop each run's last day, since a price download ending on that date excludes it."""
    with_bounds = salted_join(
        forecasts, date_bounds(forecasts, ["run_id"]), ["run_id"], spread_by=BAR_KEY
    )
    return with_bounds.filter("trade_date < last_day").select(*forecasts.columns)


def select_required_actuals(
    forecasts: DataFrame, bars: DataFrame, include_last_day: bool = False
) -> DataFrame:
    """Return the closes of each run's tickers over the run's date range, excluding the last day by default."""
    series_bounds = materialize(date_bounds(forecasts, ["run_id", "ticker"]))
    run_bounds = series_bounds.groupBy("run_id").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
    )
    required_ranges = salted_join(
        series_bounds.select("run_id", "ticker"),
        run_bounds,
        ["run_id"],
        spread_by=["ticker"],
    )
    return (
        salted_join(
            required_ranges,
            bars,
            ["ticker"],
            spread_by=["run_id"],
            fan_out=LONG_SERIES_BARS,
        )
        .filter(
            F.col("trade_date").between(
                F.col("first_day"), F.date_sub("last_day", 0 if include_last_day else 1)
            )
        )
        .select(
            "run_id", "ticker", "trade_date", "close_price", "first_day", "last_day"
        )
    )


def join_actuals(
    forecasts: DataFrame,
    bars: DataFrame,
    aligned: bool = True,
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Inner join forecasts to bars on ticker and date, adding `actual_<h>` for each horizon.

    If `aligned`, `actual_<h>` is the close h bars ahead (null past the end of the series), `target_<h>`
    is its date and `base` is the close before the forecast date. Otherwise every horizon uses the
    same-day close. `counted_on` is passed through to `salted_join`.
    """
    if aligned:
        columns = {
            name: F.lead("close_price", h).over(ticker_window())
            for h, name in enumerate(_ACTUAL_COLUMNS)
        }
        columns |= {
            f"target_{h}": F.lead("trade_date", h).over(ticker_window())
            for h in range(HORIZON)
        }
        columns["base"] = F.lag("close_price").over(ticker_window())
        actuals = bars.withColumns(columns).select(*BAR_KEY, *columns)
        return salted_join(
            forecasts, actuals, BAR_KEY, spread_by=["run_id"], counted_on=counted_on
        )
    closes = bars.select(*BAR_KEY, "close_price")
    matched = salted_join(
        forecasts, closes, BAR_KEY, spread_by=["run_id"], counted_on=counted_on
    )
    return matched.withColumns(
        dict.fromkeys(_ACTUAL_COLUMNS, F.col("close_price"))
    ).drop("close_price")


def score_forecasts(matched: DataFrame) -> DataFrame:
    """Compute each matched forecast's per-horizon errors, mean errors, mean prediction and predicted trend."""
    errors = {}
    for horizon, (prediction, actual) in enumerate(
        zip(map(F.col, PREDICTION_COLUMNS), map(F.col, _ACTUAL_COLUMNS))
    ):
        errors[f"mae_{horizon}"] = absolute_error(prediction, actual)
        errors[f"mape_{horizon}"] = absolute_percentage_error(prediction, actual)
    return matched.withColumns(errors).select(
        "run_id",
        "ticker",
        "time_idx",
        "trade_date",
        F.col("actual_0").alias("close_actual"),
        *errors,
        *[
            row_mean([F.col(f"{metric}_{h}") for h in range(HORIZON)]).alias(metric)
            for metric in ("mae", "mape")
        ],
        row_mean([F.col(name) for name in PREDICTION_COLUMNS]).alias(
            "average_predicted_price"
        ),
        predicted_trend().alias("predicted_trend"),
    )


def score_same_day(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Score all five predictions of each forecast against the same-day close, excluding each run's last day."""
    return score_forecasts(
        join_actuals(
            drop_last_day(forecasts), bars, aligned=False, counted_on=forecasts
        )
    )


def horizon_pairs(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null `prediction` with an `actual` on its `target_date`, adding percentage `error`."""
    stack_args = ", ".join(
        f"{h}, {PREDICTION_COLUMNS[h]}, {_ACTUAL_COLUMNS[h]}, target_{h}"
        for h in range(HORIZON)
    )
    stack_expr = (
        f"stack({HORIZON}, {stack_args}) AS (horizon, prediction, actual, target_date)"
    )
    return (
        join_actuals(forecasts, bars)
        .selectExpr("run_id", "ticker", "trade_date", "base", stack_expr)
        .filter("prediction IS NOT NULL AND actual IS NOT NULL")
        .withColumn(
            "error", absolute_percentage_error(F.col("prediction"), F.col("actual"))
        )
    )


def _accuracy_aggregates() -> list[Column]:
    return [
        F.avg("mae").alias("mae"),
        F.avg("mape").alias("mape"),
        F.avg("close_actual").alias("actual_price"),
        F.avg("average_predicted_price").alias("predicted_price"),
    ]


def summarize_forecasts(scored: DataFrame) -> DataFrame:
    """Aggregate scored forecasts into a count and mean metrics per run and ticker."""
    return scored.groupBy("run_id", "ticker").agg(
        F.count("*").alias("forecasts"),
        F.avg("average_predicted_price").alias("average_predicted_price"),
        F.avg("predicted_trend").alias("predicted_trend"),
        *_accuracy_aggregates(),
    )


def ticker_accuracy(scored: DataFrame) -> DataFrame:
    """Aggregate accuracy metrics per ticker across all runs."""
    counts = [F.count_distinct("run_id").alias("runs"), F.count("*").alias("forecasts")]
    return scored.groupBy("ticker").agg(*counts, *_accuracy_aggregates())


def trend_order() -> list[Column]:
    """Return sort keys for descending predicted trend, rounded so floating-point error cannot break ties."""
    return [F.round("predicted_trend", 9).desc_nulls_last(), F.col("ticker").asc()]


def rank_by_trend(summary: DataFrame) -> DataFrame:
    """Add a 1-based `trend_rank` within each run."""
    return with_row_number(summary, ["run_id"], trend_order(), "trend_rank")


def top_by_trend(summary: DataFrame, n: int = TOP_TICKERS) -> DataFrame:
    """Return each run's top `n` tickers by predicted trend, without ranking the rest."""
    top_tickers = top_n_per_group(summary, ["run_id"], trend_order(), n, "trend_rank")
    return top_tickers.select("run_id", "trend_rank", "ticker", "predicted_trend")
