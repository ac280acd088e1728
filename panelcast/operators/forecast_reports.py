"""Cross-run reports, most of them built on the prediction/actual pairs from `horizon_pairs`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.defaults import HORIZON, PREDICTION_COLUMNS, TOP_TICKERS
from panelcast.functions.errors import (
    absolute_percentage_error,
    percentage_error,
    predicted_trend,
)
from panelcast.functions.numeric import round_significant_digits
from panelcast.operators.bars import BAR_KEY
from panelcast.operators.calendar import ticker_window
from panelcast.operators.distributions import SKETCH_ACCURACY
from panelcast.operators.evaluation import trend_order
from panelcast.operators.ranking import (
    top_n_per_group,
    with_running_totals,
    with_row_number,
)
from panelcast.operators.universes import with_sector
from panelcast.sources.folders import materialize

_HYPERPARAMETER_COLUMNS = ("hidden_size", "attention_heads", "dropout", "learning_rate")
_ERROR_PERCENTILES = (50, 90, 98)


def horizon_skill(pairs: DataFrame) -> DataFrame:
    """Compute MAPE, skill against a naive last-close baseline and directional hit rate per run and horizon."""
    prediction = F.col("prediction")
    actual = F.col("actual")
    prev_close = F.col("base")
    scores = (
        pairs.filter(prev_close.isNotNull())
        .groupBy("run_id", "horizon")
        .agg(
            F.count("*").alias("pairs"),
            F.avg("error").alias("mape"),
            F.avg(absolute_percentage_error(prev_close, actual)).alias("naive_mape"),
            F.avg(
                (
                    F.signum(prediction - prev_close) == F.signum(actual - prev_close)
                ).cast("double")
            ).alias("hit_rate"),
        )
    )
    skill = 1 - F.try_divide("mape", "naive_mape")
    return scores.select(
        "run_id",
        "horizon",
        "pairs",
        "mape",
        "naive_mape",
        skill.alias("skill"),
        "hit_rate",
    )


def sector_rollup(pairs: DataFrame, securities: DataFrame) -> DataFrame:
    """Roll up MAPE and bias by sector and month. Subtotal and grand total rows are labeled 'ALL'."""
    month = F.date_format(F.col("trade_date").cast("timestamp_ntz"), "yyyy-MM")
    monthly_errors = pairs.groupBy(
        "ticker", F.trunc("trade_date", "month").alias("trade_date")
    ).agg(
        F.count("*").alias("pairs"),
        F.sum("error").alias("errors"),
        F.sum(percentage_error(F.col("prediction"), F.col("actual"))).alias(
            "signed_errors"
        ),
    )
    return (
        with_sector(monthly_errors.withColumn("forecast_month", month), securities)
        .rollup("sector", "forecast_month")
        .agg(
            F.sum("pairs").alias("pairs"),
            (F.sum("errors") / F.sum("pairs")).alias("mape"),
            (F.sum("signed_errors") / F.sum("pairs")).alias("bias"),
        )
        .na.fill("ALL", ["sector", "forecast_month"])
    )


def regime_errors(
    pairs: DataFrame, market: DataFrame, num_regimes: int = 5
) -> DataFrame:
    """Compute MAPE per horizon and market regime.

    Regimes are equal-frequency buckets of forecast dates, numbered from 1 by increasing turbulence.
    """
    daily_errors = pairs.groupBy("trade_date", "horizon").agg(
        F.count("*").alias("pairs"), F.sum("error").alias("errors")
    )
    # Unpartitioned windows are safe here: the input has only one row per date and horizon.
    turbulence_window = Window.orderBy("turbulence", "trade_date")
    return (
        daily_errors.join(market, "trade_date")
        .withColumn("place", F.dense_rank().over(turbulence_window) - 1)
        .withColumn("days", F.max("place").over(Window.partitionBy()) + 1)
        .groupBy(
            F.expr(f"int({num_regimes} * place div days) + 1").alias("regime"),
            "horizon",
        )
        .agg(
            F.sum("pairs").alias("pairs"),
            (F.sum("errors") / F.sum("pairs")).alias("mape"),
        )
    )


def trailing_errors(pairs: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute each ticker's MAPE per target date and its rolling MAPE over the last `window_size` target dates."""
    trailing_window = (
        Window.partitionBy("ticker")
        .orderBy("target_date")
        .rowsBetween(1 - window_size, 0)
    )
    daily_errors = pairs.groupBy("ticker", "target_date").agg(
        F.count("*").alias("pairs"), F.sum("error").alias("errors")
    )
    return daily_errors.select(
        "ticker",
        "target_date",
        "pairs",
        (F.col("errors") / F.col("pairs")).alias("mape"),
        (
            F.sum("errors").over(trailing_window) / F.sum("pairs").over(trailing_window)
        ).alias("trailing_mape"),
    )


def error_sketches(pairs: DataFrame) -> DataFrame:
    """Estimate error percentiles and distinct run counts per ticker and horizon using mergeable sketches."""
    levels = [percent / 100 for percent in _ERROR_PERCENTILES]
    estimates = pairs.groupBy("ticker", "horizon").agg(
        F.count("*").alias("pairs"),
        F.percentile_approx("error", levels, SKETCH_ACCURACY).alias("errors"),
        F.hll_sketch_estimate(F.hll_sketch_agg("run_id")).alias("runs"),
    )
    percentiles = [
        F.col("errors")[i].alias(f"error_p{percent}")
        for i, percent in enumerate(_ERROR_PERCENTILES)
    ]
    return estimates.select("ticker", "horizon", "pairs", *percentiles, "runs")


def rank_hyperparameters(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """Rank hyperparameter settings by the mean MAPE of their runs, weighting each run equally."""
    settings = (
        pairs.groupBy("run_id")
        .agg(F.avg("error").alias("error"))
        .join(runs.select("run_id", "hyperparams.*"), "run_id")
        .groupBy(*_HYPERPARAMETER_COLUMNS)
        .agg(
            F.count("*").alias("runs"),
            F.avg("error").alias("mean_mape"),
            F.min_by(
                "run_id", F.struct(round_significant_digits(F.col("error")), "run_id")
            ).alias("best_run_id"),
        )
    )
    return with_row_number(
        settings,
        [],
        [round_significant_digits(F.col("mean_mape")), "best_run_id"],
        "setting_rank",
    )


def trend_backtest(
    forecasts: DataFrame, bars: DataFrame, n: int = TOP_TICKERS
) -> DataFrame:
    """Compare the mean realized return of each day's top `n` tickers by predicted trend with all candidates."""
    trends = forecasts.groupBy(*BAR_KEY).agg(
        F.avg(predicted_trend()).alias("predicted_trend")
    )
    forward_return = (
        F.lead("close_price", HORIZON - 1).over(ticker_window()) / F.col("close_price")
        - 1
    )
    returns = bars.select(*BAR_KEY, forward_return.alias("realised"))
    candidates = materialize(
        trends.join(returns, list(BAR_KEY)).filter(
            "predicted_trend IS NOT NULL AND realised IS NOT NULL"
        )
    )
    benchmark = candidates.groupBy("trade_date").agg(
        F.count("*").alias("candidates"), F.avg("realised").alias("all_return")
    )
    ranked_tickers = F.sort_array(F.collect_list(F.struct("place", "ticker")))["ticker"]
    portfolio = (
        top_n_per_group(candidates, ["trade_date"], trend_order(), n, "place")
        .groupBy("trade_date")
        .agg(ranked_tickers.alias("picks"), F.avg("realised").alias("picked_return"))
    )
    daily_returns = benchmark.join(portfolio, "trade_date")
    return daily_returns.select(
        "trade_date", "candidates", "picks", "picked_return", "all_return"
    )


def run_consensus(forecasts: DataFrame) -> DataFrame:
    """Compute the exact median, minimum and maximum prediction across runs per ticker, date and horizon.

    The median is computed by rank because Spark's built-in median buffers each group's values in memory.
    """
    group_by = [*BAR_KEY, "horizon"]
    run_predictions = (
        forecasts.groupBy("run_id", *BAR_KEY)
        .agg(F.array(*[F.avg(name) for name in PREDICTION_COLUMNS]).alias("prices"))
        .select("run_id", *BAR_KEY, F.posexplode("prices").alias("horizon", "price"))
        .filter("trade_date IS NOT NULL AND price IS NOT NULL")
    )
    is_median_row = F.abs(2 * F.col("place") - F.col("place_total") - 1) <= 1
    return (
        with_running_totals(
            run_predictions, group_by, ["price", "run_id"], {"place": F.lit(1)}
        )
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("runs"),
            F.avg(F.when(is_median_row, F.col("price"))).alias("median_price"),
            F.min("price").alias("lowest_price"),
            F.max("price").alias("highest_price"),
        )
    )
