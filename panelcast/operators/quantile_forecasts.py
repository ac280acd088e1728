"""Raw quantile output of training runs: validation, repair, losses and calibration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.defaults import HORIZON, PREDICTION_COLUMNS, QUANTILE_LEVELS
from panelcast.functions.errors import absolute_error, pinball_loss
from panelcast.functions.numeric import is_finite, row_sum, round_significant_digits
from panelcast.operators.calendar import with_time_index
from panelcast.operators.ranking import with_running_totals
from panelcast.operators.skew import salted_join
from panelcast.sources.folders import materialize

_EPOCH_KEY = ("run_id", "epoch_no")
_ORIGIN_KEY = (*_EPOCH_KEY, "ticker", "time_idx")
_FORECAST_KEY = (*_ORIGIN_KEY, "horizon")


def _price(level: float) -> Column:
    return F.get("quantile_prices", QUANTILE_LEVELS.index(level)).cast("double")


def _quantile_columns() -> list[Column]:
    return [_price(level) for level in QUANTILE_LEVELS]


def _invalid_reason() -> Column:
    """Why a row cannot be used; null if it can."""
    # A sum of widened floats is finite exactly when each of them is.
    return (
        F.when(F.col("quantile_prices").isNull(), "no quantiles")
        .when(
            F.size("quantile_prices") != len(QUANTILE_LEVELS),
            "wrong number of quantiles",
        )
        .when(
            ~F.coalesce(is_finite(row_sum(_quantile_columns())), F.lit(False)),
            "a quantile is not finite",
        )
    )


def invalid_forecasts(raw: DataFrame) -> DataFrame:
    """The rows without seven finite quantiles, each once, with a `reason`."""
    return (
        raw.withColumn("reason", _invalid_reason())
        .filter("reason IS NOT NULL")
        .dropDuplicates(list(_FORECAST_KEY))
    )


def valid_forecasts(raw: DataFrame) -> DataFrame:
    """The rows with seven finite quantiles, widened to double, copies counted once."""
    # Taking the prices one by one keeps this a hash aggregate.
    prices = F.array(*[F.first(price) for price in _quantile_columns()])
    return (
        raw.filter(_invalid_reason().isNull())
        .groupBy(*_FORECAST_KEY)
        .agg(prices.alias("quantile_prices"))
    )


def fix_quantile_crossing(forecasts: DataFrame) -> DataFrame:
    """Sort each row's quantiles, counting the neighbours that were out of order as `crossings`."""
    prices = _quantile_columns()
    crossings = row_sum(
        [(later < earlier).cast("int") for earlier, later in zip(prices, prices[1:])]
    )
    in_order = F.sort_array("quantile_prices")
    return forecasts.select(
        *_FORECAST_KEY, in_order.alias("quantile_prices"), crossings.alias("crossings")
    )


def pivot_medians(forecasts: DataFrame) -> DataFrame:
    """One row per origin with each horizon's median as `pred_<h>`, null for an absent horizon."""
    medians = [
        F.max(F.when(F.col("horizon") == h, _price(0.5))).alias(name)
        for h, name in enumerate(PREDICTION_COLUMNS)
    ]
    return (
        forecasts.filter(F.col("horizon").between(0, HORIZON - 1))
        .groupBy(*_ORIGIN_KEY)
        .agg(*medians)
    )


def with_actuals(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Keep the rows whose target bar exists, adding its close as `actual` and its `target_date`."""
    targets = with_time_index(bars).selectExpr(
        "ticker",
        "time_idx AS target_idx",
        "trade_date AS target_date",
        "close_price AS actual",
    )
    aimed = materialize(
        forecasts.withColumn("target_idx", F.try_add("time_idx", "horizon"))
    )
    return salted_join(
        aimed, targets, ["ticker", "target_idx"], spread_by=_EPOCH_KEY
    ).drop("target_idx")


def _aggregate_by_quantile(
    matched: DataFrame, by: list[str], name: str, aggregates: list[Column]
) -> DataFrame:
    """Aggregate all levels side by side and only then give each its own row."""
    levels = F.posexplode("per_level").alias("level_idx", name)
    return (
        matched.groupBy(*by)
        .agg(F.count("*").alias("forecasts"), F.array(*aggregates).alias("per_level"))
        .select(*by, "forecasts", levels)
        .select(
            *by,
            F.lit(list(QUANTILE_LEVELS))[F.col("level_idx")].alias("quantile_level"),
            "forecasts",
            name
        )
    )


def _pinball_losses() -> list[Column]:
    return [
        pinball_loss(_price(level), F.col("actual"), level) for level in QUANTILE_LEVELS
    ]


def loss_by_quantile(matched: DataFrame) -> DataFrame:
    """The mean pinball loss per run, epoch, horizon and quantile level."""
    return _aggregate_by_quantile(
        matched,
        [*_EPOCH_KEY, "horizon"],
        "loss",
        [F.avg(loss) for loss in _pinball_losses()],
    )


def coverage_by_quantile(matched: DataFrame) -> DataFrame:
    """Per run, epoch and quantile level, the share of actuals at or below the prediction."""
    covered = [F.count_if(F.col("actual") <= price) for price in _quantile_columns()]
    counted = _aggregate_by_quantile(matched, list(_EPOCH_KEY), "covered", covered)
    return counted.withColumn("coverage", F.col("covered") / F.col("forecasts"))


def median_errors(matched: DataFrame) -> DataFrame:
    """The median's mean absolute error and mean relative error (a fraction) per run, epoch and ticker."""
    error = absolute_error(_price(0.5), F.col("actual"))
    return matched.groupBy(*_EPOCH_KEY, "ticker").agg(
        F.count("*").alias("forecasts"),
        F.avg(error).alias("mae"),
        F.avg(error / F.col("actual")).alias("mape"),
    )


def best_epochs(matched: DataFrame) -> DataFrame:
    """Each run's epoch with the lowest mean pinball loss, the earliest on ties, beside its last."""
    losses = matched.groupBy(*_EPOCH_KEY).agg(
        F.avg(row_sum(_pinball_losses()) / len(QUANTILE_LEVELS)).alias("loss")
    )
    comparable = round_significant_digits(F.col("loss"))
    return losses.groupBy("run_id").agg(
        F.count("*").alias("epochs"),
        F.min_by("epoch_no", F.struct(comparable, "epoch_no")).alias("best_epoch"),
        F.min("loss").alias("best_loss"),
        F.max("epoch_no").alias("last_epoch"),
        F.max_by("loss", "epoch_no").alias("last_loss"),
    )


def conformal_margins(matched: DataFrame) -> DataFrame:
    """Widen the 80% band by a margin from the earlier half of the target dates and test it on the rest.

    This is conformalized quantile regression (Romano, Patterson and Candès, 2019), with misses taken
    relative to the median. One ordered pass over the distinct misses gives both margin and coverage.
    """
    group = [*_EPOCH_KEY, "horizon"]
    actual = F.col("actual")
    miss = F.greatest(_price(0.1) - actual, actual - _price(0.9)) / _price(0.5)
    misses = materialize(
        matched.filter(_price(0.5) > 0).select(
            *group, "target_date", miss.alias("miss")
        )
    )
    # A set of dates is bounded by the calendar.
    dates = F.sort_array(F.collect_set("target_date"))
    halves = misses.groupBy(*group).agg(
        dates[(F.size(dates) / 2).cast("int")].alias("first_test_date")
    )
    is_test = F.col("target_date") >= F.col("first_test_date")
    distinct_misses = (
        salted_join(misses, halves, group, spread_by=["target_date", "miss"])
        .groupBy(*group, "miss")
        .agg(
            F.count_if(~is_test).alias("calibration_rows"),
            F.count_if(is_test).alias("test_rows"),
        )
    )
    weights = {"calibrated": F.col("calibration_rows"), "tested": F.col("test_rows")}
    is_wide_enough = 5 * F.col("calibrated") >= 4 * (F.col("calibrated_total") + 1)
    test_rows = F.sum("test_rows")
    return (
        with_running_totals(distinct_misses, group, ["miss"], weights)
        .groupBy(*group)
        .agg(
            F.sum("calibration_rows").alias("calibration_rows"),
            test_rows.alias("test_rows"),
            F.min(F.when(is_wide_enough, F.col("miss"))).alias("margin"),
            (
                F.sum(F.when(F.col("miss") <= 0, F.col("test_rows")).otherwise(0))
                / test_rows
            ).alias("raw_coverage"),
            (F.min(F.when(is_wide_enough, F.col("tested"))) / test_rows).alias(
                "adjusted_coverage"
            ),
        )
    )
