"""Jobs that validate and score the raw quantile forecasts of earlier runs.

Rows are deduplicated and are valid only if they have exactly seven finite quantiles. A row's actual
value is the close of the ticker's bar at index `time_idx + horizon`.
"""

from pyspark.sql import DataFrame, SparkSession

from panelcast.defaults import PREDICTION_COLUMNS
from panelcast.operators.calendar import with_trade_date
from panelcast.operators.quantile_forecasts import (
    best_epochs,
    conformal_margins,
    invalid_forecasts,
    coverage_by_quantile,
    loss_by_quantile,
    median_errors,
    pivot_medians,
    fix_quantile_crossing,
    valid_forecasts,
    with_actuals,
)
from panelcast.plans.inputs import load_bars
from panelcast.sources.folders import materialize, resolve_output_folder
from panelcast.sources.tables import read_table, write_table

__all__ = [
    "repair_quantile_crossing",
    "median_forecast_table",
    "quantile_loss",
    "point_metrics",
    "select_best_checkpoint",
    "quantile_calibration",
    "conformal_intervals",
]


def _load_valid_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_forecasts(read_table(spark, data_dir, "quantile_forecasts"))


def _load_forecasts_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_actuals(
        _load_valid_forecasts(spark, data_dir), load_bars(spark, data_dir)
    )


def repair_quantile_crossing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sort crossed quantiles, writing valid rows to `repaired_forecasts` and invalid rows to `rejected_forecasts`."""
    folder = resolve_output_folder(spark, output_dir)
    raw_forecasts = read_table(spark, data_dir, "quantile_forecasts")
    write_table(invalid_forecasts(raw_forecasts), folder, "rejected_forecasts")
    return write_table(
        fix_quantile_crossing(valid_forecasts(raw_forecasts)),
        folder,
        "repaired_forecasts",
    )


def median_forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot quantile forecasts to one row of five median closes per origin, with the ticker's matching trade date."""
    medians = with_trade_date(
        materialize(pivot_medians(_load_valid_forecasts(spark, data_dir))),
        load_bars(spark, data_dir),
    )
    return medians.select(
        "run_id", "epoch_no", "ticker", "time_idx", "trade_date", *PREDICTION_COLUMNS
    )


def quantile_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pinball loss of each run and epoch by horizon and quantile level, in price units."""
    return loss_by_quantile(_load_forecasts_with_actuals(spark, data_dir))


def point_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE and MAPE of the median forecast per run, epoch and ticker."""
    return median_errors(_load_forecasts_with_actuals(spark, data_dir))


def select_best_checkpoint(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select each run's epoch with the lowest validation loss (not always the last) and write `best_epochs`."""
    return write_table(
        best_epochs(_load_forecasts_with_actuals(spark, data_dir)),
        resolve_output_folder(spark, output_dir),
        "best_epochs",
    )


def quantile_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of actual closes at or below each predicted quantile, which should match its level."""
    return coverage_by_quantile(_load_forecasts_with_actuals(spark, data_dir))


def conformal_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate a conformal margin for each run's 80% interval on earlier dates and test its coverage on later ones."""
    return conformal_margins(_load_forecasts_with_actuals(spark, data_dir))
