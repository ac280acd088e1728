"""Resumable end-to-end pipeline from raw bars to a ticker ranking."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.defaults import CUTOFF, HISTORY_END, HISTORY_START, TOP_TICKERS
from panelcast.models.forecaster import Forecaster, train_before
from panelcast.models.inputs import COVARIATES
from panelcast.operators.bars import BAR_KEY, require_session
from panelcast.operators.evaluation import (
    rank_by_trend,
    score_same_day,
    summarize_forecasts,
)
from panelcast.operators.indicators import compute_indicators
from panelcast.operators.series import Period
from panelcast.operators.skew import BAR_BYTES_PER_TASK, estimate_partition_count
from panelcast.operators.turbulence import compute_turbulence_index
from panelcast.plans.features import INDICATOR_TABLE_SCHEMA
from panelcast.plans.inputs import get_bars_path, load_point_forecasts, load_series
from panelcast.plans.prediction import write_median_forecasts
from panelcast.sources.bucketed_table import BucketedTable
from panelcast.sources.csv_files import read_csv, write_report_csv
from panelcast.sources.folders import (
    materialize,
    resolve_resumable_folder,
    run_stage,
    join_path,
)
from panelcast.sources.tables import write_table

__all__ = ["forecast_and_rank"]

_RANKING_SCHEMA = (
    "ticker string, forecasts bigint, average_predicted_price double, predicted_trend double, mae double, "
    "mape double, actual_price double, predicted_price double, trend_rank int"
)


def _get_indicators_table(spark: SparkSession, folder: str) -> BucketedTable:
    schema = f"{INDICATOR_TABLE_SCHEMA}, trade_year int"
    return BucketedTable(
        spark,
        join_path(folder, "features"),
        "indicators",
        schema,
        "ticker",
        "trade_year",
    )


def _write_features(bars: DataFrame, table: BucketedTable) -> None:
    """Write indicators to `table` and a `turbulence` Parquet table (one row per date) to the same folder."""
    num_buckets = max(
        estimate_partition_count(bars, BAR_BYTES_PER_TASK),
        bars.sparkSession.sparkContext.defaultParallelism,
    )
    indicators = compute_indicators(bars.repartition(num_buckets, "ticker"))
    table.write(indicators.withColumn("trade_year", F.year("trade_date")), num_buckets)
    with table.by_bucket() as bucketed_df:
        write_table(
            compute_turbulence_index(bucketed_df).select("trade_date", "turbulence"),
            table.folder,
            "turbulence",
        )


@contextmanager
def _open_feature_table(spark: SparkSession, folder: str) -> Iterator[DataFrame]:
    """Yield the features, bucketed by ticker to avoid a shuffle during training and prediction."""
    path = join_path(folder, "features", "turbulence")
    turbulence = spark.read.schema("trade_date date, turbulence double").parquet(path)
    with _get_indicators_table(spark, folder).by_bucket() as indicators:
        yield indicators.join(F.broadcast(turbulence), "trade_date")


def load_actual_closes(spark: SparkSession, folder: str, cutoff: date) -> DataFrame:
    """Load the stored closes on or after the cutoff for evaluation, pruning unused columns and year partitions."""
    cutoff_filter = (F.col("trade_year") >= cutoff.year) & (
        F.col("trade_date") >= cutoff
    )
    return (
        _get_indicators_table(spark, folder)
        .read()
        .filter(cutoff_filter)
        .select(*BAR_KEY, "close_price")
    )


def forecast_and_rank(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
    model_dir: str | None = None,
    tickers: Sequence[str] | None = None,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
) -> DataFrame:
    """Rank tickers by predicted trend by running the `features`, `model`, `prediction` and `evaluation` stages.

    Uses the bars of `tickers` from `start` up to `end`. Each stage reads the previous stage's output.
    A restart skips completed stages and reruns an incomplete one; it fails if the inputs have changed.
    The model is trained on bars before the cutoff, and each forecast uses only bars before its origin. Pass
    `model_dir` to use a pretrained model instead. The last stage writes the ranking and its top ten as one CSV each.
    """
    input_paths = (
        [get_bars_path(data_dir), model_dir] if model_dir else [get_bars_path(data_dir)]
    )
    folder = resolve_resumable_folder(
        spark,
        output_dir,
        "bucketed ranking",
        cutoff,
        tickers,
        start,
        end,
        inputs=input_paths,
    )

    def build_features(_: str) -> None:
        _write_features(
            load_series(spark, data_dir, start, end, tickers),
            _get_indicators_table(spark, folder),
        )

    def train(stage_dir: str) -> None:
        require_session(load_actual_closes(spark, folder, cutoff), cutoff)
        with _open_feature_table(spark, folder) as features:
            train_before(
                features.filter(F.col("trade_year") <= cutoff.year),
                cutoff,
                stage_dir,
                COVARIATES,
                bucketed=True,
            )

    def predict(stage_dir: str) -> None:
        with _open_feature_table(spark, folder) as features:
            write_median_forecasts(
                Forecaster.load(spark, model_path).forecast(
                    features, Period(origin_from=cutoff)
                ),
                stage_dir,
            )

    def evaluate(stage_dir: str) -> None:
        forecasts = materialize(
            load_point_forecasts(
                spark, data_dir, join_path(folder, "prediction", "forecasts")
            )
        )
        scored = score_same_day(forecasts, load_actual_closes(spark, folder, cutoff))
        ranking = rank_by_trend(summarize_forecasts(scored)).drop("run_id")
        write_report_csv(ranking, stage_dir, "summary", ["trend_rank"])
        write_report_csv(
            ranking.filter(F.col("trend_rank") <= TOP_TICKERS),
            stage_dir,
            "top_tickers",
            ["trend_rank"],
        )

    run_stage(spark, join_path(folder, "features"), build_features)
    model_path = model_dir or run_stage(spark, join_path(folder, "model"), train)
    run_stage(spark, join_path(folder, "prediction"), predict)
    run_stage(spark, join_path(folder, "evaluation"), evaluate)
    return read_csv(spark, join_path(folder, "evaluation", "summary"), _RANKING_SCHEMA)
