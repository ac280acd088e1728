"""Streaming jobs that update indicators, turbulence, forecasts and forecast errors as prices arrive.

A correction can apply to a years-old bar and changes every later result, so each batch recomputes the affected
results from stored bars instead of updating running per-ticker state. Stored state is partitioned by ticker
bucket (see `buckets`) and quarter, and a batch reads and writes only the affected partitions. Jobs that merge
the feed into the downloaded history fail if the downloads have changed since their first run.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.defaults import LOOKBACK
from panelcast.functions.errors import absolute_error, absolute_percentage_error
from panelcast.functions.timestamps import date_literal
from panelcast.models.lag_model import StoredModel
from panelcast.models.scoring import median_predictions
from panelcast.operators.bars import BAR_KEY, newest_bars
from panelcast.operators.calendar import ticker_window
from panelcast.operators.evaluation import parse_forecasts
from panelcast.operators.indicators import INDICATOR_SCHEMA, latest_indicators
from panelcast.operators.scaling import fit_target_scalers
from panelcast.operators.skew import salted_join
from panelcast.operators.turbulence import (
    session_activity,
    compute_turbulence_since,
    with_previous_bar,
)
from panelcast.plans.inputs import get_bars_path, resolve_checkpoint_path
from panelcast.sources.folders import materialize, resolve_resumable_folder, join_path
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.tables import PREDICTION_SCHEMA, read_table
from panelcast.streaming.runner import process_available_batches, read_table_stream
from panelcast.streaming.state import (
    LiveBars,
    resolve_bucket_count,
    filter_by_keys,
    write_if_absent,
    ticker_bucket,
    trade_quarter,
)

__all__ = [
    "stream_indicators",
    "stream_turbulence",
    "stream_next_forecast",
    "stream_forecast_errors",
]

_CLOSE_SCHEMA = "ticker string, trade_date date, close_price double"
_ERROR_SCHEMA = "run_id bigint, ticker string, forecasts bigint, last_day date, mae double, mape double, bucket int"


def stream_indicators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Maintain `latest_indicators`: the latest bar and indicators for each ticker updated by the feed."""
    folder = resolve_resumable_folder(
        spark, output_dir, "indicators", inputs=[get_bars_path(data_dir)]
    )
    live_bars = LiveBars(
        spark, data_dir, folder, ["high_price", "low_price", "close_price"], buckets
    )
    schema = f"ticker string, bars bigint, trade_date date, close_price double, {INDICATOR_SCHEMA}"
    indicators_table = live_bars.table("latest_indicators", schema, ["ticker"])
    live_bars.follow(
        lambda _, bars_df: indicators_table.upsert(
            live_bars.bucketed(latest_indicators(bars_df))
        )
    )
    return indicators_table.read().drop("bucket")


def stream_next_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Maintain `next_forecasts`: a stored model's median forecasts of the next five closes for each updated ticker.

    If the model has no scalers, they are fitted once on the downloaded bars and never refitted on feed updates.
    """
    checkpoint = resolve_checkpoint_path(data_dir, checkpoint)
    model = StoredModel.load(spark, checkpoint)
    folder = resolve_resumable_folder(
        spark, output_dir, "next forecast", inputs=[get_bars_path(data_dir), checkpoint]
    )
    live_bars = LiveBars(spark, data_dir, folder, ["close_price"], buckets)
    if model.scalers is None:
        model = replace(
            model,
            scalers=write_if_absent(
                fit_target_scalers(live_bars.history), folder, "target_scalers"
            ),
        )
    forecasts_table = live_bars.table(
        "next_forecasts",
        f"ticker string, last_date date, {PREDICTION_SCHEMA}",
        ["ticker"],
    )

    def update_forecasts(_: DataFrame, bars_df: DataFrame) -> None:
        forecasts_table.upsert(
            live_bars.bucketed(
                model.forecast_next(bars_df).select(
                    "ticker", "last_date", *median_predictions()
                )
            )
        )

    live_bars.follow(update_forecasts)
    return forecasts_table.read().drop("bucket")


def stream_turbulence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookback: int = LOOKBACK,
    buckets: int | None = None,
) -> DataFrame:
    """Maintain `session_turbulence` for the sessions after the downloaded history, as feed updates arrive.

    A ticker that has not reported yet is treated as unchanged. Each batch recomputes these sessions from its
    earliest updated date onward, which requires reading the preceding lookback window (a year by default).
    """
    folder = resolve_resumable_folder(
        spark, output_dir, "turbulence", lookback, inputs=[get_bars_path(data_dir)]
    )
    live_bars = LiveBars(spark, data_dir, folder, ["close_price"], buckets)
    max_date_df = read_table(spark, data_dir, "price_bars").agg(
        F.max("trade_date").alias("trade_date")
    )
    history_end = (
        write_if_absent(max_date_df, folder, "history_end").first()[0] or date.min
    )
    linked_schema = (
        f"{_CLOSE_SCHEMA}, previous_date date, previous_close double, quarter int"
    )
    linked_table = KeyedTable(
        spark,
        join_path(folder, "linked_bars"),
        linked_schema,
        BAR_KEY,
        partition_by="quarter",
    )

    def make_session_table(name: str, columns_ddl: str) -> KeyedTable:
        schema = f"trade_date date, tickers_reported bigint, {columns_ddl}"
        return KeyedTable(spark, join_path(folder, name), schema, ["trade_date"])

    activity_table = make_session_table("session_activity", "first_bars bigint")
    turbulence_table = make_session_table(
        "session_turbulence", "tickers_used bigint, turbulence double"
    )

    def upsert_bars_and_activity(bars_df: DataFrame) -> None:
        written_df = linked_table.upsert(bars_df.withColumn("quarter", trade_quarter()))
        activity_table.upsert(
            session_activity(linked_table.read(linked_table.partitions_of(written_df)))
        )

    def read_bars_for_dates(dates_df: DataFrame) -> DataFrame:
        return linked_table.read(
            linked_table.partitions_of(dates_df.withColumn("quarter", trade_quarter()))
        )

    def update_turbulence(changed_df: DataFrame, bars_df: DataFrame) -> None:
        # An update affects its own bar and the next bar's `previous_date` and `previous_close`.
        flagged_df = with_previous_bar(
            bars_df.join(
                changed_df.select(*BAR_KEY, "update_id"), list(BAR_KEY), "left"
            )
        )
        source_update_id = F.coalesce(
            "update_id", F.lag("update_id").over(ticker_window())
        )
        upsert_bars_and_activity(
            flagged_df.withColumn("update_id", source_update_id)
            .filter("update_id IS NOT NULL")
            .drop("update_id")
        )
        start_date = changed_df.agg(
            F.greatest(F.min("trade_date"), date_literal(history_end) + 1)
        ).first()[0]
        turbulence_table.upsert(
            compute_turbulence_since(
                start_date,
                materialize(activity_table.read()),
                read_bars_for_dates,
                lookback,
            )
        )

    if not activity_table.exists():
        upsert_bars_and_activity(with_previous_bar(live_bars.history.drop("bucket")))
    live_bars.follow(update_turbulence)
    return turbulence_table.read()


def _aggregate_errors(errors_df: DataFrame, *keys: str) -> DataFrame:
    weighted_means = [
        (F.sum(F.col("forecasts") * F.col(name)) / F.sum("forecasts")).alias(name)
        for name in ("mae", "mape")
    ]
    return errors_df.groupBy(*keys).agg(
        F.sum("forecasts").alias("forecasts"),
        F.max("last_day").alias("last_day"),
        *weighted_means,
    )


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Maintain `forecast_errors`: the first-horizon error per run and ticker, as forecasts and prices arrive.

    Either may arrive first, and a corrected close replaces the earlier error. Both are partitioned by `cell`, which combines
    ticker bucket and quarter. Each batch recomputes the affected ticker-quarters, then re-aggregates across all quarters.
    """
    folder = resolve_resumable_folder(spark, output_dir, "forecast errors", data_dir)
    buckets = resolve_bucket_count(spark, data_dir, folder, buckets)
    cell_col = (
        trade_quarter().cast("bigint") * buckets + ticker_bucket(buckets)
    ).alias("cell")

    def make_table(
        name: str, schema: str, keys: list[str], partition_by: str, *newest_by: str
    ) -> KeyedTable:
        return KeyedTable(
            spark, join_path(folder, name), schema, keys, newest_by, partition_by
        )

    closes_table = make_table(
        "closes",
        f"{_CLOSE_SCHEMA}, bar_id bigint, cell bigint",
        [*BAR_KEY],
        "cell",
        "bar_id",
    )
    # Duplicate forecasts all count, so the key includes `batch_id`: a replayed batch overwrites only its own rows.
    forecast_key = ["batch_id", "run_id", *BAR_KEY, "pred_0"]
    forecast_schema = "batch_id bigint, run_id bigint, ticker string, trade_date date, pred_0 double, forecasts bigint"
    forecasts_table = make_table(
        "first_predictions", f"{forecast_schema}, cell bigint", forecast_key, "cell"
    )
    quarterly_table = make_table(
        "quarter_errors",
        f"cell bigint, {_ERROR_SCHEMA}",
        ["run_id", "ticker", "cell"],
        "bucket",
    )
    errors_table = make_table(
        "forecast_errors", _ERROR_SCHEMA, ["run_id", "ticker"], "bucket"
    )
    error_columns = {
        "last_day": F.col("trade_date"),
        "mae": absolute_error(F.col("pred_0"), F.col("close_price")),
        "mape": absolute_percentage_error(F.col("pred_0"), F.col("close_price")),
        "bucket": ticker_bucket(buckets),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_closes_df = closes_table.upsert(
            newest_bars(batch_df).select(*BAR_KEY, "close_price", "bar_id", cell_col)
        )
        valid_forecasts_df = batch_df.filter(
            "trade_date IS NOT NULL AND pred_0 IS NOT NULL"
        )
        grouped_forecasts = valid_forecasts_df.withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        ).groupBy(*forecast_key, cell_col)
        new_forecasts_df = forecasts_table.upsert(
            grouped_forecasts.agg(F.count("*").alias("forecasts"))
        )
        changed_keys_df = new_closes_df.select("ticker", "cell").union(
            new_forecasts_df.select("ticker", "cell")
        )
        affected_cells = closes_table.partitions_of(changed_keys_df)
        actuals_df = filter_by_keys(
            closes_table.read(affected_cells), changed_keys_df, "ticker", "cell"
        ).drop("cell")
        matched_df = salted_join(
            forecasts_table.read(affected_cells),
            actuals_df,
            BAR_KEY,
            spread_by=["run_id", "pred_0"],
        )
        updated_df = quarterly_table.upsert(
            _aggregate_errors(
                matched_df.withColumns(error_columns),
                "run_id",
                "ticker",
                "cell",
                "bucket",
            )
        )
        all_quarters_df = filter_by_keys(
            quarterly_table.read(quarterly_table.partitions_of(updated_df)),
            updated_df,
            "run_id",
            "ticker",
        )
        errors_table.upsert(
            _aggregate_errors(all_quarters_df, "run_id", "ticker", "bucket")
        )

    prices_df = read_table_stream(spark, data_dir, "price_bars", folder)
    predictions_df = parse_forecasts(
        read_table_stream(spark, data_dir, "point_forecasts", folder)
    )
    stream_df = prices_df.select(
        *BAR_KEY, "bar_id", "high_price", "low_price", "close_price"
    ).unionByName(
        predictions_df.select("run_id", *BAR_KEY, "pred_0"), allowMissingColumns=True
    )
    process_available_batches(stream_df, folder, process_batch)
    return errors_table.read().drop("bucket")
