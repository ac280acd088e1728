"""Streaming jobs that ingest the live price feed and CSV downloads, and monitor the feed's health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.timestamps import utc_date
from panelcast.operators.bars import BAR_KEY, OHLCV_COLUMNS, is_valid_bar, newest_bars
from panelcast.operators.skew import ensure_min_parallelism
from panelcast.plans.ingestion import quarantine_updates, rejected_lines_table
from panelcast.sources.downloads import LINE_KEY, split_accepted_and_rejected
from panelcast.sources.folders import resolve_resumable_folder, join_path
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.tables import QUOTE_SCHEMA
from panelcast.streaming.runner import process_available_batches, read_table_stream

__all__ = ["stream_bar_upserts", "stream_bar_files", "stream_feed_monitor"]

_SECONDS_PER_HOUR = 3600


def feed_bars_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table holding the latest valid feed update per ticker and trade date."""
    schema = f"ticker string, trade_date date, update_id bigint, {QUOTE_SCHEMA}, issued_at timestamp"
    return KeyedTable(
        spark, join_path(folder, "feed_bars"), schema, BAR_KEY, newest_by=["update_id"]
    )


def stream_bar_upserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid update per ticker and trade date into `feed_bars`, regardless of arrival order.

    Invalid updates are quarantined in `rejected_updates`.
    """
    folder = resolve_resumable_folder(spark, output_dir, "feed bars", data_dir)
    bars_table = feed_bars_table(spark, folder)

    def process_batch(updates_df: DataFrame, _: int) -> None:
        bars_table.upsert(newest_bars(updates_df, "update_id"))
        quarantine_updates(updates_df, folder)

    process_available_batches(
        read_table_stream(spark, data_dir, "bar_updates", folder), folder, process_batch
    )
    return bars_table.read()


def stream_bar_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming CSV downloads into `file_bars`, keeping the line from the latest file per ticker and trade date.

    Malformed lines are written to `rejected_lines` without duplicates.
    """
    folder = resolve_resumable_folder(spark, output_dir, "file bars", data_dir)
    order_columns = ("landed_at", *LINE_KEY)
    schema = f"ticker string, trade_date date, file_id bigint, line_no int, {QUOTE_SCHEMA}, landed_at timestamp"
    bars_table = KeyedTable(
        spark, join_path(folder, "file_bars"), schema, BAR_KEY, newest_by=order_columns
    )

    def process_batch(files_df: DataFrame, _: int) -> None:
        accepted_df, rejected_df = split_accepted_and_rejected(
            ensure_min_parallelism(files_df, "file_id")
        )
        latest_line = F.max(F.struct(*order_columns, *OHLCV_COLUMNS)).alias("line")
        bars_table.upsert(
            accepted_df.groupBy(*BAR_KEY).agg(latest_line).select(*BAR_KEY, "line.*")
        )
        rejected_lines_table(spark, folder).upsert(rejected_df)

    process_available_batches(
        read_table_stream(spark, data_dir, "bar_files", folder), folder, process_batch
    )
    return bars_table.read().drop("landed_at")


def stream_feed_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain `feed_hours`: counts of updates, distinct tickers, invalid updates and corrections per UTC hour.

    Duplicates can arrive arbitrarily late, so no watermark could safely expire streaming state. Deduplicated
    updates are stored in the `seen_updates` table instead, and each batch re-aggregates the affected hours.
    """
    folder = resolve_resumable_folder(spark, output_dir, "feed monitor", data_dir)
    seen_schema = "hour_no bigint, update_id bigint, ticker string, is_unusable boolean, is_correction boolean"
    seen_table = KeyedTable(
        spark, join_path(folder, "seen_updates"), seen_schema, ["hour_no", "update_id"]
    )
    hourly_schema = "hour_start timestamp, updates bigint, tickers bigint, unusable bigint, corrections bigint"
    hourly_table = KeyedTable(
        spark, join_path(folder, "feed_hours"), hourly_schema, ["hour_start"]
    )

    def process_batch(updates_df: DataFrame, _: int) -> None:
        flagged_df = updates_df.select(
            F.floor(F.unix_seconds("issued_at") / _SECONDS_PER_HOUR).alias("hour_no"),
            "update_id",
            "ticker",
            (~is_valid_bar()).alias("is_unusable"),
            (F.col("trade_date") < utc_date(F.col("issued_at"))).alias("is_correction"),
        )
        # Collects only one value per hour. A filter on literals is pushed down to the scan, which skips other hours' files.
        affected_hours = [
            row.hour_no
            for row in seen_table.upsert(flagged_df.distinct())
            .select("hour_no")
            .distinct()
            .collect()
        ]
        hourly_table.upsert(
            seen_table.read()
            .filter(F.col("hour_no").isin(affected_hours))
            .groupBy(
                F.timestamp_seconds(F.col("hour_no") * _SECONDS_PER_HOUR).alias(
                    "hour_start"
                )
            )
            .agg(
                F.count("*").alias("updates"),
                F.count_distinct("ticker").alias("tickers"),
                F.count_if("is_unusable").alias("unusable"),
                F.count_if("is_correction").alias("corrections"),
            )
        )

    process_available_batches(
        read_table_stream(spark, data_dir, "bar_updates", folder), folder, process_batch
    )
    return hourly_table.read()
