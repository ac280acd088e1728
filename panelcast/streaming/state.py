"""Streaming state tables, partitioned by ticker and time so that each batch reads only the affected partitions."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.bars import BAR_KEY, newest_bars, upsert_bars
from panelcast.plans.inputs import get_bars_path, load_bars
from panelcast.sources.folders import run_stage, get_size_bytes, join_path
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.tables import SCHEMAS, create_small_dataframe, write_table
from panelcast.streaming.runner import process_available_batches, read_table_stream

_BYTES_PER_BUCKET = 256 << 20


def write_if_absent(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` on the stream's first run only and return the stored table, so that every run uses the same snapshot."""
    spark = df.sparkSession
    path = run_stage(
        spark,
        join_path(folder, name),
        lambda _: write_table(df, folder, name, partition_by),
    )
    return spark.read.schema(df.schema).parquet(path)


def resolve_bucket_count(
    spark: SparkSession, data_dir: str, folder: str, buckets: int | None
) -> int:
    """Return the ticker bucket count, fixed on the first run: `buckets`, or a default based on the size of the downloads."""
    num_buckets = buckets or max(
        1, math.ceil(get_size_bytes(spark, get_bars_path(data_dir)) / _BYTES_PER_BUCKET)
    )
    return (
        write_if_absent(
            create_small_dataframe(spark, {"buckets": [num_buckets]}, "buckets int"),
            folder,
            "buckets",
        )
        .first()
        .buckets
    )


def ticker_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("ticker"), F.lit(buckets)).cast("int")


def trade_quarter() -> Column:
    return F.year("trade_date") * 4 + F.quarter("trade_date") - 1


def filter_by_keys(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    return df.join(keys_df.select(*keys).distinct(), list(keys), "left_semi")


class LiveBars:
    """Selected `columns` of the downloaded `history` merged with feed updates, both partitioned by ticker bucket."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        folder: str,
        columns: Sequence[str],
        buckets: int | None,
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._folder = folder
        self._bucket = ticker_bucket(
            resolve_bucket_count(spark, data_dir, folder, buckets)
        )
        bars_df = self.bucketed(load_bars(spark, data_dir).select(*BAR_KEY, *columns))
        self.history = write_if_absent(
            bars_df.hint("rebalance", "bucket"), folder, "history", ["bucket"]
        )

    def bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", self._bucket)

    def table(
        self, name: str, schema: str, keys: Sequence[str], newest_by: Sequence[str] = ()
    ) -> KeyedTable:
        """Return a `KeyedTable` partitioned by the `bucket` column that `bucketed` adds."""
        path = join_path(self._folder, name)
        return KeyedTable(
            self._spark, path, f"{schema}, bucket int", keys, newest_by, "bucket"
        )

    def follow(self, on_change: Callable[[DataFrame, DataFrame], object]) -> None:
        """Process the feed, calling `on_change` with each batch's updates and all current bars of the affected tickers."""
        feed_table = self.table(
            "feed_bars", SCHEMAS["bar_updates"], BAR_KEY, ["update_id"]
        )

        def process_batch(updates_df: DataFrame, _: int) -> None:
            changed_df = feed_table.upsert(
                self.bucketed(newest_bars(updates_df, "update_id"))
            )
            if affected_buckets := feed_table.partitions_of(changed_df):
                bars_df = upsert_bars(
                    self.history.filter(F.col("bucket").isin(affected_buckets)),
                    feed_table.read(affected_buckets),
                )
                on_change(
                    changed_df,
                    filter_by_keys(bars_df.drop("bucket"), changed_df, "ticker"),
                )

        process_available_batches(
            read_table_stream(self._spark, self._data_dir, "bar_updates", self._folder),
            self._folder,
            process_batch,
        )
