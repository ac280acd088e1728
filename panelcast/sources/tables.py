"""Input table schemas and helpers for reading and writing Parquet tables."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.sources.folders import (
    prepare_output_path,
    resolve_output_folder,
    join_path,
)

QUOTE_SCHEMA = "open_price double, high_price double, low_price double, close_price double, volume bigint"
PREDICTION_SCHEMA = (
    "pred_0 double, pred_1 double, pred_2 double, pred_3 double, pred_4 double"
)

SCHEMAS = {
    "price_bars": (
        f"bar_id bigint, ticker string, trade_date date, {QUOTE_SCHEMA}, "
        "dividends double, stock_splits double, fetched_at timestamp"
    ),
    "bar_updates": f"update_id bigint, ticker string, trade_date date, {QUOTE_SCHEMA}, issued_at timestamp",
    "bar_files": "file_id bigint, ticker string, landed_at timestamp, csv_text string",
    "securities": "ticker string, company_name string, sector string",
    "watchlists": "watchlist_id bigint, slot int, ticker string",
    "model_runs": (
        "run_id bigint, watchlist_id bigint, cutoff_date date, started_at timestamp, "
        "hyperparams struct<hidden_size: int, attention_heads: int, dropout: double, learning_rate: double>"
    ),
    "point_forecasts": f"run_id bigint, ticker string, time_idx bigint, date_text string, {PREDICTION_SCHEMA}",
    "quantile_forecasts": (
        "run_id bigint, epoch_no int, ticker string, time_idx bigint, horizon int, quantile_prices array<float>"
    ),
    "model_checkpoints": (
        "epoch_no int, horizon int, quantile_level double, intercept double, lag_weights array<double>"
    ),
    "network_checkpoints": "epoch_no int, matrix_name string, row_no int, weights array<double>",
    "ticker_embeddings": "ticker string, epoch_no int, embedding array<double>",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name`, either a single Parquet file or a folder of Parquet files."""
    return join_path(data_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read Parquet with an explicit schema, raising on missing columns instead of reading them as nulls."""
    df = spark.read.schema(schema).parquet(path)
    try:
        stored_columns = {name.lower() for name in spark.read.parquet(path).columns}
    except AnalysisException as error:
        # Treat a folder with no data files yet as an empty table.
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return df
        raise
    missing_columns = [
        name for name in df.columns if name.lower() not in stored_columns
    ]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, get_table_path(data_dir, name), SCHEMAS[name])


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    # Disable dictionary encoding for doubles: they rarely repeat, so Parquet would build a dictionary only to discard it.
    encoding_options = {
        f"parquet.enable.dictionary#{column}": False
        for column, dtype in df.dtypes
        if dtype == "double"
    }
    return df.write.options(partitionOverwriteMode="static", **encoding_options)


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as the table `name` in `folder`, overwriting any previous output, and read it back."""
    path = prepare_output_path(df.sparkSession, folder, name)
    parquet_writer(df).parquet(path, "overwrite", list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame as Parquet in the shared folder, so that downstream reads can prune columns."""
    return write_table(df, resolve_output_folder(df.sparkSession, None), "table")


def create_small_dataframe(
    spark: SparkSession, columns: Mapping[str, Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from in-memory values, such as fitted coefficients."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(dict(columns), schema=to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(1)
