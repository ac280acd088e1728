"""CSV import and export for exchanging data with other tools. All values round-trip losslessly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.defaults import PREDICTION_COLUMNS
from panelcast.sources.folders import prepare_output_path

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Quoted fields may span lines, so files are not splittable. Keep them small, since one task reads a whole file.
_ROWS_PER_FILE = 1_000_000

# Forecast files use the horizon number as the header of each prediction column.
_FORECAST_HEADER_MAPPING = {
    **{name: str(horizon) for horizon, name in enumerate(PREDICTION_COLUMNS)},
    "date_text": "date",
}
_FORECAST_TYPES = {
    **dict.fromkeys(PREDICTION_COLUMNS, "double"),
    "ticker": "string",
    "time_idx": "bigint",
    "date_text": "string",
}


def write_csv(df: DataFrame, folder: str, name: str, compression: str = "none") -> str:
    """Write `df` as CSV with a header to `name` in `folder`, overwriting existing output, and return the path."""
    path = prepare_output_path(df.sparkSession, folder, name)
    # Short matches in numeric text hurt compression. Level 4 is the fastest zlib level at which FILTERED skips them.
    codec_options = {
        "compression": compression,
        "zlib.compress.level": "FOUR",
        "zlib.compress.strategy": "FILTERED",
    }
    df.write.mode("overwrite").options(
        maxRecordsPerFile=_ROWS_PER_FILE, **codec_options, **_CSV_OPTIONS
    ).csv(path)
    return path


def write_report_csv(
    report: DataFrame, folder: str, name: str, order_by: Sequence[str]
) -> str:
    """Write a report as a single sorted file. This runs in one task, so do not use it for bar or forecast tables."""
    path = prepare_output_path(report.sparkSession, folder, name)
    sorted_report = report.repartition(1).sortWithinPartitions(*order_by)
    sorted_report.write.mode("overwrite").options(
        maxRecordsPerFile=0, **_CSV_OPTIONS
    ).csv(path)
    return path


def read_csv(
    spark: SparkSession, path: str, schema: str | StructType | None = None
) -> DataFrame:
    """Read CSV with a header. If a schema is given, a mismatched header or a malformed value fails the job."""
    reader = spark.read.options(
        multiLine=True, mode="FAILFAST", enforceSchema=False, **_CSV_OPTIONS
    )
    df = reader.csv(path, schema=schema, inferSchema=schema is None)
    # Spark reads an empty field as null, but tickers are never null, so restore the empty string.
    return df.na.fill("", ["ticker"]) if "ticker" in df.columns else df


def _get_forecast_types(with_run: bool) -> dict[str, str]:
    return {**_FORECAST_TYPES, "run_id": "bigint"} if with_run else _FORECAST_TYPES


def write_forecast_csv(forecasts: DataFrame, folder: str, name: str) -> str:
    """Write forecasts with the header `0,1,2,3,4,ticker,time_idx,date`, plus `run_id` if present."""
    column_types = _get_forecast_types(with_run="run_id" in forecasts.columns)
    renamed = forecasts.select(
        [
            F.col(column).alias(_FORECAST_HEADER_MAPPING.get(column, column))
            for column in column_types
        ]
    )
    return write_csv(renamed, folder, name)


def read_forecast_csv(
    spark: SparkSession, path: str, with_run: bool = False
) -> DataFrame:
    """Read files written by `write_forecast_csv`, restoring the library's column names."""
    column_types = _get_forecast_types(with_run)
    schema = ", ".join(
        f"`{_FORECAST_HEADER_MAPPING.get(column, column)}` {dtype}"
        for column, dtype in column_types.items()
    )
    return read_csv(spark, path, schema).toDF(*column_types)
