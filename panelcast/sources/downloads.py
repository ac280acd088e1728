"""Per-ticker CSV downloads, each with its own header, parsed line by line with Spark expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.timestamps import parse_offset_timestamp, utc_date
from panelcast.operators.skew import salted_join
from panelcast.sources.folders import materialize

# Maps the lowercased header names of a price download to output columns.
HEADER_MAPPING = {
    "date": "trade_date",
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "volume": "volume",
    "dividends": "dividends",
    "stock splits": "stock_splits",
}
LINE_KEY = ("file_id", "line_no")
REJECTED_SCHEMA = "file_id bigint, line_no int, line string, reason string"

# Spark's casts also accept words such as NaN, type suffixes and control characters, so validate the text first.
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"


def _split_file_text() -> Column:
    text = F.regexp_replace(F.coalesce("csv_text", F.lit("")), "\\A\ufeff", "")
    return F.split(text, "\r?\n")


def _parse_header(lines: Column) -> Column:
    return F.transform(F.split(lines[0], ","), lambda header: F.lower(F.trim(header)))


def _cast_field(column: str, text: Column) -> Column:
    if column == "trade_date":
        return utc_date(parse_offset_timestamp(text))
    pattern, dtype = (
        (_INTEGER_PATTERN, "bigint")
        if column == "volume"
        else (_DECIMAL_PATTERN, "double")
    )
    return F.when(text.rlike(pattern), text.try_cast(dtype))


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse each non-empty data line into a row of typed values, with a rejection `reason` if it is invalid."""
    passthrough_columns = [name for name in files.columns if name != "csv_text"]
    field_indexes = {
        column: F.array_position("headings", header).cast("int") - 1
        for header, column in HEADER_MAPPING.items()
    }
    lines = (
        files.withColumn("lines", _split_file_text())
        .withColumn("headings", _parse_header(F.col("lines")))
        .withColumns(
            {"width": F.size("headings")}
            | {f"{column}_at": index for column, index in field_indexes.items()}
        )
        .select("*", F.posexplode("lines").alias("place", "line"))
        .filter("place > 0 AND line != ''")
        .withColumn("fields", F.split("line", ","))
        .withColumns(
            {
                f"{column}_text": F.trim(F.get("fields", f"{column}_at"))
                for column in field_indexes
            }
        )
        .withColumns(
            {
                column: _cast_field(column, F.col(f"{column}_text"))
                for column in field_indexes
            }
        )
    )
    reason = F.when(
        F.size("fields") != F.col("width"), "field count differs from the header"
    )
    for header, column in HEADER_MAPPING.items():
        reason = reason.when(
            F.col(column).isNull() & (F.col(f"{column}_text") != ""),
            f"malformed {header}",
        )
    for header in ("date", "close"):
        reason = reason.when(F.col(HEADER_MAPPING[header]).isNull(), f"no {header}")
    return lines.select(
        *passthrough_columns,
        (F.col("place") + 1).alias("line_no"),
        *field_indexes,
        "line",
        reason.alias("reason"),
    )


def split_accepted_and_rejected(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse `files` once and return the accepted bars and the rejected lines."""
    parsed = materialize(
        parse_lines(files).withColumn(
            "line", F.when(F.col("reason").isNotNull(), F.col("line"))
        )
    )
    accepted = parsed.filter("reason IS NULL").drop("line", "reason")
    return accepted, parsed.filter("reason IS NOT NULL").select(
        *LINE_KEY, "line", "reason"
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's missing and extra columns, its ragged line count and the earlier file it duplicates."""
    expected_headers = F.lit(list(HEADER_MAPPING))
    data_lines = F.filter("lines", lambda line, index: (index > 0) & (line != ""))
    ragged_lines = F.filter(
        "data", lambda line: F.size(F.split(line, ",")) != F.size("headings")
    )
    profiles = materialize(
        files.withColumn("lines", _split_file_text())
        .withColumns({"headings": _parse_header(F.col("lines")), "data": data_lines})
        .select(
            "file_id",
            "ticker",
            F.sort_array(F.array_except(expected_headers, "headings")).alias(
                "missing_columns"
            ),
            F.sort_array(
                F.array_except(F.array_remove("headings", ""), expected_headers)
            ).alias("extra_columns"),
            F.size("data").cast("bigint").alias("data_lines"),
            F.size(ragged_lines).cast("bigint").alias("ragged_lines"),
            F.sha2(F.coalesce("csv_text", F.lit("")), 256).alias("digest"),
        )
    )
    originals = profiles.groupBy("ticker", "digest").agg(
        F.min("file_id").alias("original")
    )
    copy_of = F.when(F.col("original") != F.col("file_id"), F.col("original"))
    return salted_join(
        profiles, originals, ["ticker", "digest"], spread_by=["file_id"]
    ).select(*profiles.drop("digest").columns, copy_of.alias("copy_of"))
