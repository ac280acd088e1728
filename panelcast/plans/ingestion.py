"""Price ingestion jobs that load downloaded files, validate them and keep the stored bar table up to date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.numeric import is_missing, row_sum
from panelcast.operators.bars import (
    BAR_KEY,
    OHLCV_COLUMNS,
    summarize_bar_quality,
    find_close_revisions,
    compact_bars,
    newest_bars,
    filter_history,
    unusable_rows,
)
from panelcast.operators.columns import drop_columns, fill_missing
from panelcast.operators.skew import ensure_min_parallelism
from panelcast.plans.inputs import get_bars_path, load_bars
from panelcast.sources.downloads import (
    LINE_KEY,
    REJECTED_SCHEMA,
    audit_files,
    split_accepted_and_rejected,
)
from panelcast.sources.folders import (
    resolve_output_folder,
    resolve_resumable_folder,
    join_path,
)
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.tables import QUOTE_SCHEMA, SCHEMAS, read_table, write_table

__all__ = [
    "ingest_bar_files",
    "audit_bar_file_schemas",
    "compact_price_bars",
    "merge_bar_updates",
    "fill_missing_values",
    "validate_price_bars",
    "bar_revisions",
]

_ACTIONS = "dividends double, stock_splits double"
_LOADED_SCHEMA = f"file_id bigint, line_no int, ticker string, trade_date date, {QUOTE_SCHEMA}, {_ACTIONS}"
_COMPACT_SCHEMA = f"ticker string, trade_date date, bar_id bigint, {QUOTE_SCHEMA}, {_ACTIONS}, versions bigint, trade_year int"
_MERGED_SCHEMA = (
    f"ticker string, trade_date date, {QUOTE_SCHEMA}, outcome string, update_id bigint"
)


def rejected_lines_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, join_path(folder, "rejected_lines"), REJECTED_SCHEMA, LINE_KEY
    )


def rejected_updates_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = f"{SCHEMAS['bar_updates']}, reason string"
    return KeyedTable(
        spark, join_path(folder, "rejected_updates"), schema, ["update_id"]
    )


def quarantine_updates(updates: DataFrame, folder: str) -> None:
    rejected_updates_table(updates.sparkSession, folder).upsert(
        unusable_rows(updates).dropDuplicates(["update_id"])
    )


def ingest_bar_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load per-ticker CSV downloads with varying headers into the typed `loaded_bars` table.

    Malformed lines are quarantined in `rejected_lines` with a reason, so a bad file does not fail the job.
    Previously loaded files are skipped, which makes the job idempotent.
    """
    folder = resolve_output_folder(spark, output_dir)
    table = KeyedTable(
        spark, join_path(folder, "loaded_bars"), _LOADED_SCHEMA, LINE_KEY
    )
    files = ensure_min_parallelism(
        read_table(spark, data_dir, "bar_files").drop("landed_at"), "file_id"
    )
    accepted, rejected = split_accepted_and_rejected(
        files.join(table.read().select("file_id").distinct(), "file_id", "left_anti")
    )
    # Write rejected lines first: once a file's bars are committed, a retry skips that file.
    rejected_lines_table(spark, folder).upsert(rejected)
    table.upsert(accepted)
    return table.read()


def audit_bar_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's missing and extra columns, lines with the wrong field count and any file it duplicates."""
    return audit_files(
        ensure_min_parallelism(read_table(spark, data_dir, "bar_files"), "file_id")
    )


def _compact_bars_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark,
        join_path(folder, "compact_bars"),
        _COMPACT_SCHEMA,
        BAR_KEY,
        partition_by="trade_year",
    )


def read_compact_bars(
    spark: SparkSession,
    output_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Read the bars written by `compact_price_bars` with start <= trade_date < end, pruning partitions by year."""
    partition_filter = F.col("trade_year").between(
        (start or date.min).year, (end or date.max).year
    )
    return filter_history(
        _compact_bars_table(spark, output_dir).read().filter(partition_filter),
        start,
        end,
    ).drop("trade_year")


def compact_price_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate overlapping downloads into `compact_bars`, keeping the latest valid row per ticker and session.

    The table is partitioned by year, sorted by date and replaced atomically. Rows without a finite,
    positive high, low and close are quarantined in `rejected_bars`.
    """
    folder = resolve_output_folder(spark, output_dir)
    raw_bars = read_table(spark, data_dir, "price_bars")
    compacted = (
        compact_bars(raw_bars)
        .withColumn("trade_year", F.year("trade_date"))
        .hint("rebalance", "trade_year")
    )
    _compact_bars_table(spark, folder).replace(
        compacted.sortWithinPartitions("trade_year", "trade_date")
    )
    write_table(unusable_rows(raw_bars), folder, "rejected_bars")
    return read_compact_bars(spark, folder)


def merge_bar_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's new and corrected bars into `merged_bars`, seeding it from the downloads on the first run.

    `outcome` records whether each bar was inserted, replaced or kept. The merge is atomic, idempotent and
    writes only changed rows, but fails if the downloads have changed since the table was seeded.
    Invalid updates are quarantined in `rejected_updates`.
    """
    folder = resolve_output_folder(spark, output_dir)
    table = KeyedTable(
        spark,
        join_path(folder, "merged_bars"),
        _MERGED_SCHEMA,
        BAR_KEY,
        newest_by=["update_id"],
    )
    resolve_resumable_folder(spark, table.path, inputs=[get_bars_path(data_dir)])
    if not table.exists():
        seed_bars = load_bars(spark, data_dir)
        table.replace(
            seed_bars.selectExpr(
                *BAR_KEY,
                *OHLCV_COLUMNS,
                "'kept' AS outcome",
                "bigint(NULL) AS update_id",
            )
        )
    raw_updates = read_table(spark, data_dir, "bar_updates")
    seed_keys = (
        table.read()
        .filter("outcome != 'inserted'")
        .selectExpr(*BAR_KEY, "'replaced' AS outcome")
    )
    updates = (
        newest_bars(raw_updates, "update_id")
        .join(seed_keys, list(BAR_KEY), "left")
        .na.fill("inserted", ["outcome"])
    )
    table.upsert(updates.drop("issued_at"))
    quarantine_updates(raw_updates, folder)
    return table.read().drop("update_id")


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null, NaN and +inf OHLCV values in the raw bars with zero and count the replacements per row."""
    raw_bars = drop_columns(
        read_table(spark, data_dir, "price_bars"),
        ["dividends", "stock_splits", "fetched_at"],
    )
    missing_count = row_sum(
        [is_missing(F.col(name)).cast("int") for name in OHLCV_COLUMNS]
    )
    return fill_missing(
        raw_bars.withColumn("filled_values", missing_count), OHLCV_COLUMNS
    )


def validate_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's duplicate sessions and invalid rows, which would distort its features."""
    return summarize_bar_quality(read_table(spark, data_dir, "price_bars"))


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions whose close was revised between downloads, so training and evaluation data may differ."""
    return find_close_revisions(read_table(spark, data_dir, "price_bars"))
