"""DuckDB SQL reference implementations of the ingestion jobs."""

from panelcast.plans.inputs_sql import (
    QUOTE_COLUMNS,
    DEDUPLICATED_BARS,
    DEDUPLICATED_UPDATES,
    IS_USABLE_BAR,
    utc_timestamp_sql,
)

_FILES = r"""files AS (
    SELECT *, list_transform(string_split(lines[1], ','), lambda name: lower(trim(name, ' '))) AS header
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(coalesce(csv_text, ''), '^\x{FEFF}', ''), '\r?\n') AS lines
        FROM bar_files
    )
)"""

_FIELDS = ", ".join(
    f"nullif(trim(fields[list_position(header, '{name}')], ' '), '') AS {name.split()[-1]}_text"
    for name in (
        "date",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "dividends",
        "stock splits",
    )
)

ACCEPTED_LINES = rf"""{_FILES},
numbered AS (
    SELECT file_id, ticker, landed_at, header, string_split(unnest(lines), ',') AS fields,
           generate_subscripts(lines, 1)::INT AS line_no
    FROM files
),
texts AS (SELECT *, {_FIELDS} FROM numbered WHERE line_no > 1 AND len(fields) = len(header)),
accepted AS (
    SELECT file_id, line_no, ticker, ({utc_timestamp_sql("date_text")})::DATE AS trade_date,
           try_cast(open_text AS DOUBLE) AS open_price, try_cast(high_text AS DOUBLE) AS high_price,
           try_cast(low_text AS DOUBLE) AS low_price, try_cast(close_text AS DOUBLE) AS close_price,
           try_cast(volume_text AS BIGINT) AS volume, try_cast(dividends_text AS DOUBLE) AS dividends,
           try_cast(splits_text AS DOUBLE) AS stock_splits, landed_at
    FROM texts
    WHERE trade_date IS NOT NULL AND close_text IS NOT NULL
      AND (volume_text IS NULL OR regexp_full_match(volume_text, '[+-]?[0-9]+') AND volume IS NOT NULL)
      AND list_bool_and(list_transform(
          [open_text, high_text, low_text, close_text, dividends_text, splits_text],
          lambda number: regexp_full_match(number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')))
)"""

INGEST_BAR_FILES = f"WITH {ACCEPTED_LINES} SELECT * EXCLUDE landed_at FROM accepted"

AUDIT_BAR_FILE_SCHEMAS = f"""
WITH {_FILES},
parts AS (
    SELECT *, list_filter(lines[2:], lambda line: line <> '') AS body,
           ['date', 'open', 'high', 'low', 'close', 'volume', 'dividends', 'stock splits'] AS usual
    FROM files
)
SELECT file_id, ticker,
       list_sort(list_filter(usual, lambda name: NOT list_contains(header, name))) AS missing_columns,
       list_sort(list_distinct(list_filter(header, lambda name: name <> '' AND NOT list_contains(usual, name))))
           AS extra_columns,
       len(body) AS data_lines,
       len(list_filter(body, lambda line: len(string_split(line, ',')) <> len(header))) AS ragged_lines,
       nullif(min(file_id) OVER (PARTITION BY ticker, coalesce(csv_text, '')), file_id) AS copy_of
FROM parts"""

COMPACT_PRICE_BARS = f"""
WITH {DEDUPLICATED_BARS}
SELECT ticker, trade_date, bar_id, {QUOTE_COLUMNS}, dividends, stock_splits, versions
FROM stored
JOIN (SELECT ticker, trade_date, count(*) AS versions FROM price_bars GROUP BY ALL) USING (ticker, trade_date)"""

MERGE_BAR_UPDATES = f"""
WITH {DEDUPLICATED_BARS}, {DEDUPLICATED_UPDATES}
SELECT ticker, trade_date, {QUOTE_COLUMNS}, 'kept' AS outcome FROM stored ANTI JOIN updates USING (ticker, trade_date)
UNION ALL
SELECT ticker, trade_date, {QUOTE_COLUMNS}, 'replaced' FROM updates SEMI JOIN stored USING (ticker, trade_date)
UNION ALL
SELECT ticker, trade_date, {QUOTE_COLUMNS}, 'inserted' FROM updates ANTI JOIN stored USING (ticker, trade_date)"""

FILL_MISSING_VALUES = """
WITH flagged AS (
    SELECT *, list_transform([open_price, high_price, low_price, close_price, volume],
                             lambda x: x IS NULL OR isnan(x) OR x = 'inf'::DOUBLE) AS missing
    FROM price_bars
)
SELECT bar_id, ticker, trade_date,
       if(missing[1], 0, open_price) AS open_price, if(missing[2], 0, high_price) AS high_price,
       if(missing[3], 0, low_price) AS low_price, if(missing[4], 0, close_price) AS close_price,
       coalesce(volume, 0) AS volume, list_sum(missing::INT[])::INT AS filled_values
FROM flagged"""

VALIDATE_PRICE_BARS = f"""
WITH flagged AS (
    SELECT *, {IS_USABLE_BAR} AS usable, count(*) OVER (PARTITION BY ticker, trade_date) AS versions FROM price_bars
)
SELECT ticker, count(*) AS raw_rows, count(DISTINCT trade_date) AS sessions,
       count(DISTINCT trade_date) FILTER (versions > 1) AS repeated_sessions,
       sessions - count(DISTINCT trade_date) FILTER (usable) AS lost_sessions,
       count(*) FILTER (NOT usable) AS unusable_rows,
       count(*) FILTER (usable AND close_price NOT BETWEEN low_price AND high_price) AS inconsistent_rows,
       count(*) FILTER (usable AND (isfinite(open_price) AND open_price > 0 AND volume >= 0) IS NOT TRUE)
           AS incomplete_rows
FROM flagged GROUP BY ticker"""

BAR_REVISIONS = f"""
WITH downloads AS (
    SELECT *, close_price <> lag(close_price) OVER (PARTITION BY ticker, trade_date ORDER BY bar_id) AS changed
    FROM price_bars WHERE {IS_USABLE_BAR}
)
SELECT ticker, trade_date, count(*) AS versions, count(*) FILTER (changed) AS changes,
       first(close_price ORDER BY bar_id) AS first_close, last(close_price ORDER BY bar_id) AS last_close,
       last(fetched_at ORDER BY bar_id) FILTER (changed) AS last_changed_at
FROM downloads GROUP BY ticker, trade_date HAVING changes > 0"""
