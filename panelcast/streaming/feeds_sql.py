"""DuckDB reference queries that compute the final tables of the feed streams from the full input."""

from panelcast.plans.ingestion_sql import ACCEPTED_LINES
from panelcast.plans.inputs_sql import (
    QUOTE_COLUMNS,
    DEDUPLICATED_UPDATES,
    IS_USABLE_BAR,
)

STREAM_BAR_UPSERTS = f"WITH {DEDUPLICATED_UPDATES} SELECT ticker, trade_date, update_id, {QUOTE_COLUMNS}, issued_at FROM updates"

STREAM_BAR_FILES = f"""
WITH {ACCEPTED_LINES}
SELECT ticker, trade_date, file_id, line_no, {QUOTE_COLUMNS} FROM accepted
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1"""

STREAM_FEED_MONITOR = f"""
SELECT to_timestamp(floor(epoch(issued_at) / 3600) * 3600) AS hour_start, count(*) AS updates,
       count(DISTINCT ticker) AS tickers, count(*) FILTER (NOT {IS_USABLE_BAR}) AS unusable,
       count(*) FILTER (trade_date < make_timestamp(epoch_us(issued_at))::DATE) AS corrections
FROM (SELECT DISTINCT ON (update_id) * FROM bar_updates) GROUP BY ALL"""
