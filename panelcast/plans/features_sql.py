"""DuckDB SQL reference implementations of the indicator table jobs. Omits turbulence: SQL has no pseudo-inverse."""

from panelcast.plans.indicators_sql import FILLED_INDICATORS, INDICATORS
from panelcast.plans.inputs_sql import HISTORY_BARS, MERGED_BARS

BUILD_INDICATOR_TABLE = f"""
WITH {HISTORY_BARS}, {INDICATORS}
SELECT trade_date, if(open_price < 'inf'::DOUBLE, open_price, 0) AS open_price, high_price, low_price, close_price,
       coalesce(volume, 0) AS volume, ticker, {FILLED_INDICATORS}
FROM indicators"""

REFRESH_INDICATOR_TABLE = f"""
WITH {MERGED_BARS}, {INDICATORS}
SELECT ticker, trade_date, close_price, {FILLED_INDICATORS}
FROM indicators JOIN (SELECT ticker, min(trade_date) AS refresh_from FROM updates GROUP BY ticker) USING (ticker)
WHERE trade_date >= refresh_from"""
