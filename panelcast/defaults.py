"""Dates, sample shape and model settings shared by all jobs."""

from datetime import date

# The modelled history is HISTORY_START <= trade_date < HISTORY_END; forecasts start at CUTOFF.
HISTORY_START = date(2010, 1, 1)
HISTORY_END = date(2023, 12, 29)
CUTOFF = date(2023, 1, 3)
EXCHANGE_TIMEZONE = "America/New_York"

# Lookback window for the turbulence score: one year of trading sessions.
LOOKBACK = 252

# A sample is CONTEXT_LENGTH observed bars followed by HORIZON bars to predict at each quantile level.
CONTEXT_LENGTH = 30
HORIZON = 5
QUANTILE_LEVELS = (0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98)
PREDICTION_COLUMNS = tuple(f"pred_{horizon}" for horizon in range(HORIZON))

# Training stops after MAX_EPOCHS, or early after PATIENCE consecutive epochs that improve by less than MIN_IMPROVEMENT.
MAX_EPOCHS = 50
PATIENCE = 20
MIN_IMPROVEMENT = 1e-4
SEED = 42

# Number of tickers in a "highest predicted trend" report.
TOP_TICKERS = 10
