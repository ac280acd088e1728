"""Forecasting models, and the Spark jobs that fit and score them."""
