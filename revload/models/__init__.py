"""Projections and ML models for forecasting revenue and support load and imputing ticket fields."""
