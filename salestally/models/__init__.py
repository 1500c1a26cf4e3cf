"""Forecasting and scoring models, fitted with Spark ML and applied as plain column expressions."""
