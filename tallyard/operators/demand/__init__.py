"""Demand time series and forecasting."""
