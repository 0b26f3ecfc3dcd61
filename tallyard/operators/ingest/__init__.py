"""Ingestion of raw CSV data into typed, stored tables."""
