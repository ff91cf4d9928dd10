"""Composite plans: feature profiles, ingestion, forecasting and the query jobs."""
