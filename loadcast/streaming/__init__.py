"""Structured Streaming jobs: publishing readings and features, streaming ingestion."""
