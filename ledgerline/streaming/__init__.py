"""Structured Streaming ingestion of orders and the views kept current from it."""
