"""Whole jobs: building the layers from stored tables, table storage and scheduled runs."""
