"""Structured Streaming ingestion of run files and incremental refresh of sweep results."""
