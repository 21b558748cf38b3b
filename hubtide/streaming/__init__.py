"""Structured Streaming ingestion and stream analytics over the lake."""
