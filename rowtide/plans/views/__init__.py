"""Streaming jobs that maintain materialized views."""
