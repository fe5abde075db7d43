"""Structured Streaming jobs: table replication and incrementally maintained views."""
