"""Materialized views, updated incrementally with each micro-batch.

Changes can arrive days late and must still be included, so no view uses a watermark. Unbounded
state is stored in Parquet alongside the result and committed with it. It is sorted by key in small
pages, so a batch reads only the pages for the affected keys, starting from its earliest change, and
appends the new state for those keys.
"""
