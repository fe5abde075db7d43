"""Warehouse-wide data governance jobs: consistency, retention and data quality."""
