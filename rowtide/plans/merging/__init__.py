"""Batch jobs that apply changes to warehouse tables."""
