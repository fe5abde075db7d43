"""Registry of jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "replication",
    "decoding",
    "merging",
    "history",
    "reconciliation",
    "monitoring",
    "views",
    "stewardship",
    "reporting",
    "learning",
)


def discover_jobs(area: str) -> dict[str, Job]:
    """Return the functions in an area's jobs module that take ``(spark, data_dir, ...)``."""
    members = vars(import_module(f"{__package__}.{area}.jobs"))
    return {
        name: member
        for name, member in members.items()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_all_jobs() -> dict[str, Job]:
    return {name: job for area in AREAS for name, job in discover_jobs(area).items()}
