"""The ready-made jobs by name: the public functions of each package's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]
"""Given a session and a data folder, the job's result."""

_PACKAGES = (
    "feed",
    "warehouse",
    "plans",
    "quality",
    "reports",
    "streaming",
    "networks",
    "models",
    "synthetic",
)


def discover_jobs() -> dict[str, Job]:
    modules = (import_module(f"wardstar.{package}.queries") for package in _PACKAGES)
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }
