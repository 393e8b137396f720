"""Registry of the jobs that can be run by name."""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

from sparkspread import plans, streaming

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_jobs: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function that takes a session and a data directory as a CLI job."""
    _jobs[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all jobs and return them keyed by name, ordered by module."""
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items(), key=lambda item: item[1].__module__))
