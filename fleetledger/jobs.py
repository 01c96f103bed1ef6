"""Discovery of built-in warehouse jobs: public functions that take `(spark, data_dir)`."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from fleetledger import analytics, crm, models, plans, quality, sources, streaming

Job = Callable[..., DataFrame]

_PACKAGES = (analytics, crm, models, plans, quality, sources, streaming)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    modules = (
        importlib.import_module(module_info.name)
        for package in _PACKAGES
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]


def accepts_as_of(job: Job) -> bool:
    """Return whether the job accepts `as_of`, its reporting time or training cutoff."""
    return "as_of" in inspect.signature(job).parameters
