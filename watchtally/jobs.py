"""Job discovery. Jobs are public functions in ``plans`` and ``streaming`` that build a DataFrame from input data."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from watchtally import plans, streaming

Job = Callable[..., DataFrame]


def job_modules() -> Iterator[ModuleType]:
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            yield importlib.import_module(module.name)


def all_jobs() -> dict[str, Job]:
    """Return all jobs by name, excluding ``read_*`` functions, which only load job inputs."""
    return {
        name: function
        for module in job_modules()
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and list(inspect.signature(function).parameters)[:2]
        in (["spark", "data"], ["spark", "bucket_dir"])
    }
