"""Job discovery."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from planledger import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions that take ``spark`` and ``data_dir``, by name."""
    jobs = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in vars(import_module(module.name)).items():
            if inspect.isfunction(function) and function.__module__ == module.name:
                parameters = list(inspect.signature(function).parameters)
                if parameters[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                    jobs[name] = function
    return jobs
