"""Job discovery.

A job is a public function in one of the packages below that requires only ``spark`` and
``data_dir`` and returns a DataFrame.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame

from ratebook import models, plans, reports, streaming

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    modules = [
        import_module(module.name)
        for package in (plans, streaming, reports, models)
        for module in walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if _is_job(function) and function.__module__ == module.__name__
    }


def _is_job(function: object) -> bool:
    if not inspect.isfunction(function) or function.__name__.startswith("_"):
        return False
    parameters = inspect.signature(function).parameters.values()
    required = [p.name for p in parameters if p.default is p.empty]
    return required == ["spark", "data_dir"]
