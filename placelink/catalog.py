"""Discovery of built-in jobs: public functions whose only required arguments are ``spark`` and ``data_dir``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from placelink import incremental, learning, plans, reports

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return the jobs keyed by name, in package and module order."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, reports, learning, incremental)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, _is_job)
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]
