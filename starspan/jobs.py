"""Job discovery. A job is a public function that takes a session and a source table directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from starspan import models, plans, quality, reports


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all warehouse jobs, keyed by name."""
    jobs = {}
    for package in (plans, quality, reports, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return a module's public ``job(spark, data_dir, ...)`` functions, keyed by name."""
    public_attrs = {
        name: value for name, value in vars(module).items() if not name.startswith("_")
    }
    return {name: value for name, value in public_attrs.items() if _is_job(value)}


def _is_job(value: object) -> bool:
    if not inspect.isfunction(value):
        return False
    return list(inspect.signature(value).parameters)[:2] == ["spark", "data_dir"]
