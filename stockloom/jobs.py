"""Discover the library's jobs and reports by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from stockloom import learning, plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all public ``(spark, data_dir, ...) -> DataFrame`` functions, in module order."""
    jobs = {}
    for package in (plans, streaming, learning):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            if not module_info.name.endswith("_sql"):
                jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public jobs defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if _is_job(member) and member.__module__ == module.__name__ and name[0] != "_"
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation is DataFrame
