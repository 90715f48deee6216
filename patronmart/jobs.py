"""Discover the library's jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "campaigns",
    "estimates",
    "ingest",
    "lifecycle",
    "marts",
    "models",
    "products",
    "quality",
    "sales",
    "streaming",
    "trace",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions that require only `spark` and `source` and return a DataFrame."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"patronmart.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name)).items()
            jobs |= {
                name: job for name, job in members if _is_job(job, module_info.name)
            }
    return jobs


def _is_job(member: object, module_name: str) -> bool:
    if not inspect.isfunction(member) or member.__module__ != module_name:
        return False
    signature = inspect.signature(member)
    required = [p.name for p in signature.parameters.values() if p.default is p.empty]
    is_public = not member.__name__.startswith("_")
    return (
        is_public
        and required == ["spark", "source"]
        and signature.return_annotation is DataFrame
    )
