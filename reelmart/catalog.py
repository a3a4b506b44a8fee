"""The list of jobs: the public functions of each package's `jobs` module."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction
from types import ModuleType

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "warehouse",
    "reports",
    "routines",
    "maintenance",
    "audits",
    "search",
    "analytics",
    "streaming",
    "learning",
)

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Every job by name. Each takes a session and the source folder; all else has a default."""
    return get_module_jobs(
        *(import_module(f"reelmart.{package}.jobs") for package in PACKAGES)
    )


def get_module_jobs(*modules: ModuleType) -> dict[str, Job]:
    """The public functions that the modules define, by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
