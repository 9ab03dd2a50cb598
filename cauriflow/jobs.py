"""Discovery of built-in jobs: public functions that take `(spark, data_dir)` and return a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import cauriflow

Job = Callable[[SparkSession, str], DataFrame]

JOB_PACKAGES = (
    "plans",
    "star",
    "quality",
    "analytics",
    "risk",
    "graph",
    "models",
    "streaming",
)


def discover_jobs(package: str) -> dict[str, Job]:
    """Return the jobs defined in the modules of one of `JOB_PACKAGES`, keyed by name."""
    parent = importlib.import_module(f"{cauriflow.__name__}.{package}")
    jobs = {}
    for module_info in pkgutil.iter_modules(
        parent.__path__, prefix=f"{parent.__name__}."
    ):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_public_definition and list(
                inspect.signature(function).parameters
            ) == ["spark", "data_dir"]:
                jobs[name] = function
    return jobs


def get_all_jobs() -> dict[str, Job]:
    return {
        name: job
        for package in JOB_PACKAGES
        for name, job in discover_jobs(package).items()
    }


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
