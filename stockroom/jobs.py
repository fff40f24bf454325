"""Job discovery."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from stockroom import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``plans`` and ``streaming`` that require only ``(spark, data_dir)``, by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and _is_job(function):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required_params = [
        p.name for p in parameters if p.default is inspect.Parameter.empty
    ]
    return required_params == [
        "spark",
        "data_dir",
    ] and not function.__name__.startswith("_")
