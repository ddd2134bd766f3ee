"""Discovery of built-in jobs by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from rosterflow import plans, streaming


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in ``plans`` and ``streaming`` that require only ``spark`` and ``data_dir``."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                parameters = inspect.signature(function).parameters.values()
                required = [
                    parameter.name
                    for parameter in parameters
                    if parameter.default is parameter.empty
                ]
                if (
                    function.__module__ == module.name
                    and name[0] != "_"
                    and required == ["spark", "data_dir"]
                ):
                    jobs[name] = function
    return jobs
