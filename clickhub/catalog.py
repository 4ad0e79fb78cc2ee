"""Discovery of the library's report functions."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickhub import plans, streaming

Report = Callable[[SparkSession, str], DataFrame]


def reports() -> dict[str, Report]:
    """Find functions in ``plans`` and ``streaming`` with signature ``(spark, data_dir, ...)``."""
    registry = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                params = list(inspect.signature(function).parameters)
                if function.__module__ == module_info.name and params[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    registry[name] = function
    return registry


def get_docstring_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]
