"""Entry point discovery: public functions that take `spark` and `data_dir` and return a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from swellhouse import jobs, learning, plans, quality, streaming


def _is_query(signature: inspect.Signature) -> bool:
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def discover_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries and jobs, keyed by function name."""
    modules = (
        importlib.import_module(module.name)
        for package in (jobs, plans, quality, learning, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and _is_query(inspect.signature(function))
    }
