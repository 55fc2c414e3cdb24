"""Job discovery. A job is any function whose first two parameters are ``spark`` and ``data_dir``."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from loanfold import models, plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    modules = [
        import_module(module_info.name)
        for package in (plans, streaming, models)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
