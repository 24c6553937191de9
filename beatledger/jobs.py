"""Registry of the built-in jobs exposed by the CLI, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from beatledger.plans import (
    correlations,
    estimates,
    exploration,
    exports,
    features,
    forecasts,
    hotspots,
    maintenance,
    patterns,
    periods,
    profiles,
    publishing,
    quality,
    stages,
    tallies,
    trends,
)
from beatledger.streaming import intake, monitors

_MODULES = (
    publishing,
    exports,
    maintenance,
    quality,
    exploration,
    profiles,
    hotspots,
    trends,
    correlations,
    periods,
    features,
    forecasts,
    patterns,
    estimates,
    intake,
    monitors,
    tallies,
    stages,
)


def _is_job(func: Callable) -> bool:
    """Check if ``func`` is public, requires only ``spark, source`` and returns a DataFrame."""
    if func.__name__.startswith("_"):
        return False
    signature = inspect.signature(func)
    required = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return required == ["spark", "source"] and signature.return_annotation is DataFrame


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: func
    for module in _MODULES
    for name, func in vars(module).items()
    if inspect.isfunction(func) and func.__module__ == module.__name__ and _is_job(func)
}
