"""Registry of runnable jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tagtide.plans import (
    annotation,
    cleaning,
    estimates,
    features,
    keywords,
    messaging,
    network,
    rows,
    search,
    sentiment,
    storage,
    streams,
    subscriptions,
    topics,
)

MODULES = (
    search,
    subscriptions,
    streams,
    messaging,
    storage,
    rows,
    cleaning,
    annotation,
    sentiment,
    features,
    topics,
    keywords,
    network,
    estimates,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions in the plan modules whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
