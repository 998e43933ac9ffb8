"""Catalog of built-in jobs by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from vitalsieve.plans import (
    cleaning,
    dashboard,
    estimates,
    ingest,
    quality,
    series,
    store,
    streams,
)

_MODULES = (streams, cleaning, ingest, store, quality, series, dashboard, estimates)


def build_job_catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules, keyed by name in definition order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
