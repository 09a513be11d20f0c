"""Registry for looking up rental jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from quaymark.rental.cleansing import jobs as cleansing
from quaymark.rental.ingestion import jobs as ingestion
from quaymark.rental.modeling import jobs as modeling
from quaymark.rental.monitoring import jobs as monitoring
from quaymark.rental.predictions import jobs as predictions
from quaymark.rental.profiling import jobs as profiling
from quaymark.rental.quality import jobs as quality
from quaymark.rental.reconciliation import jobs as reconciliation
from quaymark.rental.streams import jobs as streams

JOB_MODULES = (
    ingestion,
    quality,
    modeling,
    reconciliation,
    monitoring,
    profiling,
    cleansing,
    predictions,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take `spark` and `data_dir` first, by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
