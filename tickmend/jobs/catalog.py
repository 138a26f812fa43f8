"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickmend.jobs import (
    features,
    holdings,
    learning,
    live,
    loading,
    monitoring,
    parties,
    reconciliation,
    reports,
    service,
    storage,
    ticks,
    warehouse,
)

_MODULES = (
    *(service, loading, holdings, warehouse, storage, reconciliation, ticks),
    *(monitoring, parties, features, reports, live, learning),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
