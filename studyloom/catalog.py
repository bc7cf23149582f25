"""Registry of the jobs that run on a directory of input tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from studyloom.plans import (
    analyses,
    associations,
    audits,
    clinical,
    descriptors,
    genomic,
    identity,
    publishing,
    releases,
    retractions,
    scans,
    stores,
    taxonomy,
)
from studyloom.streaming import jobs as streams

_MODULES = (
    publishing,
    scans,
    clinical,
    genomic,
    descriptors,
    taxonomy,
    audits,
    analyses,
    associations,
    identity,
    stores,
    releases,
    retractions,
    streams,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function in the job modules that takes `data` or `data_dir`."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).parameters.keys() & {"data", "data_dir"}
    }
