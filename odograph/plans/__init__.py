"""Complete queries, each a function of a session and the folder that holds the fleet's tables.

A plan only wires a source to the library's analyses and jobs. Those that write tables or run a
stream do so in a scratch folder and return what was written; to keep such output, call the job
itself or use the command line. Where SQL can state a plan's result, ``<plan>.sql`` lies beside it.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from odograph.plans import (
    dashboard,
    deliveries,
    estimates,
    fleet,
    loads,
    models,
    places,
    quality,
    streams,
    vehicles,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (
    fleet,
    dashboard,
    deliveries,
    vehicles,
    places,
    quality,
    estimates,
    models,
    loads,
    streams,
)


def catalog() -> dict[str, Plan]:
    """All plans by name."""
    return {
        name: function
        for area in PLAN_MODULES
        for name, function in inspect.getmembers(area, inspect.isfunction)
        if function.__module__ == area.__name__ and not name.startswith("_")
    }
