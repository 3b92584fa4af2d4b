"""Query registry. Each query takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from turnout.analysis import queries as analysis
from turnout.dashboards import queries as dashboards
from turnout.marts import queries as marts
from turnout.models import queries as models
from turnout.plans import queries as plans
from turnout.profiling import queries as profiling
from turnout.quality import queries as quality
from turnout.registry import queries as registry
from turnout.streaming import queries as streaming

_MODULES = (
    marts,
    plans,
    streaming,
    registry,
    quality,
    profiling,
    analysis,
    dashboards,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
