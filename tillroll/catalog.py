"""Registry of all queries that run on a data directory, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from tillroll.analytics import queries as analytics
from tillroll.ingest import queries as ingest
from tillroll.models import queries as models
from tillroll.reports import queries as reports
from tillroll.streaming import queries as streaming

# Each query takes a SparkSession and a data directory. Queries that write results also take an
# `output` directory.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (reports, ingest, analytics, streaming, models)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
