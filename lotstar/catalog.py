"""Registry of all queries by name, built from the public functions in the packages' `queries` modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lotstar.audits import queries as audits
from lotstar.models import queries as models
from lotstar.plans import queries as plans
from lotstar.reports import queries as reports
from lotstar.streaming import queries as streaming
from lotstar.synthetic import queries as synthetic

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, synthetic, audits, reports, models, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
