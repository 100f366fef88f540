"""Registry of the queries that need only a session and a data folder, keyed by name."""

import inspect
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame

from rosterlake.analytics import queries as analytics
from rosterlake.audits import queries as audits
from rosterlake.dashboard import queries as dashboard
from rosterlake.jobs import queries as jobs
from rosterlake.models import queries as models
from rosterlake.streaming import queries as streaming

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (jobs, dashboard, audits, analytics, models, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_report_summary(name: str) -> str:
    """Return the first line of the report's docstring."""
    return inspect.getdoc(REPORTS[name]).splitlines()[0]


def parameters(name: str) -> dict[str, inspect.Parameter]:
    """Return the report's parameters, excluding the session and the data folder."""
    return dict(list(inspect.signature(REPORTS[name]).parameters.items())[2:])


def parse_arguments(name: str, raw_args: Mapping[str, str]) -> dict[str, object]:
    """Convert string arguments to the types of the report's parameters."""
    params = parameters(name)
    if not raw_args.keys() <= params.keys():
        raise ValueError(f"{name} takes {', '.join(params) or 'no parameters'}")
    parsers = {date: date.fromisoformat, int: int, float: float}
    return {
        key: parsers.get(params[key].annotation, str)(value)
        for key, value in raw_args.items()
    }
