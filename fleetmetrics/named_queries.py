"""The queries that can be run by name on a folder of Parquet tables."""

import inspect
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from fleetmetrics.models import queries as models
from fleetmetrics.operators import queries as operators
from fleetmetrics.plans import queries as plans
from fleetmetrics.quality import queries as quality
from fleetmetrics.reports import queries as reports
from fleetmetrics.sources import queries as sources
from fleetmetrics.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_PARAMETER_PARSERS = {int: int, float: float, date: date.fromisoformat}


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """The public functions that a ``queries`` module defines, in its order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_named_queries() -> dict[str, Query]:
    """Every query of the library by name. Each takes a session and the folder of tables."""
    modules = (operators, reports, quality, sources, plans, streaming, models)
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_query_parameters(query: Query) -> dict[str, inspect.Parameter]:
    """The keyword parameters with which a query's standard question can be varied."""
    parameters = inspect.signature(query).parameters
    return {
        name: found
        for name, found in parameters.items()
        if found.kind == found.KEYWORD_ONLY
    }


def bind_parameters(name: str, texts: Mapping[str, str]) -> Query:
    """The named query with parameters set from text. Any mistake raises ``ValueError``."""
    query = get_named_queries().get(name)
    if query is None:
        raise ValueError(f"no query is named {name!r}")
    known = get_query_parameters(query)
    if unknown := sorted(texts.keys() - known.keys()):
        raise ValueError(f"{name} has no parameter {', '.join(unknown)}")
    values = {
        key: _PARAMETER_PARSERS.get(known[key].annotation, str)(text)
        for key, text in texts.items()
    }
    return partial(query, **values)
