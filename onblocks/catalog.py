"""Registry of queries by name, with lookup of their reference SQL."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from onblocks.plans.estimates import queries as estimates
from onblocks.plans.loads import queries as loads
from onblocks.plans.models import queries as models
from onblocks.plans.network import queries as network
from onblocks.plans.operations import queries as operations
from onblocks.plans.punctuality import queries as punctuality
from onblocks.plans.quality import queries as quality
from onblocks.plans.reports import queries as reports
from onblocks.plans.stages import queries as stages
from onblocks.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    reports,
    loads,
    quality,
    punctuality,
    operations,
    network,
    estimates,
    models,
    streaming,
    stages,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(query: Query, part: str | None = None) -> str | None:
    """Return a query's DuckDB reference SQL over views named after the datasets, or None if it has no fixed result.

    If only some columns are deterministic, `part` names the SQL file that covers them.
    """
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / f"{part or query.__name__}.sql"
    return (
        with_shared_views(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_views(select_sql: str) -> str:
    """Wrap `select_sql` so it can reference the parsed line and record views defined in shared_views.sql."""
    views_sql = (resources.files("onblocks.sources") / "shared_views.sql").read_text(
        encoding="utf-8"
    )
    return f"{views_sql}SELECT * FROM (\n{select_sql})"
