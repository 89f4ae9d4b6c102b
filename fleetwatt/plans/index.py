"""Discovery of named queries and their reference SQL."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession

_PLANS_DIR = Path(__file__).parent


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in all topic packages, keyed by name."""
    topics = (
        topic.name for topic in pkgutil.iter_modules([str(_PLANS_DIR)]) if topic.ispkg
    )
    modules = (importlib.import_module(f"{__package__}.{topic}") for topic in topics)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Approximations and trained models have no exact expected result."""
    return any(_PLANS_DIR.glob(f"*/{name}.sql"))


def duckdb_sql(name: str) -> str:
    """Load ``<name>.sql``, recursively replacing each ``$other`` placeholder with the SQL in ``other.sql``."""
    (path,) = _PLANS_DIR.glob(f"*/{name}.sql")
    template = Template(path.read_text(encoding="utf-8"))
    return template.substitute(
        {
            dependency: duckdb_sql(dependency)
            for dependency in template.get_identifiers()
        }
    )
