"""Look up named queries and their SQL definitions."""

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

QUERY_AREAS = (
    "ingestion",
    "curves",
    "history",
    "screen",
    "desks",
    "scanner",
    "refresh",
    "streams",
)

_PLANS_FOLDER = Path(__file__).parent


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``module``, keyed by name in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries from all areas, keyed by name."""
    modules = [
        importlib.import_module(f"{__package__}.{area}.queries") for area in QUERY_AREAS
    ]
    return {
        name: query
        for module in modules
        for name, query in get_public_functions(module).items()
    }


def list_sql_names() -> list[str]:
    """List the names of all SQL definitions. Some are only used as subqueries."""
    return sorted(path.stem for path in _PLANS_FOLDER.glob("*/*.sql"))


def load_sql_definition(name: str) -> str:
    """Load a SQL definition, recursively expanding each ``{{other_result}}`` placeholder into a subquery."""
    (path,) = _PLANS_FOLDER.glob(f"*/{name}.sql")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_sql_definition(match[1])})",
        path.read_text(encoding="utf-8"),
    )
