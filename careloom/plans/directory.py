"""Look up jobs and their reference SQL by name."""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

AREAS = (
    "ingest",
    "service",
    "documents",
    "enrichment",
    "models",
    "retrieval",
    "evaluation",
    "monitoring",
    "streams",
)

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_area_jobs(area: str) -> dict[str, Callable[..., DataFrame]]:
    """Return an area's jobs, keyed by name in definition order."""
    module = importlib.import_module(f"{__package__}.{area}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name."""
    return {name: job for area in AREAS for name, job in get_area_jobs(area).items()}


def load_sql_files() -> dict[str, str]:
    """Return the contents of every ``.sql`` file, keyed by file name without the extension."""
    files = (
        entry
        for area in AREAS
        for entry in resources.files(f"{__package__}.{area}").iterdir()
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8")
        for entry in files
        if entry.name.endswith(".sql")
    }


def build_equivalent_sql(name: str) -> str:
    """Build a self-contained DuckDB query over the input tables.

    A SQL file can declare dependencies on other files in a ``-- uses:`` comment. These are included as common
    table expressions (CTEs).
    """
    sql_by_name = load_sql_files()
    ordered_queries: dict[str, str] = {}

    def add_with_dependencies(query_name: str) -> None:
        for line in _USES_PATTERN.findall(sql_by_name[query_name]):
            for dependency in line.split(", "):
                add_with_dependencies(dependency)
        ordered_queries.setdefault(query_name, sql_by_name[query_name])

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ordered_queries.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
