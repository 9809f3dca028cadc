"""Discover job entry points and load the reference SQL used to cross-check them."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from beatbook import plans, streaming

EntryPoint = Callable[[SparkSession, str], DataFrame]


@cache
def entry_points() -> dict[str, EntryPoint]:
    """Return the public `(spark, data_dir) -> DataFrame` job functions, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            jobs |= dict(inspect.getmembers(module, _is_entry_point))
    return dict(sorted(jobs.items()))


def _is_entry_point(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        member.__module__.startswith((plans.__name__, streaming.__name__))
        and list(signature.parameters) == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )


@cache
def sql_files() -> dict[str, Path]:
    """Return the package's `.sql` files by name, one per reference query or shared view."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_reference_sql(name: str) -> str:
    """Return an entry point's full DuckDB query, which reads views named after the tables."""
    return prepend_sql_dependencies(sql_files()[name].read_text(encoding="utf-8"))


def prepend_sql_dependencies(sql: str) -> str:
    """Recursively resolve the `-- uses:` dependencies of `sql` and prepend them as CTEs."""
    views: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in " ".join(
            re.findall(r"^-- uses: (.*)", query, re.MULTILINE)
        ).split():
            if name not in views:
                view_sql = sql_files()[name].read_text(encoding="utf-8")
                collect_dependencies(view_sql)
                views[name] = view_sql

    collect_dependencies(sql)
    if not views:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{view_sql})" for name, view_sql in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"
