"""Reference SQL for the queries, which the tests run in DuckDB to cross-check results.

A query's statement is stored next to its module as ``<query name>.sql``. It may include another
statement through a ``${package.name}`` placeholder.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files

_PLACEHOLDER_PATTERN = re.compile(r"\$\{([\w.]+)\.(\w+)\}")


def has_statement(query: Callable) -> bool:
    """Return whether ``query`` has reference SQL. Models and sketches have no SQL equivalent."""
    return files(_get_package_name(query)).joinpath(f"{query.__name__}.sql").is_file()


def get_sql_statement(query: Callable) -> str:
    """Return the SQL equivalent of ``query`` with its default parameters."""
    return _read(_get_package_name(query), query.__name__)


def _get_package_name(query: Callable) -> str:
    return query.__module__.rpartition(".")[0]


def _read(package: str, name: str) -> str:
    sql = files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _PLACEHOLDER_PATTERN.sub(lambda match: _read(*match.groups()), sql)
