"""Plain-SQL statements of what each query returns, for checking the Spark plans.

Each ``<name>.sql`` beside the operators (``operators/sql``) and reports (``plans/sql``) states one
query in standard SQL as run by DuckDB over the raw tables registered under their names: plain
``IN``, ``NOT IN`` and correlated subqueries, independent of the equi-join rewrites the Spark code
uses. Parameters are ``$start``, ``$end``, ``$currency``, ``$codename``, ``$mode``, ``$cutoff`` and ``$today``.
``$_fragment`` includes ``_fragment.sql`` (``$_periods`` picks the month or instant periods by
``$mode``) and ``$__name`` includes the whole statement of query ``name``.
"""

from __future__ import annotations

import re
from pathlib import Path
from string import Template

_DIRS = (Path(__file__).parent / "operators" / "sql", Path(__file__).parent / "plans" / "sql")
_DEFAULTS = {"currency": "USD", "codename": "feature_manage_org_segments", "mode": "month"}
_NAME = re.compile(r"\$(_[_a-z0-9]*)")


def _file(name: str) -> Path:
    for folder in _DIRS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path
    raise KeyError(f"no SQL statement named {name}")


def available() -> list[str]:
    """Names of the queries that have an SQL statement."""
    return sorted(p.stem for folder in _DIRS for p in folder.glob("*.sql") if not p.stem.startswith("_"))


def _render(text: str, params: dict[str, str], depth: int = 0) -> str:
    if depth > 8:
        raise RecursionError("SQL fragments nest too deeply")
    includes = {}
    for ident in set(_NAME.findall(text)):
        if ident.startswith("__"):
            body = _file(ident[2:]).read_text()
        elif ident == "_periods":
            body = _file(f"_periods_{params['mode']}").read_text()
        else:
            body = _file(ident).read_text()
        includes[ident] = _render(body, params, depth + 1)
    return Template(text).substitute({**params, **includes})


def query_sql(name: str, **params) -> str:
    """The SQL statement of query ``name`` with its parameters filled in."""
    values = {**_DEFAULTS, **{k: str(v) for k, v in params.items()}}
    return _render(_file(name).read_text(), values).strip()
