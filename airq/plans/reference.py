"""Reference SQL (DuckDB dialect) that states what some queries return, for testing them.

Each ``<query>.sql`` file beside this module reads the tables as views named after them. A file
whose first line is ``-- uses: a, b`` reads the results of other reference queries by name;
``reference_sql`` inlines those as common table expressions.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def _raw(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def reference_sql(name: str) -> str:
    """Self-contained SQL of one reference query, with every query it uses inlined."""
    text = _raw(name)
    body = _strip_comments(text)
    deps = _uses(text)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{reference_sql(d)}\n)" for d in deps)
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def reference_names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
