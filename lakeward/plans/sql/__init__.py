"""Reference implementations of the queries in plain DuckDB SQL over a snapshot's tables.

The statements favour simplicity over scalability so that they serve as an independent check.
A ``-- uses: a, b`` directive includes the named files from ``parts/`` as common table expressions
(CTEs), and ``a=other`` substitutes the file ``other`` for ``a``.
"""

from __future__ import annotations

import re
from importlib import resources

_FOLDER = resources.files(__package__)
_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> list[str]:
    """Return the names of the queries that have a complete reference implementation."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _FOLDER.iterdir()
        if file.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return the reference SQL for the query ``name``."""
    return _inline_fragments((_FOLDER / f"{name}.sql").read_text("utf-8"))


def load_fragment(name: str) -> str:
    """Return one fragment as standalone SQL, for checking invariants of a query with several valid results."""
    return _inline_fragments(f"-- uses: {name}\nSELECT * FROM {name}")


def _inline_fragments(sql: str) -> str:
    """Return ``sql`` as a self-contained statement, with the fragments it depends on inlined as CTEs."""
    fragments: dict[str, str] = {}

    def resolve_dependencies(source_sql: str) -> None:
        for dependency in (
            dependency
            for line in _USES.findall(source_sql)
            for dependency in line.split(", ")
        ):
            name, _, replacement = dependency.partition("=")
            if name not in fragments:
                body = (_FOLDER / "parts" / f"{replacement or name}.sql").read_text(
                    "utf-8"
                )
                resolve_dependencies(body)
                fragments[name] = body

    resolve_dependencies(sql)
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in fragments.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if fragments else sql
