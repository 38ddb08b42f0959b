"""The queries restated as plain DuckDB SQL over the input tables, to check them against.

Each module of queries has a folder here; ``shared`` holds steps that several have in common. The
statements favour the obvious formulation over the fast one. A file may begin with a line
``-- uses: a, b as c`` that names other files, which it can then read like tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def exists(name: str) -> bool:
    """Whether there is SQL for a query."""
    return name in _SQL_FILES


def build_statement(name: str, text: str | None = None) -> str:
    """A self-contained statement for a query, or for a ``text``, with everything that it uses."""
    parts = (
        f"{part} AS MATERIALIZED (\n{sql})"
        for part, sql in _collect_ctes(name, text=text).items()
    )
    return "WITH " + ",\n".join(parts) + f"\nSELECT * FROM {name}"


def _collect_ctes(
    name: str, alias: str | None = None, text: str | None = None
) -> dict[str, str]:
    text = text or _SQL_FILES[name].read_text(encoding="utf-8")
    uses = re.match(r"-- uses: (.*)", text)
    parts: dict[str, str] = {}
    for used in uses.group(1).split(", ") if uses else []:
        parts |= _collect_ctes(*used.split(" as "))
    return parts | {alias or name: text}
