"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

Each package keeps its definitions in its ``sql`` folder, one file per result. They favour clarity
over performance, and the tests compare the Spark jobs against them. Within a file,
``${name}`` expands to the named definition as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_definition_files() -> dict[str, Path]:
    """Return the path of each SQL definition, keyed by name."""
    return {path.stem: path for path in _PACKAGE_DIR.glob("*/sql/*.sql")}


def load_definition(name: str) -> str:
    """Load the named SQL definition with all placeholders expanded."""
    return expand_placeholders(
        list_definition_files()[name].read_text(encoding="utf-8")
    )


def expand_placeholders(sql: str) -> str:
    """Replace each ``${name}`` in ``sql`` with its definition as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_definition(match[1])})", sql)
