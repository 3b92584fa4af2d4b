"""Reference implementations of the queries in plain DuckDB SQL over the source tables.

Each package stores these statements in its ``sql`` directory. They favour simplicity over
scalability, which makes them an independent check on the Spark jobs. A ``${name}`` placeholder
references another statement.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _FILES


def sql(name: str) -> str:
    """Load a SQL statement, recursively inlining its references as subqueries."""
    template = _FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{sql(match[1])})", template)
