"""Reference DuckDB SQL for cross-checking query results against a second engine.

Each package keeps its statements in a `sql` folder. A statement can include another as a subquery
with a `{{name}}` placeholder.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> set[str]:
    return set(_SQL_FILES)


def load_sql(name: str) -> str:
    """Load the named SQL statement, recursively expanding its placeholders into subqueries."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
