"""Reference SQL that the tests run in DuckDB to cross-check query results.

Each file is in the `sql` directory of its query's package. A `$name` placeholder expands to the query in `name.sql`.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_expected_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_expected_sql(name: str) -> str:
    """Load the named SQL statement, recursively inlining its dependencies as subqueries."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{load_expected_sql(match[1])})", sql
    )
