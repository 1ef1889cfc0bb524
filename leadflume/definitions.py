"""Reference SQL for the predefined queries with their default arguments.

Each statement is stored in the `sql` directory next to its query, uses the DuckDB dialect and reads the extracts as
views. The statements favor readability over performance, and the tests validate the Spark results against them.
A `{{name}}` placeholder references another statement as a subquery.
"""

import re
from pathlib import Path

STATEMENTS = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def load_statement(name: str) -> str:
    """Load the named SQL statement and expand its placeholders."""
    return expand(STATEMENTS[name].read_text(encoding="utf-8"))


def expand(sql: str) -> str:
    """Recursively replace each `{{name}}` placeholder in `sql` with the named statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
