"""Reference SQL implementations of the jobs.

Each package's `sql` folder contains one DuckDB statement per job, querying views named after the
tables. The statements serve as a specification, and the tests compare each job's output with its
statement's result. A statement can include another with `{{name}}`.
"""

import re
from pathlib import Path

_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> list[str]:
    return sorted(_FILES)


def load_statement(name: str) -> str:
    """Load a SQL statement and recursively expand its includes."""
    sql = _FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
