"""Reference SQL that defines the expected results of the built-in queries.

Each package has one file per query in its ``sql`` folder. The statements target DuckDB and favor
clarity over scalability. The tests compare each query's output with that of its reference SQL.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def with_definitions(statement: str) -> str:
    """Prepend the shared definitions of typed, parsed and clean rows to a SQL statement."""
    definitions = (Path(__file__).parent / "definitions.sql").read_text(
        encoding="utf-8"
    )
    return f"{definitions}SELECT * FROM (\n{statement})"


def equivalent_sql(query: Callable) -> str | None:
    """Return the reference SQL for a built-in query, or None if it has no exact expected result."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_definitions(path.read_text(encoding="utf-8")) if path.exists() else None
