"""Reference implementations of the named queries in DuckDB SQL, over the same tables.

These statements are written for clarity rather than scale, and the tests validate the Spark jobs against them.
A ``${name}`` placeholder expands to the statement in ``name.sql``, wrapped in parentheses.
"""

import re
from importlib import resources


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its placeholders."""
    template = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{statement(match[1])})", template)
