"""Plain DuckDB statements of the corpus queries whose whole result SQL can state. Tests compare the two."""

from importlib import resources


def statement(name: str) -> str:
    """The statement for the query of this name, over a view ``documents``."""
    return (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
