"""Reference DuckDB SQL for validating the exactly computed columns of the corpus queries."""

from pathlib import Path


def load_sql(name: str) -> str:
    """Read ``<name>.sql`` from this package."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
