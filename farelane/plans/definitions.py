"""Reference SQL for the named queries, written for DuckDB over views named after the landed tables."""

import re
from importlib.resources import files


def load_sql_definition(name: str) -> str:
    """Load ``sql/<name>.sql``, recursively replacing each ``${other}`` placeholder with the definition it names."""
    template = (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: load_sql_definition(match[1]), template)
