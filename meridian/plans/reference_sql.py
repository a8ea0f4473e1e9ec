"""Reference SQL for the jobs whose result a plain SQL query can state.

Each ``<job>.sql`` file beside this module is a DuckDB query over the input
tables, registered as views under their table names. The tests run it and
compare its rows with the Spark job's, so every file is an independent
statement of what its job returns (iterations unrolled as CTEs).
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    """Names of all reference SQL files in this package."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
