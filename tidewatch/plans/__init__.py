"""Whole jobs. Each takes a session and the folder holding the stored tables and returns its
result as a DataFrame; jobs that write also leave their output under the session's
``spark.checkpoint.dir``.

Beside the job modules, ``<job>.sql`` states in DuckDB SQL what a job returns, for the jobs
whose result SQL can state exactly; tests compare each job with its statement.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str:
    """The DuckDB statement of what job ``name`` returns, over views named like the tables."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def result_sql_names() -> list[str]:
    """Jobs that have a DuckDB statement of their result."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
