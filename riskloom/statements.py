"""Reference SQL queries that define the expected job outputs.

Each job with an exactly defined result has a DuckDB query named after it, next to its module. The
query reads the input tables as views and serves as the specification the job is tested against.
"""

from collections.abc import Callable
from importlib import resources


def get_job_sql(job: Callable) -> str | None:
    """Return the job's reference SQL, or None if it has no exact result (e.g. a fitted model)."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
