"""End-to-end jobs.  Each job takes ``(spark, folder)`` plus keyword settings.

Many jobs have a statement of their result in SQL over the same
stored tables (``<job>.sql`` beside the job modules), used to test them.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str:
    """The SQL statement of job ``name``'s result, as stored beside the jobs."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def result_sql_names() -> list[str]:
    """Names of the jobs that have a SQL statement of their result."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
