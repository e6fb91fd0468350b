"""End-to-end jobs: functions of ``(spark, root)`` that read tables under ``root``."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the SQL statement ``{name}.sql`` kept beside the jobs.

    These statements say what a job returns, independently of how the job
    computes it; the tests run them on DuckDB over the same tables.
    """
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
