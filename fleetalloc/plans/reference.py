"""Reference SQL for the jobs whose result plain SQL can state.

Each ``<job>.sql`` beside this module computes the same rows as the job of
that name in ``queries``, written for DuckDB over the input tables registered
as views under their own names.  The test suite runs both and compares.
Placement jobs have no entry: their order-dependent result is checked against
a direct simulation instead.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str:
    return resources.files(__package__).joinpath(f"{job}.sql").read_text(encoding="utf-8")


def jobs_with_reference_sql() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
