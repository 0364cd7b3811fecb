"""Reference SQL (DuckDB dialect) stating what some jobs return, one file per job.

Each file reads the snapshot tables as views named after the tables. They are
independent statements of the jobs' results, used to check the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
