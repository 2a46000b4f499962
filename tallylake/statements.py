"""DuckDB reference queries that define each job's expected output for the tests.

Each package stores its queries in its `sql` folder. A `$name` placeholder expands to the contents of name.sql,
looked up first in the same folder and then in the plan packages.
"""

from __future__ import annotations

from importlib import resources
from string import Template

from tallylake.jobs import Job

_PLAN_PACKAGES = (
    "tallylake.plans.payments",
    "tallylake.plans.trips",
    "tallylake.plans.records",
)


def statement(name: str, *packages: str) -> str | None:
    """Load the named query and recursively expand its placeholders. Return None if it does not exist."""
    for package in (*packages, *_PLAN_PACKAGES):
        if (sql_file := resources.files(package) / "sql" / f"{name}.sql").is_file():
            template = Template(sql_file.read_text(encoding="utf-8"))
            return template.safe_substitute(
                {ref: statement(ref, *packages) for ref in template.get_identifiers()}
            )
    return None


def get_statement(job: Job) -> str | None:
    """Return the reference query named after a job. Jobs without an exact result, such as estimates, have none."""
    package = job.__module__.rpartition(".")[0]
    return statement(job.__name__, package) if package else None
