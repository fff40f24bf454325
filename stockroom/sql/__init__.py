"""DuckDB reference queries that the tests use to verify job results.

A job's query is the ``.sql`` file named after the job, next to its module. It reads the shop's
tables as views and returns timezone-naive UTC timestamps. A ``{{name}}`` placeholder expands to the
common table expressions in this package's ``name.sql``. The jobs themselves never run these queries.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def get_job_sql(job: Callable) -> str | None:
    """Return a job's expanded reference query, or None if the job has no SQL equivalent."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return (
        expand_sql_template(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def expand_sql_template(template: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with the shared SQL fragment of that name."""

    def load_fragment(placeholder: re.Match) -> str:
        path = Path(__file__).with_name(f"{placeholder[1]}.sql")
        return expand_sql_template(path.read_text(encoding="utf-8").rstrip())

    return re.sub(r"\{\{(\w+)\}\}", load_fragment, template)
