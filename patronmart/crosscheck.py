"""DuckDB reference queries for validating job output on small datasets.

Each query is named after its job and stored in the `sql` folder of the job's package. Queries are
written for clarity rather than scale, and are pinned to `REPORT_DATE`. They may use the CTEs in
`plans/sql/shared_tables.sql`, and a `{package.job}` placeholder expands to another job's query.
"""

import re
from collections.abc import Callable
from datetime import date
from importlib.resources import files
from importlib.resources.abc import Traversable

REPORT_DATE = date(2020, 3, 15)


def crosscheck_sql(job: Callable) -> str | None:
    """Return the job's reference query, or None if it has none.

    The query reads from views named after the source tables.
    """
    package = job.__module__.removeprefix("patronmart.").partition(".")[0]
    sql_file = _get_sql_file(package, job.__name__)
    return (
        inline_shared_tables(sql_file.read_text("utf-8"))
        if sql_file.is_file()
        else None
    )


def inline_shared_tables(query: str) -> str:
    """Make a query self-contained by inlining the shared CTEs and any referenced job queries."""
    shared_ctes = _get_sql_file("plans", "shared_tables").read_text("utf-8")
    return f"{shared_ctes}SELECT * FROM {_render_subquery(query)}"


def _get_sql_file(package: str, name: str) -> Traversable:
    return files("patronmart") / package / "sql" / f"{name}.sql"


def _render_subquery(query: str) -> str:
    def expand_placeholder(match: re.Match) -> str:
        return _render_subquery(_get_sql_file(*match.groups()).read_text("utf-8"))

    return "(\n" + re.sub(r"\{(\w+)\.(\w+)\}", expand_placeholder, query) + ")"
