"""Registry of the jobs that run on a directory of tables, with reference SQL for their expected results."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from shortlist.models import demand, listings, relistings
from shortlist.plans import (
    archive_history,
    freshness,
    ingest_reports,
    places,
    probe_reports,
    quality,
    rankings,
    serving,
    store_audit,
    store_upkeep,
)
from shortlist.streaming import (
    businesses,
    clients,
    drills,
    key_index,
    probing,
    ranking,
    traffic,
)

_MODULES = (
    *(ranking, probing, key_index, drills, businesses, clients, traffic),
    *(
        serving,
        store_upkeep,
        store_audit,
        probe_reports,
        ingest_reports,
        freshness,
        quality,
    ),
    *(archive_history, rankings, places),
    *(listings, demand, relistings),
)

# A job is a public function in one of these modules whose first two parameters are spark and tables_dir.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and list(inspect.signature(function).parameters)[:2] == ["spark", "tables_dir"]
}


def expected_sql(job_name: str) -> str | None:
    """Return a job's reference DuckDB query, or None if its result can't be expressed in SQL.

    The queries favour readability over scalability. They live in ``sql`` directories next to the jobs
    and share the definitions in ``definitions.sql``.
    """
    sql_path = (
        files(JOBS[job_name].__module__.rpartition(".")[0]) / "sql" / f"{job_name}.sql"
    )
    return (
        with_shared_definitions(sql_path.read_text(encoding="utf-8"))
        if sql_path.is_file()
        else None
    )


def with_shared_definitions(query: str) -> str:
    """Prepend the shared definitions to make a query self-contained."""
    definitions = (files(__package__) / "definitions.sql").read_text(encoding="utf-8")
    return f"{definitions}\nSELECT * FROM (\n{query})"
