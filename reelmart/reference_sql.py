"""Reference DuckDB queries that define the expected output of each job.

Each package stores them in its `sql` directory, one file per job, using its default parameters.
They favor clarity over scalability (join, then aggregate; one window per group), so they validate
the Spark plans independently. Surrogate keys are omitted because their values are unspecified.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def has_reference_sql(job: Callable) -> bool:
    return _statement_file(job).is_file()


def reference_sql(job: Callable) -> str:
    """Return a job's reference query, which runs against views named after the source tables."""
    return with_shared_ctes(_statement_file(job).read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prefix a query with the shared CTEs, such as `loaded_rentals`."""
    ctes = (
        files("reelmart.model").joinpath("shared_terms.sql").read_text(encoding="utf-8")
    )
    return f"{ctes}SELECT * FROM (\n{query})"


def _statement_file(job: Callable) -> Traversable:
    return files(job.__module__.rpartition(".")[0]).joinpath(
        "sql", f"{job.__name__}.sql"
    )
