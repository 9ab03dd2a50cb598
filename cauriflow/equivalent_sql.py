"""Reference SQL queries used to validate job results.

Each `<job>.sql` is stored next to the job's code. The queries target DuckDB, reference the input
tables by name and favour readability over scalability. Any query may use the common table
expressions in `shared_definitions.sql`.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable

from cauriflow.jobs import JOB_PACKAGES


def _find_sql_files() -> dict[str, Traversable]:
    packages = (files(__package__).joinpath(name) for name in JOB_PACKAGES)
    return {
        file.name.removesuffix(".sql"): file
        for package in packages
        for file in package.iterdir()
        if file.name.endswith(".sql")
    }


def list_jobs_with_sql() -> list[str]:
    return sorted(_find_sql_files())


def get_equivalent_sql(job_name: str) -> str:
    """Return a self-contained SQL statement that reproduces the job's result."""
    shared_ctes = (
        files(__package__)
        .joinpath("shared_definitions.sql")
        .read_text(encoding="utf-8")
    )
    return f"{shared_ctes}SELECT * FROM (\n{_find_sql_files()[job_name].read_text(encoding='utf-8')})"
