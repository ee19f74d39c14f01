"""DataFrame-to-DataFrame operators; no I/O happens here.

Beside the modules lie ``<query>.sql`` files: the same results stated as
plain SQL over the input tables (DuckDB dialect), used by the test suite as an
independent statement of what each query returns.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement stating the result of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all queries that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
