"""Loads and reports composed from the operators.

Each ``run_*`` function takes a SparkSession and the folder holding the
tables and returns the job's result as a DataFrame.  Where a job's result can
be stated in plain SQL, a ``<job>.sql`` file beside its module states it over
views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def statement_sql(name: str) -> str:
    """The SQL statement of ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
