"""Report and job operators. Each module holds DataFrame-in, DataFrame-out functions
and a ``run_<name>(spark, base, ...)`` entry that reads the tables from a folder."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str, package: str = "larder.operators") -> str:
    """The DuckDB statement, stored beside the operator, that states what ``name`` returns.

    Used by the test suite to check each Spark plan against an independent engine.
    """
    return (resources.files(package) / f"{name}.sql").read_text()
