"""Named analyses over a data folder.

Each public function takes ``(spark, data_dir, ...)`` where ``data_dir`` holds
the stored tables as ``<name>.parquet``, and returns a DataFrame.  Reference
SQL for checking a result lives beside the code as ``<name>.sql`` and is read
with ``reference_sql(name)``.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL (DuckDB dialect) stating what analysis ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of every analysis that has reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
