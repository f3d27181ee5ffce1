"""Ready-to-run jobs: each takes ``(spark, data_dir, **parameters)``, reads the
raw tables it needs from ``data_dir`` and returns the result DataFrame.

Reference SQL for a job, where its result can be stated in SQL, sits beside
the module as ``<job>.sql`` (DuckDB dialect over the raw tables registered
as views under their own names); :func:`reference_sql` loads it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of a job, read from ``eventlens/plans/<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
