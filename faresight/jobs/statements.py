"""DuckDB statements of what the jobs return.

``sql/<job>.sql`` states a job's result as one DuckDB query over the raw
tables registered as views under their names (``yellow_2021_12``,
``taxi_zones``, ``serving_store`` ...).  They are an independent check of
the Spark plans, written without any of the library's code.
"""

from __future__ import annotations

from importlib import resources


def duckdb_sql(job: str) -> str:
    return resources.files("faresight.jobs").joinpath("sql", f"{job}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("faresight.jobs").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
