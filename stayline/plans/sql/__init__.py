"""Reference SQL: independent statements of what each job returns.

Each ``<job>.sql`` file is written for DuckDB over the raw tables
registered as views under their own names (``watch_events``,
``play_records``, ``show_entries``, ``viewers``, ``catalog_releases``, ``game_sessions``). The
test suite runs them beside the Spark jobs and compares the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
