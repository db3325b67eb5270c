"""Reference SQL (DuckDB dialect) stating what a query returns.

Each ``sql/<query>.sql`` file reads the tables as views named after them and
uses ``{start_date}``-style placeholders for the query's default parameters.
"""

from __future__ import annotations

from importlib import resources

from vitalspark.plans.defaults import sql_params


def reference_sql() -> dict[str, str]:
    out = {}
    folder = resources.files("vitalspark.plans").joinpath("sql")
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            text = item.read_text()
            for key, value in sql_params().items():
                text = text.replace("{" + key + "}", value)
            out[item.name[:-4]] = text
    return out
