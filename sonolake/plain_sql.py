"""Reference implementations of the relational jobs in plain DuckDB SQL.

Each query is named after its job and stored in the ``sql`` folder of the job's package. The queries
read input tables by name and are meant for validating job results, not for running at scale.
"""

from __future__ import annotations

from importlib.resources import files


def load_statements() -> dict[str, str]:
    """Return the complete SQL statement for each job that has one, keyed by job name."""
    queries = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("sonolake.plans", "sonolake.streaming")
        for file in (files(package) / "sql").iterdir()
    }
    shared_sql = queries.pop("_shared")
    return {
        name: f"{shared_sql}SELECT * FROM (\n{query})"
        for name, query in sorted(queries.items())
    }
