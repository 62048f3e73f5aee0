"""Reference implementations of the jobs in plain DuckDB SQL.

The queries are not designed to scale and share no code with the jobs, so they serve as both a concise
specification and an independent check of each result. They expect the service's tables as views.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent

# Listed in dependency order: each view may reference the ones before it.
_SHARED_VIEWS = [
    "json_records",
    "json_fields",
    "decoded_records",
    "strict_orders",
    "lenient_orders",
    "readable_orders",
    "sales",
    "timed_sales",
    "saved_positions",
    "pending_records",
    "unknown_topics",
    "first_copies",
    "committed_rows",
    "ancestry",
    "current_snapshots",
]


def load_equivalent_sql(job_name: str) -> str:
    """Load the query that returns the same rows as the named job run with its default parameters."""
    return with_shared_views((_SQL_DIR / f"{job_name}.sql").read_text())


def with_shared_views(query: str) -> str:
    """Return `query` as a single statement with the shared views it depends on prepended as CTEs."""
    ctes = []
    for name in reversed(_SHARED_VIEWS):
        if re.search(rf"\b{name}\b", " ".join([query, *ctes])):
            ctes.insert(
                0, f"{name} AS (\n{(_SQL_DIR / 'shared' / f'{name}.sql').read_text()})"
            )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query
