"""Reference SQL for DuckDB, kept beside the plans as one ``.sql`` file per query.

Each file states in plain SQL what its query returns, over views named after
the input tables. Tests run the SQL and compare it with the Spark result.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

# Queries that return exactly the rows of another query, checked by that query's SQL.
SAME_RESULT = {"score_table_compaction": "articles_stream_scoring"}


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file of the folder."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    for query, other in SAME_RESULT.items():
        out[query] = out[other]
    return out
