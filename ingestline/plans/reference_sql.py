"""Reference SQL, one file per query in ``sql/``, stating in DuckDB what a job returns.

Each file reads the tables as views named after them (``event_messages``,
``upload_lines``, ``query_progress``, ``offset_commits``) and gives the job's
columns in its order.  The tests run a job on Spark and its file on DuckDB over
the same tables and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every query that has a reference file."""
    return {p.stem: p.read_text() for p in sorted(SQL_FOLDER.glob("*.sql"))}
