"""Complete jobs over a folder of tables, one function per named query.

Every job takes ``(spark, tables_dir)`` and returns a lazy DataFrame. Where a
job's result can be stated in plain SQL, that SQL lives in ``sql/NAME.sql``
beside the code and the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a reference SQL statement."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of a job, over views named like the tables."""
    return (_SQL_DIR / f"{name}.sql").read_text()
