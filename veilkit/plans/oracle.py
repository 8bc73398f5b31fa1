"""Expected-result SQL, one ``sql/<job>.sql`` file per job, stating what the job returns.

The statements are written for DuckDB over the same Parquet tables registered
as views under their table names; they are used to check the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL = load()
