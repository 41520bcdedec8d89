"""Query plans over a data folder: each function takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding one Parquet table per name (``tickets.parquet``,
``ticket_labels.parquet``, ...). The SQL files beside these modules restate
what some of the queries return, for DuckDB over the same tables; the test
suite compares the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The DuckDB statement stating what query ``name`` returns."""
    return (_HERE / "sql" / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in (_HERE / "sql").glob("*.sql"))
