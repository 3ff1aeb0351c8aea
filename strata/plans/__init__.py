"""Jobs over the landed feeds.  Each takes ``(spark, folder)``, where the
folder holds the feed tables as Parquet, and returns a DataFrame.

Several jobs have a DuckDB statement of their result beside them
(``<job>.sql``), used by the test-suite as an independent oracle."""

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL statement of a job's result, for DuckDB over the feed tables."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
