"""Comparing DataFrames with DuckDB statements, and reading plans."""

from datetime import date, datetime, timezone
from decimal import Decimal


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if v is None:
        return ("0", "")
    return ("s", str(v))


def rows_of(df, columns=None):
    columns = columns or df.columns
    return sorted(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(sql: str, folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("customer_feed", "order_feed", "batch_calendar", "expectation_suites", "customer_removals"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted(tuple(_norm(v) for v in row) for row in rel.fetchall())


def assert_same_rows(df, sql: str, folder: str):
    cols, expected = duck_rows(sql, folder)
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    got = rows_of(df, cols)
    if got != expected:
        from collections import Counter
        g, e = Counter(got), Counter(expected)
        missing = list((e - g).elements())[:3]
        extra = list((g - e).elements())[:3]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; "
                             f"missing {missing}; extra {extra}")


def plan_text(df, mode: str = "formatted") -> str:
    """The plan as ``DataFrame.explain(mode)`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)
