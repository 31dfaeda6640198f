"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb


def duck_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every ``<name>.parquet`` of ``source_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(source_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.6g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.6g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def normalise(rows, columns: list[str], keep: list[str] | None = None) -> Counter:
    idx = [columns.index(c) for c in (keep or columns)]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in rows)


def compare(df, sql: str, source_dir: str, columns: list[str] | None = None) -> tuple[Counter, Counter]:
    """Rows only in the Spark result, and rows only in the SQL result."""
    spark_columns = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    duck_columns, rows = duck_rows(sql, source_dir)
    keep = columns or spark_columns
    assert [c.lower() for c in duck_columns if c.lower() in {k.lower() for k in keep}] == [k.lower() for k in keep] or columns
    duck_lower = [c.lower() for c in duck_columns]
    ours = normalise(spark_rows, spark_columns, keep)
    theirs = Counter(
        tuple(_norm(r[duck_lower.index(k.lower())]) for k in keep) for r in rows
    )
    return ours - theirs, theirs - ours
