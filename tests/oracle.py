"""Comparison of a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["listings", "observations", "search_pages", "detail_pages", "odata_payloads",
          "dataset_catalog", "valuation_requests", "feed_listings", "city_centers"]


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def normalise(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def compare(spark_df, sql: str, root: str, digits: int = 6, rel: float = 1e-6) -> list[str]:
    """Differences between a Spark DataFrame and the SQL result (empty list when equal)."""
    cols, expected = duckdb_rows(sql, root)
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark {spark_df.columns} sql {cols}")
        return problems
    got = normalise([tuple(r) for r in spark_df.collect()], digits)
    want = normalise(expected, digits)
    if len(got) != len(want):
        problems.append(f"row count: spark {len(got)} sql {len(want)}")
        return problems
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(_close(a, b, rel) for a, b in zip(g, w)):
            problems.append(f"row differs: spark {g} sql {w}")
            if len(problems) > 5:
                break
    return problems
