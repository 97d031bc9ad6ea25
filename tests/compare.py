"""Order-insensitive comparison of query results with reference results."""

from __future__ import annotations

import math

import duckdb

TABLES = ["stacks", "images", "manifests", "transform_lines", "job_requests", "embeddings", "part"]


def _norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(records, columns, digits: int = 6):
    out = [tuple(_norm(r[c], digits) for c in columns) for r in records]
    return sorted(out, key=repr)


def duckdb_rows(root: str, sql: str, columns: list[str], digits: int = 6):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    recs = [dict(zip(names, row)) for row in cur.fetchall()]
    return rows_of(recs, columns, digits)


def spark_rows(df, digits: int = 6):
    recs = df.toArrow().to_pylist()
    return rows_of(recs, df.columns, digits)


def diff(a, b, limit: int = 3) -> str:
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"rows {len(a)} vs {len(b)}; only left {only_a}; only right {only_b}"
