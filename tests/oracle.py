"""Compare a DataFrame with SQL run by DuckDB over the Parquet tables of a folder."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def sql_rows(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def same_rows(df, sql: str, folder: str) -> tuple[bool, str]:
    cols, rows = sql_rows(sql, folder)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return False, f"columns {df.columns} vs {cols}"
    a = sorted((tuple(_norm(r[c]) for c in df.columns) for r in df.collect()), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)
    if a == b:
        return True, ""
    diff = [r for r in a if r not in b][:3], [r for r in b if r not in a][:3]
    return False, f"{len(a)} vs {len(b)} rows; differing e.g. {diff}"
