"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb
import pandas as pd

def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (list, dict, str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def diff(df, folder: str, sql: str, limit: int = 5) -> str:
    """Empty string when equal as multisets of rows, else a short report."""
    cols, want = rows_of_sql(folder, sql)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return f"columns differ: sql {cols} spark {df.columns}"
    got = rows_of_spark(df)
    got_s, want_s = sorted(got, key=_key), sorted(want, key=_key)
    if got_s == want_s:
        return ""
    from collections import Counter

    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:limit]
    missing = list((w - g).elements())[:limit]
    return f"{len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}"
