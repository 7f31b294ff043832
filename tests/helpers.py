"""Comparison helpers: results as order-free multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ("post_events", "capture_rows", "scored_lines", "raw_post_lines", "price_ticks", "market_days", "word_lists")


def _norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if abs(v) < 1e-9:
            # Sums of the same values in another order differ by rounding noise.
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (np.floating,)):
        return _norm(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        return v.tz_convert("UTC").tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return json.dumps([_norm(x, digits) for x in list(v)], default=str)
    if isinstance(v, dict):
        return json.dumps({k: _norm(x, digits) for k, x in v.items()}, default=str, sort_keys=True)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(records: list[dict], columns: list[str], digits: int = 9) -> Counter:
    return Counter(tuple(_norm(r[c], digits) for c in columns) for r in records)


def spark_rows(df, digits: int = 9) -> tuple[list[str], Counter]:
    cols = df.columns
    records = [r.asDict(recursive=True) for r in df.collect()]
    return cols, rows_of(records, cols, digits)


def duck_rows(sql: str, data_dir: str, columns: list[str], digits: int = 9) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    assert names == columns, f"columns differ: {names} vs {columns}"
    records = [dict(zip(names, row)) for row in cur.fetchall()]
    return rows_of(records, columns, digits)


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only in job: {only_a}\nonly in SQL: {only_b}"


def murmur3_bytewise_tail(data: bytes, seed: int = 42) -> int:
    """Reference implementation of the bucket hash, written from its definition."""
    mask = 0xFFFFFFFF

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & mask

    def mix_k(k):
        k = (k * 0xCC9E2D51) & mask
        k = rotl(k, 15)
        return (k * 0x1B873593) & mask

    def mix_h(h, k):
        h ^= k
        h = rotl(h, 13)
        return (h * 5 + 0xE6546B64) & mask

    h = seed
    full = len(data) - len(data) % 4
    for i in range(0, full, 4):
        h = mix_h(h, mix_k(int.from_bytes(data[i:i + 4], "little")))
    for b in data[full:]:
        h = mix_h(h, mix_k((b - 256 if b > 127 else b) & mask))
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h
