"""Test helpers: DuckDB views over the parquet tables and order-free frame comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

TABLES = ["ball_log", "log_lines", "lineups", "player_stats", "player_ids", "player_labels", "pair_scores"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duck_connect(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], digits: int = 9, label: str = ""):
    a = Counter(tuple(_norm(v, digits) for v in r) for r in actual)
    e = Counter(tuple(_norm(v, digits) for v in r) for r in expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(f"{label}: {sum(a.values())} rows vs {sum(e.values())} expected;"
                             f" missing {missing}; unexpected {extra}")


def assert_matches_sql(df, con, sql: str, digits: int = 9, label: str = ""):
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert list(df.columns) == cols, f"{label}: columns {df.columns} vs {cols}"
    assert_same_rows(rows_of(df), expected, digits, label)
