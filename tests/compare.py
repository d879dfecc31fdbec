"""Row comparison between Spark results and DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = [
    "friend_lists", "profile_lines", "movies", "users", "ratings", "item_vectors",
    "start_centroids", "labeled_points", "labeled_texts", "pair_requests", "rating_requests",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(base: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def sorted_bags(rows) -> list[list]:
    """The rows with each array sorted, for arrays whose order is open."""
    return [[sorted(map(norm, v), key=repr) if isinstance(v, list) else v for v in row] for row in rows]


def canonical(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = canonical(spark_rows), canonical(duck_rows)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    return (
        f"spark {len(a)} rows, duckdb {len(b)} rows; "
        f"only spark: {sorted(sa - sb, key=repr)[:limit]}; only duckdb: {sorted(sb - sa, key=repr)[:limit]}"
    )
