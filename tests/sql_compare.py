"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import math

import duckdb

TABLES = ("transaction_log", "upload_lines", "scoring_requests")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if hasattr(v, "__float__") and not isinstance(v, (bool, int)):
        return ("f", float(v))
    return ("v", v)


def _close(a, b):
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if {a[0], b[0]} == {"f", "v"}:
        return math.isclose(float(a[1]), float(b[1]), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple(f"{x[1]:.6e}" if x[0] == "f" else str(x[1:]) for x in row)


def assert_same(spark_df, data_dir, sql):
    cols, want = duck(data_dir, sql)
    got = spark_df.select(*cols).collect()
    assert len(got) == len(want), (len(got), len(want))
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    for a, b in zip(g, w):
        assert all(_close(x, y) for x, y in zip(a, b)), (a, b)
