"""Order-free comparison of small result tables with a float tolerance."""

import datetime as dt
import math

import duckdb

TABLES = ["counter_hours", "counter_hours_test", "weather_obs", "daily_cases", "case_totals"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return v.tolist()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 4)))
        else:
            out.append((2, str(v)))
    return out


def assert_same_rows(got, expected, rel=1e-6, abs_tol=1e-6):
    g = sorted(([_norm(v) for v in r] for r in got), key=_key)
    e = sorted(([_norm(v) for v in r] for r in expected), key=_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        assert len(a) == len(b), (a, b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (a, b)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (a, b)
            else:
                assert x == y, (a, b)
