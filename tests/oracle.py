"""Compare a Spark result with a DuckDB statement over the same input tables."""

import datetime
import math
import os

import duckdb

from aqlake.plans.inputs import CLEAN_READINGS_SQL, RESOLVED_STATIONS_SQL

TABLES = ["raw_readings", "station_list", "station_versions", "constituency_list",
          "boundary_files", "measure_list", "later_readings"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def with_inputs(sql: str) -> str:
    """Prefix a statement with the derived inputs as common table expressions."""
    body = sql.strip()
    if body.upper().startswith("WITH "):
        body = body[5:]
        return f"WITH RECURSIVE {CLEAN_READINGS_SQL},\n{RESOLVED_STATIONS_SQL},\n{body}"
    return f"WITH RECURSIVE {CLEAN_READINGS_SQL},\n{RESOLVED_STATIONS_SQL}\n{body}"


def run_sql(data_dir: str, sql: str):
    con = duck(data_dir)
    rel = con.sql(with_inputs(sql))
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v))
                 for v in row)


def close(a, b, rel=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == b:
            return True
        return abs(float(a) - float(b)) <= rel * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_rows, duck_rows, ordered=False, rel=1e-6):
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    if not ordered:
        left.sort(key=_key)
        right.sort(key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert close(a, b, rel), f"row {i} differs: spark {a} vs duckdb {b}"


def check_query(spark_df, data_dir, sql, ordered=False, rel=1e-6):
    rows = [tuple(r) for r in spark_df.collect()]
    cols, expected = run_sql(data_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    assert_same(rows, expected, ordered=ordered, rel=rel)
    return rows
