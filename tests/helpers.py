"""Shared test helpers: comparing a Spark result with DuckDB SQL over the same tables."""

import math

import duckdb

TABLES = ["rate_event", "comparable_rate", "tick_file_lines", "tick_messages", "producer_messages", "job_runs"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=repr)


def sql_rows(tables_dir, sql, columns):
    con = duck(tables_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in res.fetchall()), key=repr)


def assert_same(df, tables_dir, sql, columns=None):
    columns = columns or df.columns
    got = rows_of(df, columns)
    want = sql_rows(tables_dir, sql, columns)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
    return len(got)
