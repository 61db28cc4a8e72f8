"""Compare a Spark result with a DuckDB query over the same tables."""

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["sites", "landed_pages", "search_facts", "legacy_facts", "progress_log"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(values) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in values]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def spark_rows(df):
    return rows([tuple(r) for r in df.collect()])


def duck_rows(tables_dir: str, sql: str, columns: list[str]):
    con = duck(tables_dir)
    res = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    return rows(res)


def assert_same(df, tables_dir: str, sql: str):
    got = spark_rows(df)
    want = duck_rows(tables_dir, sql, df.columns)
    if got != want:
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"unexpected {extra}; missing {missing}")
