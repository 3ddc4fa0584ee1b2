"""Comparing Spark results with DuckDB statements over the same Parquet tables."""

import datetime
import math
import os

import duckdb

TABLES = ("raw_tracks", "track_updates", "export_lines")


def normalize(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v) if isinstance(v, tuple) else v) for v in row)


def spark_rows(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=_key)


def duckdb_rows(sql, data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return sorted((tuple(normalize(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def same_rows(got, want):
    if len(got) != len(want):
        return False
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True
