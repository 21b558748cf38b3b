"""Row-by-row comparison of a Spark result with a DuckDB query over the same tables.

Used by the test-suite: both sides are turned into sorted lists of
normalised tuples (timestamps as naive UTC, floats rounded, lists as
tuples), so order, column types and float noise do not matter.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

TABLES = ["hub_events", "lake_lines", "lake_objects", "lake_uploads", "first_upload_lines", "activity_history", "actor_labels"]


def duckdb_connection(root: str):
    """A DuckDB connection with the tables under ``root`` as views and the
    time zone set to UTC."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalise(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df) -> list[tuple]:
    """Collect a Spark DataFrame, converting timestamps to naive UTC."""
    session_tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
    rows = df.collect()
    if session_tz in ("UTC", "Etc/UTC", "GMT", "Z"):
        return [tuple(r) for r in rows]
    import zoneinfo
    tz = zoneinfo.ZoneInfo(session_tz)

    def fix(v):
        if isinstance(v, dt.datetime) and v.tzinfo is None:
            return v.replace(tzinfo=tz).astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return [tuple(fix(v) for v in r) for r in rows]


def diff(spark_df, con, sql: str, digits: int = 9) -> tuple[list, list, list[str], list[str]]:
    """(rows only in Spark, rows only in DuckDB, Spark columns, DuckDB
    columns)."""
    res = con.execute(sql)
    d_cols = [c[0] for c in res.description]
    d_rows = normalise(res.fetchall(), digits)
    s_rows = normalise(spark_rows(spark_df), digits)
    from collections import Counter
    cs, cd = Counter(s_rows), Counter(d_rows)
    only_s = list((cs - cd).elements())
    only_d = list((cd - cs).elements())
    return only_s, only_d, list(spark_df.columns), d_cols
