"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import math
import os

import duckdb

TABLES = ("log_requests", "log_followups", "chat_replies", "log_store", "receipts", "bronze_records", "raw_chat_lines",
          "chat_messages", "message_vectors", "search_requests", "retry_queue", "jobs")


def duck(base_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(spark_df, con, sql, columns=None):
    got = rows_of_spark(spark_df)
    exp = rows_of_sql(con, sql)
    if columns is not None:
        assert list(spark_df.columns) == list(columns)
    key = lambda r: repr(r)
    got_s, exp_s = sorted(got, key=key), sorted(exp, key=key)
    if got_s != exp_s:
        extra = [r for r in got_s if r not in exp_s][:5]
        missing = [r for r in exp_s if r not in got_s][:5]
        raise AssertionError(f"{len(got)} vs {len(exp)} rows; extra={extra} missing={missing}")
