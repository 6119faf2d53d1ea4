"""Comparing a Spark result with a DuckDB result, row for row, ignoring order."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import pandas as pd

TABLES = [
    "money_transactions", "account_status", "text_lines", "vote_lines", "user_log",
    "user_transactions", "topic_records", "schema_registry",
]


def duckdb_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return int(v.value // 1000)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return int((v - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)), key=repr)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def assert_same(spark_df, expected: pd.DataFrame, name: str = "") -> None:
    assert list(spark_df.columns) == list(expected.columns), (name, spark_df.columns, list(expected.columns))
    got, want = spark_rows(spark_df), rows(expected)
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(f"{name}: {len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}")
