"""Compare a Spark result with an independent DuckDB statement of the same query."""

from __future__ import annotations

import math
import os
from importlib import resources

import duckdb


def reference_sql(name: str) -> str:
    return resources.files("fieldfill.plans.sql").joinpath(f"{name}.sql").read_text()


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def as_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(spark_df, data_dir: str, sql: str):
    got = as_rows(spark_df.collect())
    want = as_rows(duckdb_rows(data_dir, sql))
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
