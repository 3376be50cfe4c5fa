"""Compare a Spark result with SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def _close(a, b, rel=1e-6, abs_=1e-7) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_matches(spark_df, data_dir: str, sql: str, rel: float = 1e-6):
    cols, expected = duck_rows(data_dir, sql)
    assert list(spark_df.columns) == list(cols), f"columns differ: {spark_df.columns} vs {cols}"
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), f"row count {len(got)} vs {len(expected)}"
    got_s = sorted(got, key=lambda r: _key(tuple(_norm(v) for v in r)))
    exp_s = sorted(expected, key=lambda r: _key(tuple(_norm(v) for v in r)))
    bad = [(g, e) for g, e in zip(got_s, exp_s) if not _close(g, e, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
