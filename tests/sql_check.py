"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("tweet_lines", "feature_csv_lines", "augmented_csv_lines", "model_scores", "score_labels")


def data_dir(scale: str) -> str:
    """The folder of one scale of the test tables, below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple((k, _norm(v)) for k, v in value.items())
    return value


def sql_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(_norm(v.asDict(recursive=True) if hasattr(v, "asDict") else v) for v in r) for r in df.collect()]
    return list(df.columns), rows


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def assert_same_rows(df, sql: str, base_dir: str) -> int:
    """Assert equal column names and equal multisets of rows; return the row count."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = sql_rows(sql, base_dir)
    assert s_names == d_names, (s_names, d_names)
    s_sorted, d_sorted = sorted(s_rows, key=_key), sorted(d_rows, key=_key)
    if s_sorted != d_sorted:
        extra = [r for r in s_sorted if r not in set(d_sorted)][:5]
        missing = [r for r in d_sorted if r not in set(s_sorted)][:5]
        raise AssertionError(f"{len(s_rows)} vs {len(d_rows)} rows; only in Spark {extra}; only in SQL {missing}")
    return len(s_rows)
