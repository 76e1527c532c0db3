"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("submissions", "feed_lines", "score_runs", "post_labels", "lexicon", "modifiers")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _coarse(x):
    return float(f"{x:.6g}") if isinstance(x, float) else x


def _key(row):
    return tuple((x is None, str(type(x)), _coarse(x) if x is not None else 0) for x in row)


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    return x == y


def _same_row(a, b) -> bool:
    return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))


def diff(spark_df, con, sql: str, max_show: int = 5) -> str | None:
    """None when both sides hold the same rows (as multisets), else a description."""
    cols, expected = rows_of_duck(con, sql)
    got = rows_of_spark(spark_df)
    if list(spark_df.columns) != list(cols):
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    a, b = sorted(got, key=_key), sorted(expected, key=_key)
    if len(a) == len(b) and all(_same_row(x, y) for x, y in zip(a, b)):
        return None
    sa, sb = set(a), set(b)
    only_spark = [r for r in a if r not in sb][:max_show]
    only_sql = [r for r in b if r not in sa][:max_show]
    return f"rows differ: spark {len(a)} vs sql {len(b)}\n only spark: {only_spark}\n only sql: {only_sql}"
