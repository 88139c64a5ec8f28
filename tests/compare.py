"""Compare a Spark result with a DuckDB result of the same report, row for row."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["store_reports", "store_master", "supply_terms", "stock_positions", "stock_count_history", "promo_calendar", "scenarios"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "date") and not hasattr(b, "date"):
        a = a.date()
    if hasattr(b, "date") and not hasattr(a, "date"):
        b = b.date()
    return a == b


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def compare(spark_df, sql: str, con, key: list[str] | None = None, rel: float = 1e-9, abs_tol: float = 1e-6) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB statement; empty when equal."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    problems = []
    cols = list(got.columns)
    missing = [c for c in cols if c not in want.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    sort_cols = key or cols
    g = rows_of(got, sort_cols + [c for c in cols if c not in sort_cols])
    w = rows_of(want, sort_cols + [c for c in cols if c not in sort_cols])
    names = sort_cols + [c for c in cols if c not in sort_cols]
    for a, b in zip(g, w):
        for n, x, y in zip(names, a, b):
            if not _close(x, y, rel, abs_tol):
                problems.append(f"{n}: {x!r} != {y!r} in row {a[:len(sort_cols)]}")
                break
        if len(problems) > 5:
            break
    return problems
