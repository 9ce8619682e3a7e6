"""Compare a Spark DataFrame with the result of a DuckDB statement.

The statement runs over Parquet tables registered as views under their own
names. Both sides are brought to pandas, sorted on every column, and compared
cell by cell; floating-point cells compare with a relative tolerance.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame


def duckdb_frame(sql: str, tables_dir: str, tables: Iterable[str]) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for name in tables:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    rows = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    return a == b


def diff_frames(spark_df: DataFrame, expected: pd.DataFrame, rel: float = 1e-9, show: int = 5) -> list[str]:
    """Differences between a Spark result and an expected pandas frame; empty when equal."""
    cols = spark_df.columns
    problems = []
    if list(expected.columns) != cols:
        problems.append(f"columns differ: {cols} vs {list(expected.columns)}")
        return problems
    got = rows_of(spark_df.toPandas(), cols)
    want = rows_of(expected, cols)
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} vs {len(want)}")
    bad = 0
    for g, w in zip(got, want):
        if not all(_same(x, y, rel) for x, y in zip(g, w)):
            bad += 1
            if bad <= show:
                problems.append(f"row differs: {g} vs {w}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
