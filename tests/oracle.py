"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["boost_orders", "spend_report", "fans_report", "inquiries", "follows", "user_tags",
          "account_lists", "rating_lines", "export_lines", "tag_list", "embeddings"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def same_value(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key: list[str] | None = None,
                ordered: bool = False, rel: float = 1e-6):
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    g, e = rows(got, columns), rows(expected, columns)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    if not ordered:
        idx = [columns.index(k) for k in (key or columns)]

        def sk(r):
            return tuple((x is None, str(x)) for x in (r[i] for i in idx))
        g, e = sorted(g, key=sk), sorted(e, key=sk)
    for a, b in zip(g, e):
        assert all(same_value(x, y, rel) for x, y in zip(a, b)), f"{a} != {b}"
