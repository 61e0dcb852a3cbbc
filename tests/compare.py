"""Comparing Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

from gaugeline.schemas import TABLE_SCHEMAS


def _norm(v):
    if v is None:
        return "<null>"
    if isinstance(v, float):
        if math.isnan(v):
            return "<nan>"
        return f"{v:.9g}"
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        if pd.isna(v):
            return "<null>"
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x) for x in list(v))
    if hasattr(v, "item") and getattr(v, "ndim", 1) == 0:
        v = v.item()
        if isinstance(v, float):
            return "<nan>" if math.isnan(v) else f"{v:.9g}"
    try:
        if pd.isna(v):
            return "<null>"
    except (TypeError, ValueError):
        pass
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int) or hasattr(v, "item"):
        return str(int(v)) if float(v).is_integer() else f"{float(v):.9g}"
    return str(v)


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    pdf = pdf[columns]
    return Counter(tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=cols, dtype=object)


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns, dtype=object)


def diff(spark_df, data_dir: str, sql: str) -> tuple[int, int, list, list]:
    got_pdf = spark_rows(spark_df)
    want_pdf = duckdb_result(data_dir, sql)
    cols = list(spark_df.columns)
    assert [c.lower() for c in want_pdf.columns] == [c.lower() for c in cols], (list(want_pdf.columns), cols)
    want_pdf.columns = cols
    got, want = rows_of(got_pdf, cols), rows_of(want_pdf, cols)
    extra = list((got - want).elements())[:5]
    missing = list((want - got).elements())[:5]
    return sum(got.values()), sum(want.values()), extra, missing
