"""Compare a Spark result with a DuckDB reference query as unordered bags of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

RAW_TABLES = ["shop_orders", "shop_customers", "order_items", "order_payments", "order_reviews",
              "products", "sellers", "geolocation"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return float(v)
    return v


def bag(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare(spark_df, con, sql: str, digits: int = 6) -> tuple[bool, str]:
    cols = spark_df.columns
    got = bag([tuple(r) for r in spark_df.select(*cols).collect()], digits)
    ref_rel = con.sql(sql)
    ref_cols = ref_rel.columns
    if [c.lower() for c in ref_cols] != [c.lower() for c in cols]:
        return False, f"columns differ: spark {cols} vs sql {ref_cols}"
    want = bag(ref_rel.fetchall(), digits)
    if got == want:
        return True, ""
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return False, f"spark-only {extra} / sql-only {missing} (sizes {sum(got.values())} vs {sum(want.values())})"
