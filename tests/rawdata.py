"""Write tiny raw extracts (made up for the tests) with the declared schemas."""

from __future__ import annotations

import os
import tempfile

from shoplens.sources.raw import RAW_SCHEMAS

EMPTY = {t: [] for t in RAW_SCHEMAS}


def write_raw(spark, tables: dict[str, list[tuple]]) -> str:
    base = tempfile.mkdtemp(prefix="run-raw-")
    for t, schema in RAW_SCHEMAS.items():
        rows = tables.get(t, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(base, f"{t}.parquet"))
    return base


def order(oid, cust, ts, delivered="2022-02-10 00:00:00", status="delivered",
          loaded="2023-01-01 00:00:00", approved="2022-01-01 12:00:00",
          carrier="2022-01-02 00:00:00", estimated="2022-02-20 00:00:00"):
    import datetime as dt
    return (oid, cust, status, ts, approved, carrier, delivered, estimated,
            dt.datetime.fromisoformat(loaded))


def customer(cid, person, state="SP", zip_=1000, city="city"):
    return (cid, person, zip_, city, state)
