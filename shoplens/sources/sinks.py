"""Table and CSV sinks.

Every write goes to a new version folder below the table's folder and is the
current version once Spark has marked it complete.  Earlier versions stay, so
results that still read them never lose their files, and a write that failed
half way is never read.  Run logs are the one table that is appended to.
"""

from __future__ import annotations

import os
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import output_root


def table_path(spark: SparkSession, name: str, kind: str = "tables") -> str:
    return os.path.join(output_root(spark), kind, name)


def new_version(spark: SparkSession, name: str, kind: str) -> str:
    """A folder for the next version of ``name``; later versions sort last."""
    return os.path.join(table_path(spark, name, kind), f"{time.time_ns():020d}-{uuid4().hex[:8]}")


def current_version(spark: SparkSession, name: str, kind: str = "tables") -> str | None:
    """The folder of the last complete version of ``name``, if there is one."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(table_path(spark, name, kind))
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [s.getPath() for s in files.listStatus(folder)] if files.exists(folder) else []
    return max((p.toString() for p in found if files.exists(hadoop.Path(p, "_SUCCESS"))), default=None)


def write_table(df: DataFrame, name: str, kind: str = "tables") -> DataFrame:
    """Write the next version of the Parquet table ``name`` and return it read back.

    Reading the written files back also cuts the plan's lineage, so later
    steps start from stored data.
    """
    path = new_version(df.sparkSession, name, kind)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, name: str, kind: str = "tables") -> str:
    """Append rows to the Parquet table ``name``; earlier rows are never changed."""
    path = table_path(df.sparkSession, name, kind)
    df.write.mode("append").parquet(path)
    return path


def write_csv(df: DataFrame, name: str) -> str:
    """Write the next version of the CSV export ``name``, one file with a header row.

    Only small result tables are exported this way (they are coalesced to
    one file for the BI layer).  Returns the folder written.
    """
    path = new_version(df.sparkSession, name, "exports")
    df.coalesce(1).write.option("header", True).option("quote", '"').option("escape", '"').csv(path)
    return path


def run_stamp(spark: SparkSession) -> tuple[str, datetime]:
    """(run_tag, run_at): the version label in ``shoplens.run_tag`` and the time,
    which is the same for everything inside one ``single_run``."""
    at = spark.conf.get("shoplens.run_at", None)
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    return spark.conf.get("shoplens.run_tag", None) or "unversioned", datetime.fromisoformat(at) if at else now


@contextmanager
def single_run(spark: SparkSession) -> Iterator[None]:
    """Give all exports made inside one time."""
    spark.conf.set("shoplens.run_at", datetime.now(timezone.utc).replace(tzinfo=None).isoformat(sep=" "))
    try:
        yield
    finally:
        spark.conf.unset("shoplens.run_at")


def export(df: DataFrame, name: str, model: str | None = None) -> DataFrame:
    """Write ``df`` as a table and a CSV copy, both stamped with the run's tag
    and time and the ``model`` they describe, if any; return the stored rows
    with the original columns."""
    spark = df.sparkSession
    tag, at = run_stamp(spark)
    stamped = df.withColumns({"run_tag": F.lit(tag),
                              "run_at": F.lit(at).cast("timestamp_ntz").cast("timestamp")})
    if model:
        stamped = stamped.withColumn("model", F.lit(model))
    stored = write_table(stamped, name, "dashboard")
    write_csv(stored, name)
    return stored.select(*df.columns)
