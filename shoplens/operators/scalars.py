"""Attach the values of a one-row aggregate to every row of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType


def scalar_row(one_row: DataFrame) -> dict:
    """The single row of an aggregate as a dict (all NULL when it has no row).

    Only global aggregates are passed here, so one small row reaches the
    driver; more than one row is an error, not a silent pick.
    """
    rows = one_row.limit(2).collect()
    if len(rows) > 1:
        raise ValueError("expected an aggregate with at most one row")
    return rows[0].asDict() if rows else {f.name: None for f in one_row.schema.fields}


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` plus the columns of the one-row aggregate ``one_row`` as typed constants.

    The aggregate is computed first and enters the plan as literals, so the
    rows of ``df`` are neither joined nor moved.
    """
    values = scalar_row(one_row)
    return df.select("*", *[typed_lit(values[f.name], f.dataType).alias(f.name)
                            for f in one_row.schema.fields])


def typed_lit(value, data_type: DataType) -> Column:
    """``value``, as Spark returned it, as a constant of its type."""
    if isinstance(data_type, TimestampNTZType) and value is not None:
        # Wall-clock text keeps the value independent of any time zone.
        return F.lit(value.isoformat(sep=" ")).cast(data_type)
    return F.lit(value).cast(data_type)
