"""Global ranks and running totals without a single-task window.

``Window.orderBy`` with no partition sends every row to one task.  Instead
the rows are cut into ranges of the whole sort order, tie-breakers included,
so that a key which most rows share is split as well.  Each (group, range) is
ranked by a window of bounded size, and the sizes/sums of earlier ranges are
added as offsets computed on a tiny per-range table.  The borders only decide
how work is split: the ranks and sums are exact for any choice of them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.scalars import typed_lit

ROWS_PER_RANGE = 2_000_000
#: Rows drawn for each range to find where it ends.
DRAWN_PER_RANGE = 200


def _precedes(order: Sequence[tuple[Column, bool]], border: Sequence[Column], known: Sequence[bool]) -> Column:
    """Whether a row comes before ``border``; NULL is the least value of each column."""
    before = F.lit(False)
    for (column, descending), value, has_value in reversed(list(zip(order, border, known, strict=True))):
        if not has_value:
            ahead = column.isNotNull() if descending else F.lit(False)
        else:
            ahead = F.coalesce(column > value, F.lit(False)) if descending else F.coalesce(column < value, F.lit(True))
        before = ahead | (column.eqNullSafe(value) & before)
    return before


def _in_ranges(df: DataFrame, order: Sequence[tuple[Column, bool]], rows_per_range: int) -> DataFrame:
    """``df`` with ``__range``, which rises along ``order``: columns and whether they descend.

    The borders are taken from a few rows and enter the plan as constants, so
    every read of the rows sees the same ones and nothing has to be stored.
    """
    rows = df.count()
    ranges = math.ceil(rows / rows_per_range)
    if ranges <= 1:
        return df.withColumn("__range", F.lit(0))
    keys = df.select(*[c.alias(f"k{i}") for i, (c, _) in enumerate(order)])
    drawn = keys.sample(min(1.0, ranges * DRAWN_PER_RANGE / rows), seed=0).orderBy(
        *[F.col(f"k{i}").desc() if descending else F.col(f"k{i}").asc() for i, (_, descending) in enumerate(order)]).collect()
    borders = [drawn[len(drawn) * i // ranges] for i in range(1, ranges)] if drawn else []

    def place(first: int, end: int) -> Column:
        """The number of borders up to a row that lies between two of them."""
        if first == end:
            return F.lit(first)
        middle = (first + end) // 2
        values = [typed_lit(v, f.dataType) for v, f in zip(borders[middle], keys.schema.fields, strict=True)]
        before = _precedes(order, values, [v is not None for v in borders[middle]])
        return F.when(before, place(first, middle)).otherwise(place(middle + 1, end))

    return df.withColumn("__range", place(0, len(borders)))


def ordered_totals(df: DataFrame, key: str, *, descending: bool = False,
                   tie_breakers: Sequence[Column] = (), partition_by: Sequence[str] = (),
                   sums: dict[str, Column] | None = None, position: str | None = None,
                   group_size: str | None = None, copies: Column | None = None,
                   ties_together: bool = False, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add inclusive running sums (and a 1-based position) in key order.

    ``sums`` maps output names to columns whose running sum is wanted;
    ``position`` names a running row count (a rank with ties broken by
    ``tie_breakers``, which ascend); ``group_size`` names the group's total row count.
    With ``ties_together`` the sums of a row include all rows that tie with it.
    With ``copies`` a row counts as that many rows in both.  Running values
    restart for each ``partition_by`` group; NULL is a group like any other.
    """
    sums = dict(sums or {})
    counter = position or "__n"
    if position or group_size:
        sums[counter] = F.lit(1) if copies is None else copies
    parts = list(partition_by)
    k = F.col(key).desc() if descending else F.col(key).asc()
    base = _in_ranges(df.withColumns({f"__v_{name}": col for name, col in sums.items()}),
                      [*[(F.col(p), False) for p in parts], (F.col(key), descending), *[(c, False) for c in tie_breakers]],
                      rows_per_range)

    per_range = base.groupBy(*parts, "__range").agg(
        *[F.sum(f"__v_{n}").alias(f"__t_{n}") for n in sums])
    before = Window.partitionBy(*parts).orderBy("__range").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*parts)
    offsets = per_range.select(
        *[F.col(p).alias(f"__g_{p}") for p in parts], F.col("__range").alias("__g_range"),
        *[F.coalesce(F.sum(f"__t_{n}").over(before), F.lit(0)).alias(f"__o_{n}") for n in sums],
        *([F.sum(f"__t_{counter}").over(whole).alias("__gsize")] if group_size else []))

    inner = Window.partitionBy(*parts, "__range").orderBy(k, *tie_breakers)
    inner = (inner.rangeBetween if ties_together else inner.rowsBetween)(Window.unboundedPreceding, Window.currentRow)
    same = F.col("__range") == F.col("__g_range")
    for p in parts:
        same = same & F.col(p).eqNullSafe(F.col(f"__g_{p}"))
    ranked = base.join(offsets, same)
    out = ranked.select(
        *df.columns,
        *[(F.sum(f"__v_{n}").over(inner) + F.col(f"__o_{n}")).alias(n)
          for n in sums if n != "__n"],
        *([F.col("__gsize").cast("long").alias(group_size)] if group_size else []))
    if position:
        out = out.withColumn(position, F.col(position).cast("long"))
    return out


def rank_and_decile(df: DataFrame, score: str = "repeat_probability",
                    id_col: str = "customer_unique_id", partition_by: Sequence[str] = (),
                    rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """rank = 1..n by score descending (ties by id ascending);
    decile = floor((rank - 1) * 10 / n) + 1 (by position, not equal-count tiles)."""
    ranked = ordered_totals(df, score, descending=True, tie_breakers=[F.col(id_col)],
                            partition_by=partition_by, position="rank", group_size="__n_rows",
                            rows_per_range=rows_per_range)
    decile = (F.floor((F.col("rank") - 1) * 10 / F.col("__n_rows")) + 1).cast("int")
    return ranked.withColumn("decile", decile).drop("__n_rows")
