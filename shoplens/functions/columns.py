"""Native column expressions: time parsing, exact rounding, geo distance, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of every raw time text in the extracts.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

EARTH_RADIUS_KM = 6371.0
MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(col: str | Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``.

    Empty text, other layouts and impossible dates give NULL.  The strict
    check runs first so the wall-clock value is kept independent of the
    session time zone.
    """
    c = _col(col)
    fmt = F.lit(TIME_FORMAT)
    return F.when(F.try_to_timestamp(c, fmt).isNotNull(), F.to_timestamp_ntz(c, fmt))


def bad_time(col: str | Column) -> Column:
    """True when the raw text is present but does not parse as a real time."""
    c = _col(col)
    return c.isNotNull() & F.try_to_timestamp(c, F.lit(TIME_FORMAT)).isNull()


def fractional_days(later: str | Column, earlier: str | Column) -> Column:
    """(later - earlier) in days as a double, exact to the microsecond."""
    micros = F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))
    return micros.cast("double") / F.lit(float(MICROS_PER_DAY))


def floor_days(later: str | Column, earlier: str | Column) -> Column:
    """Whole days of (later - earlier), floored toward minus infinity."""
    micros = F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))
    return int_div(micros, F.lit(MICROS_PER_DAY))


def int_div(x: Column, y: Column) -> Column:
    """floor(x / y) for integral x and positive integral y, exact at any size."""
    xd = x.cast("decimal(38,0)")
    yd = y.cast("decimal(38,0)")
    return ((xd - F.pmod(xd, yd)) / yd).cast("long")


def ratio_round(num: Column, den: Column, digits: int) -> Column:
    """round(num / den, digits), half away from zero, exact for integral inputs.

    The rational value is rounded with integer arithmetic, so no binary
    floating-point error can flip a tie.  NULL when ``den`` is 0 or NULL.
    """
    scale = 10 ** digits
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    mag = int_div(F.abs(n) * F.lit(2 * scale) + d, d * F.lit(2))
    signed = F.when(n < 0, -mag).otherwise(mag)
    return F.when(d != 0, signed.cast("double") / F.lit(float(scale)))


def pct_round(num: Column, den: Column, digits: int = 2) -> Column:
    """round(100 * num / den, digits), half away from zero, exact for counts."""
    return ratio_round(num.cast("decimal(38,0)") * F.lit(100), den, digits)


def cents(col: str | Column) -> Column:
    """Money value in whole cents (amounts carry at most two decimals)."""
    return F.round(_col(col) * F.lit(100.0)).cast("long")


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371.0 km.

    NULL when any coordinate is NULL; the arcsine argument is clamped to 1 so
    rounding can never produce NaN (antipodes give pi * 6371 km).
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    dist = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
    # least() skips NULLs, so missing coordinates must be guarded explicitly.
    present = lat1.isNotNull() & lng1.isNotNull() & lat2.isNotNull() & lng2.isNotNull()
    return F.when(present, dist)


def same_value_flag(a: Column, b: Column) -> Column:
    """1.0 when equal, 0.0 when different, NULL when either side is NULL."""
    return (a == b).cast("double")


def display_name(col: str | Column, words: int = 4) -> Column:
    """'customer_seller_distance_km' -> 'Customer Seller Distance Km'.

    Split on '_' and blanks, keep the first ``words`` parts, upper-case each first letter
    and lower-case the rest, join with single spaces.
    """
    parts = F.slice(F.array_remove(F.split(_col(col), "[_ ]"), ""), 1, words)
    capped = F.transform(
        parts,
        lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))),
    )
    return F.array_join(capped, " ")
