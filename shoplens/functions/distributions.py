"""Upper-tail probabilities of the normal, chi-square and Student t laws.

These act on a handful of already-aggregated scalars on the driver (a test
statistic and its degrees of freedom), never on rows.
"""

from __future__ import annotations

import math


def normal_two_sided(z: float) -> float:
    """P(|Z| >= |z|) for a standard normal Z."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_sf(x: float, dof: int) -> float:
    """P(X >= x) for X ~ chi-square with a whole number ``dof`` of degrees of freedom.

    Integrating by parts lowers ``dof`` by two and leaves one term each time,
    down to an exponential (even) or the normal tail (odd).
    """
    if x is None or dof is None or dof <= 0 or math.isnan(x):
        return float("nan")
    if x <= 0:
        return 1.0
    half, odd = x / 2.0, int(dof) % 2
    powers = [k + odd / 2.0 for k in range(int(dof) // 2)]
    terms = [math.exp(p * math.log(half) - half - math.lgamma(p + 1.0)) for p in powers]
    return min(1.0, math.fsum(terms) + (math.erfc(math.sqrt(half)) if odd else 0.0))


def t_two_sided(t: float, dof: float) -> float:
    """P(|T| >= |t|) for Student t with ``dof`` degrees of freedom.

    The density beyond |t| is summed at points t + exp(pi/2 sinh(s)) for evenly
    spaced s, which are dense near |t| and reach far into the tail.
    """
    if t is None or dof is None or dof <= 0 or math.isnan(t):
        return float("nan")
    if math.isinf(t):
        return 0.0
    scale = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    step, total = 1 / 64, []
    for k in range(-5 * 64, 5 * 64 + 1):
        beyond = math.exp(math.pi / 2 * math.sinh(k * step))
        density = scale - (dof + 1) / 2 * math.log1p((abs(t) + beyond) ** 2 / dof)
        total.append(math.exp(density) * beyond * math.pi / 2 * math.cosh(k * step))
    return min(1.0, 2 * step * math.fsum(total))


def corr_p_value(r: float | None, n: int | None) -> float | None:
    """Two-sided p of a correlation coefficient by t = r*sqrt((n-2)/(1-r^2))."""
    if r is None or n is None or n < 3 or math.isnan(r):
        return None
    if abs(r) >= 1.0:
        return 0.0
    t = r * math.sqrt((n - 2) / (1.0 - r * r))
    return t_two_sided(t, n - 2)


def clean(x):
    """NaN and infinities become None so they land as SQL NULL."""
    if x is None:
        return None
    x = float(x)
    return None if math.isnan(x) or math.isinf(x) else x
