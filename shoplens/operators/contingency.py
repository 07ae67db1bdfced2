"""Chi-square statistics from small contingency tables.

The table itself is a Spark ``groupBy(row, column).count()``; only its cells
(levels x label values) reach the driver.
"""

from __future__ import annotations

import math

from shoplens.functions.distributions import chi2_sf


def chi_square(cells: dict[tuple, int], yates: bool | None = None) -> dict:
    """Pearson chi-square of independence over observed ``{(row, col): count}``.

    The continuity correction (|O - E| reduced by min(0.5, |O - E|)) applies
    when ``yates`` is True, or by default when the table has one degree of
    freedom.
    """
    rows = sorted({r for r, _ in cells}, key=lambda v: (v is None, v))
    cols = sorted({c for _, c in cells}, key=lambda v: (v is None, v))
    n = sum(cells.values())
    rt = {r: sum(cells.get((r, c), 0) for c in cols) for r in rows}
    ct = {c: sum(cells.get((r, c), 0) for r in rows) for c in cols}
    dof = (len(rows) - 1) * (len(cols) - 1)
    if n == 0 or dof <= 0:
        return {"n": n, "levels": len(rows), "chi2": None, "dof": dof, "p_value": None,
                "rows": len(rows), "cols": len(cols)}
    correct = (dof == 1) if yates is None else yates
    stat = 0.0
    for r in rows:
        for c in cols:
            e = rt[r] * ct[c] / n
            d = abs(cells.get((r, c), 0) - e)
            if correct:
                d -= min(0.5, d)
            stat += d * d / e
    return {"n": n, "levels": len(rows), "chi2": stat, "dof": dof,
            "p_value": chi2_sf(stat, dof), "rows": len(rows), "cols": len(cols)}


def cramers_v(chi2: float | None, n: int, rows: int, cols: int) -> float | None:
    k = min(rows, cols) - 1
    if chi2 is None or n == 0 or k <= 0:
        return None
    return math.sqrt(chi2 / (n * k))
