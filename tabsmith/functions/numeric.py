"""Numeric helpers that never raise under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` places, halves away from zero (Spark's HALF_UP)."""
    return F.round(_col(c).cast("double"), digits)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def safe_corr(y: Column | str, x: Column | str) -> Column:
    """Pearson correlation over rows where both are non-NULL.

    NULL (never an error) when fewer than two such rows exist or either side
    is constant.  ``regr_*`` aggregates skip pairs with a NULL on either side.
    """
    yc, xc = _col(y).cast("double"), _col(x).cast("double")
    sxy = F.regr_sxy(yc, xc)
    sxx = F.regr_sxx(yc, xc)
    syy = F.regr_syy(yc, xc)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    # Guard the bounds against floating-point drift just outside [-1, 1].
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
