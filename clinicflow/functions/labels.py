"""Column expressions for report labels and ratios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands: label, lowest age, highest age (inclusive; None means no upper bound).
# Ages outside every band, negative and null ages included, get OTHER_BAND.
DEFAULT_AGE_BANDS: tuple[tuple[str, int, int | None], ...] = (
    ("30-40", 30, 40),
    ("41-50", 41, 50),
    ("51-60", 51, 60),
    ("61-70", 61, 70),
    ("70+", 71, None),
)
OTHER_BAND = "minors"

# Age from which a patient counts as a senior citizen.
SENIOR_AGE = 60


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_band(
    age: Column | str,
    bands: Sequence[tuple[str, int, int | None]] = DEFAULT_AGE_BANDS,
    other: str = OTHER_BAND,
) -> Column:
    """Label an age with the first band whose inclusive bounds contain it."""
    a = _col(age)
    expr = None
    for label, lo, hi in bands:
        cond = a >= lo if hi is None else a.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(other) if expr is None else expr.otherwise(F.lit(other))


def senior_flag(age: Column | str, threshold: int = SENIOR_AGE) -> Column:
    """'Y' for ages at or above the threshold, 'N' otherwise (null age too)."""
    return F.when(_col(age) >= threshold, F.lit("Y")).otherwise(F.lit("N"))


def ratio_half_up(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """numerator / denominator for positive counts, rounded half up exactly.

    Integer arithmetic gives the exact quotient's rounding (23/40 -> 0.58), which
    a double division cannot promise.  Null when either side is null or zero.
    """
    n = _col(numerator).cast("bigint")
    d = F.nullif(_col(denominator).cast("bigint"), F.lit(0))
    scale = 10**places
    # round(n/d, places) half up == floor((2*scale*n + d) / (2*d)), in integers.
    top = n * (2 * scale) + d
    bottom = d * 2
    rounded = (top - F.pmod(top, bottom)) / bottom
    return (rounded / F.lit(float(scale))).cast("double")
